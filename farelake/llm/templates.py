"""Convert texts to templates with typed placeholders for numbers, names and units, and hash their token windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.words import (
    HASH_FACTOR,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    hash_strings,
)

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)
# Number of low-order bits that encode a slot's kind.
KIND_BITS = 3

# English word lists: number words; singular units; pronouns, which change when a name is substituted; and function
# words, which are often capitalized at the start of a sentence and must not be classified as names.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet yard "
    "mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart gallon second minute hour "
    "day week month year mph kph percent degree cent dollar euro yen rupee"
).split()
PRONOUNS = "he him his himself she her hers herself".split()
FUNCTION_WORDS = (
    "a after all an and are as at before but by can did do does each every for from how i if in is it its no now of on "
    "or so some that the their then there these they this those to was we were what when where which while who why "
    "will with you"
).split()

# Trailing punctuation ends a slot, unless it is the period of an abbreviated title or an initial.
_CLOSING_PUNCTUATION = r"[.,:;?!)\]][^\pL\pN]*$"
_ABBREVIATION = r"^(Mr|Mrs|Ms|Dr|Prof|\p{Lu})\.$"


@dataclass(frozen=True)
class TokenView:
    """A batch of texts as token sequences. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).

    Each token has a kind and a value, which is a case-insensitive hash. Token ``j`` spans words ``word_starts[j]`` to
    ``word_starts[j + 1]`` (exclusive).
    """

    templated: bool
    kinds: np.ndarray
    values: np.ndarray
    word_starts: np.ndarray
    bounds: np.ndarray

    def window_hashes(self, max_width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the hashes of the windows starting at each token. Placeholders hash by kind only."""
        tokens = np.where(self.kinds == LITERAL, self.values, self.kinds)
        hashes = np.full(len(tokens), self.templated, np.uint64)
        for width in range(1, min(max_width, len(tokens)) + 1):
            hashes = hashes[: len(tokens) - width + 1] + tokens[width - 1 :]
            hashes *= HASH_FACTOR
            yield width, hashes

    def slots(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the placeholder values in each given window, each packed with its kind. Pronouns are excluded."""
        token_indices = starts[:, None] + np.arange(width)
        is_slot = (self.kinds[token_indices] != LITERAL) & (
            self.kinds[token_indices] != PRONOUN
        )
        slots = (
            self.values[token_indices[is_slot]] << KIND_BITS
            | self.kinds[token_indices[is_slot]]
        )
        return to_list_array(
            slots.view(np.int64), sizes_to_offsets(is_slot.sum(axis=1))
        )


def build_token_views(texts: pa.Array) -> Iterator[TokenView]:
    """Yield a verbatim view of the texts, then a template view. Words are case-insensitive runs of letters or of digits.

    Adjacent placeholders of the same kind are merged within a clause, so ``1,250.50`` and ``Dr. Mary Ann`` each fill
    one slot, while ``Question: Ann`` fills two. Units hash the same with or without a plural s. Names are detected by
    capitalization, so the verbatim view is needed to match copies whose case was changed.
    """
    words, clause_ends = _words_and_clause_ends(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    hashes = hash_strings(lowercased)
    num_words = len(words.codes)
    yield TokenView(
        False,
        np.zeros(num_words, np.uint8),
        hashes[words.codes],
        np.arange(num_words + 1),
        words.bounds,
    )

    kinds = _classify_words(words.vocabulary, lowercased)
    unit_indices = np.flatnonzero(kinds == UNIT)
    hashes[unit_indices] = hash_strings(
        pc.utf8_rtrim(lowercased.take(unit_indices), "s")
    )
    yield _build_template_view(
        kinds[words.codes], hashes[words.codes], words.bounds, clause_ends
    )


def _words_and_clause_ends(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize the texts and return the words with the word offset of each clause-ending punctuation mark."""
    raw_tokens = TokenizedTexts.between_spaces(texts)
    digits_separated = pc.replace_substring_regex(
        raw_tokens.vocabulary, "[0-9]+", r" \0 "
    )
    parts = pc.split_pattern_regex(digits_separated, NOT_ALPHANUMERIC)
    is_clause_end = pc.and_not(
        *(
            pc.match_substring_regex(raw_tokens.vocabulary, pattern)
            for pattern in (_CLOSING_PUNCTUATION, _ABBREVIATION)
        )
    )
    end_offsets = TokenizedTexts.from_lists(parts).sizes[raw_tokens.codes].cumsum()
    return (
        raw_tokens.replaced(parts),
        end_offsets[is_clause_end.to_numpy(zero_copy_only=False)[raw_tokens.codes]],
    )


def _build_template_view(
    kinds: np.ndarray, values: np.ndarray, bounds: np.ndarray, clause_ends: np.ndarray
) -> TokenView:
    """Merge words into tokens. Names use their last word's hash, as earlier words may be a title or start a sentence."""
    is_start = np.ones(len(kinds) + 1, bool)
    is_start[1:-1] = (kinds[1:] == LITERAL) | (kinds[1:] != kinds[:-1])
    is_start[bounds] = is_start[clause_ends] = True
    starts = np.flatnonzero(is_start)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), values.cumsum()])
    kinds = kinds[starts[:-1]]
    values = np.where(
        kinds == NAME, values[starts[1:] - 1], np.diff(prefix_sums[starts])
    )
    return TokenView(True, kinds, values, starts, np.searchsorted(starts, bounds))


def _classify_words(words: pa.Array, lowercased: pa.Array) -> np.ndarray:
    def is_in(word_list: list[str]) -> pa.Array:
        return pc.is_in(lowercased, pa.array(word_list, lowercased.type))

    masks_by_kind = {
        NUMBER: pc.or_(pc.utf8_is_numeric(words), is_in(NUMBER_WORDS)),
        UNIT: is_in([unit + suffix for unit in UNITS for suffix in ("", "s")]),
        PRONOUN: is_in(PRONOUNS),
        NAME: pc.and_not(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)),
            is_in(FUNCTION_WORDS),
        ),
    }
    conditions = [
        mask.to_numpy(zero_copy_only=False) for mask in masks_by_kind.values()
    ]
    return np.select(conditions, list(masks_by_kind), LITERAL).astype(np.uint8)
