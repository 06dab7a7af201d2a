"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Both sides are normalized with ``templates`` and split into sliding windows, which are joined on their hashes. A Bloom
filter built from the benchmark windows drops nearly all non-matching windows before the shuffle. Windows that match at
the same offset form an *alignment*. An alignment is accepted if its slots are consistent: each name or number in the
item maps to a single name or number in the document. Texts that only share boilerplate tend to fail this check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from farelake.llm.frames import (
    batch_slices,
    document_key,
    materialize_as_parquet,
    unique_column_name,
    sanitize_text,
)
from farelake.llm.templates import KIND_BITS, NUMBER, TokenView, build_token_views
from farelake.operators.joins import broadcast_if_small, materialize_for_join

_SLICE_BYTES = 4 * 1024**2
_WINDOW_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, text_words long, text_tokens long, templated boolean, width long, "
    "hash long, place long, first_word long, last_word long, slots array<long>"
)
# Cap the Bloom filter at 32 MB of 64-bit cells. A saturated filter only lets more false positives into the join.
_MAX_FILTER_CELLS = 2**22
# Offsets of the three 6-bit fields of a hash that select its bits within a filter cell.
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows span ``window_tokens`` tokens (or the whole item, if shorter) and need at least ``min_literal_words``
    non-placeholder words. Consistent alignments must cover ``min_words`` item words or a ``min_coverage`` fraction.
    Consistency is the smaller of the two sides' distinct slot value counts divided by the number of distinct slot
    pairs. Different numbers that map to the same number still count as distinct, since that happens by chance. Items
    with fewer than ``min_item_words`` words are skipped because they would match everywhere.
    """

    window_tokens: int = 8
    min_literal_words: int = 3
    min_words: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.85
    min_item_words: int = 5


def find_contamination(
    corpus: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    ``matched_words`` counts the item words found, ``verbatim_words`` counts those found unchanged, and ``coverage``
    is the fraction of item words matched. ``changed_slots`` counts the substituted values. ``first_word`` and
    ``last_word`` give the span of the matches in the document.

    Texts are never truncated, and null or empty texts match nothing. Tied items are all reported, and null ids are
    preserved. Rows with the same id and text are deduplicated. Other columns are ignored. The result is empty if
    either input is empty.
    """
    matches = _find_matches(corpus, benchmark, criteria)
    return matches.select(
        "key.doc_id", col("item_key.doc_id").alias("item_id"), "*"
    ).drop("key", "item_key")


def drop_contaminated(
    corpus: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, preserving all columns and duplicates."""
    join_key = unique_column_name(corpus, "key")
    contaminated = (
        _find_matches(corpus, benchmark, criteria)
        .select(col("key").alias(join_key))
        .distinct()
    )
    return (
        corpus.withColumn(join_key, document_key())
        .join(materialize_for_join(contaminated), join_key, "left_anti")
        .drop(join_key)
    )


@dataclass(frozen=True)
class _WindowBloomFilter:
    """A blocked Bloom filter of window hashes (three bits in one cell per hash), plus the window widths it covers."""

    cells: np.ndarray
    widths: frozenset[int]

    @classmethod
    def of(cls, windows: DataFrame) -> _WindowBloomFilter:
        count, widths = windows.agg(F.count("*"), collect_set("width")).first()
        cells = np.zeros(
            min(2 ** (2 * count).bit_length(), _MAX_FILTER_CELLS), np.int64
        )
        masks = (
            expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
            for shift in _BIT_SHIFTS
        )
        cell_index = col("hash").bitwiseAND(len(cells) - 1)
        cell_masks = (
            windows.groupBy(cell_index)
            .agg(bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells, frozenset(widths))

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        bits = self.cells[hashes & (len(self.cells) - 1)]
        bits = reduce(
            np.bitwise_and, (bits >> (hashes >> shift & 63) for shift in _BIT_SHIFTS)
        )
        return np.flatnonzero(bits & 1)


def _find_matches(
    corpus: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    item_windows = _build_benchmark_windows(benchmark, criteria)
    candidates = _extract_windows(
        corpus, criteria.window_tokens, _WindowBloomFilter.of(item_windows)
    )
    item_windows = item_windows.withColumnsRenamed(
        {c: f"item_{c}" for c in item_windows.columns if c != "hash"}
    )
    pairs = col("slot_pairs")
    return (
        _group_by_alignment(candidates.join(broadcast_if_small(item_windows), "hash"))
        .filter(
            _count_distinct_slot_values(pairs) >= criteria.min_consistency * size(pairs)
        )
        .groupBy("key", "item_key")
        .agg(
            size(_collect_array_union("item_words")).alias("matched_words"),
            size(
                _collect_array_union(when(~col("templated"), col("item_words")))
            ).alias("verbatim_words"),
            (size(_collect_array_union("item_words")) / F.max("item_text_words")).alias(
                "coverage"
            ),
            F.max(
                size(F.filter(pairs, lambda pair: pair["slots"] != pair["item_slots"]))
            ).alias("changed_slots"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .filter(
            (col("matched_words") >= criteria.min_words)
            | (col("coverage") >= criteria.min_coverage)
        )
    )


def _count_distinct_slot_values(pairs: Column) -> Column:
    """Return the smaller of the two sides' distinct slot value counts. It equals the pair count if fully consistent."""

    def get_document_value(pair: Column) -> Column:
        is_number = pair["slots"].bitwiseAND(2**KIND_BITS - 1) == NUMBER
        return when(is_number, xxhash64(pair)).otherwise(pair["slots"])

    values_by_side = (transform(pairs, get_document_value), pairs["item_slots"])
    return least(*(size(array_distinct(values)) for values in values_by_side))


def _group_by_alignment(joined_df: DataFrame) -> DataFrame:
    """Aggregate windows that match at the same offset. The collected arrays are bounded by the item's length."""
    shift = col("place") - col("item_place")
    return joined_df.groupBy(
        "key", "item_key", "item_text_words", "templated", shift.alias("shift")
    ).agg(
        sort_array(
            _collect_array_union(sequence("item_first_word", "item_last_word"))
        ).alias("item_words"),
        _collect_array_union(arrays_zip("slots", "item_slots")).alias("slot_pairs"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )


def _collect_array_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _build_benchmark_windows(
    benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    windows = _extract_windows(
        benchmark.select(col("item_id").alias("doc_id"), "text"), criteria.window_tokens
    )
    return materialize_as_parquet(
        windows.filter(
            col("width") == least("text_tokens", lit(criteria.window_tokens))
        )
        .filter(col("width") - size("slots") >= criteria.min_literal_words)
        .filter(col("text_words") >= criteria.min_item_words)
        .distinct()
    )


def _extract_windows(
    corpus: DataFrame, max_width: int, bloom_filter: _WindowBloomFilter | None = None
) -> DataFrame:
    """Extract sliding windows of every width up to ``max_width``, optionally prefiltered by a Bloom filter."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, _SLICE_BYTES):
            for view in build_token_views(batch["text"]):
                for width, unsigned_hashes in view.window_hashes(max_width):
                    hashes = unsigned_hashes.view(np.int64)
                    if not bloom_filter or width in bloom_filter.widths:
                        starts = (
                            bloom_filter.candidates(hashes)
                            if bloom_filter
                            else np.arange(len(hashes))
                        )
                        yield _build_window_batch(
                            batch["key"], view, width, hashes, starts
                        )

    return corpus.select(
        document_key().alias("key"), sanitize_text("text").alias("text")
    ).mapInArrow(generate_windows, _WINDOW_SCHEMA)


def _build_window_batch(
    keys: pa.Array, view: TokenView, width: int, hashes: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    text_indices = np.searchsorted(view.bounds, starts, side="right") - 1
    in_bounds = starts + width <= view.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    text_starts = view.bounds[text_indices]
    text_ends = view.bounds[text_indices + 1]
    word_offsets = view.word_starts[text_starts]
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "text_words": view.word_starts[text_ends] - word_offsets,
            "text_tokens": text_ends - text_starts,
            "templated": np.full(len(starts), view.templated),
            "width": np.full(len(starts), width),
            "hash": hashes[starts],
            "place": starts - text_starts,
            "first_word": view.word_starts[starts] - word_offsets,
            "last_word": view.word_starts[starts + width] - 1 - word_offsets,
            "slots": view.slots(starts, width),
        }
    )
