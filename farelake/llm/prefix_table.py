"""Byte-pair encoding (BPE) by dynamic programming, using a table of the last piece of every prefix.

Standard BPE repeatedly merges the adjacent symbols that form the highest-scoring piece, taking the leftmost on a tie.
A piece sequence is the encoding of its text if and only if every adjacent pair is *compatible*: encoding the pair's
concatenated text yields the same two pieces. So among the pieces that end a prefix, exactly one is compatible with the
last piece of the prefix before it. The table is filled in one linear-time pass, and backtracking recovers the encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

_CACHE_SIZE = 2**18
_NO_MERGE = -math.inf


class PrefixTable:
    """A BPE tokenizer that splits words into vocabulary pieces, given a score for each piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._states = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        memoize = lru_cache(_CACHE_SIZE)
        self._advance, self._merges = memoize(self._find_state), memoize(
            self._trace_merges
        )
        self.compatible = memoize(self._test_pair)

    def pieces_backwards(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces in reverse order. An out-of-vocabulary character becomes its own piece.

        Table entries are reused for the prefix shared with the previous word, so sorted input is fastest.
        """
        advance = self._advance
        compatible = self.compatible
        prev_word, states, last_pieces = "", [""], [""]
        for word in words:
            prefix_length = 0
            for prev_char, current_char in zip(prev_word, word):
                if prev_char != current_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], last_pieces[prefix_length + 1 :]
            for char in word[prefix_length:]:
                state, matches = advance(states[-1] + char)
                for piece in matches:
                    if compatible(last_pieces[-len(piece)], piece):
                        break
                else:
                    piece = char
                states.append(state)
                last_pieces.append(piece)
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := last_pieces[end])
                end -= len(piece)
            yield pieces
            prev_word = word

    def _find_state(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the next Aho-Corasick state: the longest suffix of ``text`` that is a prefix of some piece.

        Also return the multi-character pieces that end here and are reachable by BPE merges, longest first.
        """
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._states
        ]
        pieces = (
            suffix for suffix in suffixes if len(suffix) > 1 and suffix in self._scores
        )
        return suffixes[0], tuple(
            piece for piece in pieces if self._merges(piece)[-1][1] == piece
        )

    def _trace_merges(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece's text and return the next merge score, first symbol and last symbol at each step."""
        symbols, steps = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NO_MERGE:
                return steps
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _test_pair(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in score order and check that no merge across their boundary takes priority."""
        if not left:
            return True
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        left_score, _, tail = next(left_steps)
        right_score, head, _ = next(right_steps)
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_steps)
            else:
                right_score, head, _ = next(right_steps)
