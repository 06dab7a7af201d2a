"""A sliding-window classifier that scores a text by its highest-scoring window of words.

Each word is fed to the ``recurrent`` network as a learned word embedding, an embedding of its character n-grams, and
the *evidence* of both: their log-odds of occurring in a flagged text. The n-grams let the model generalize to unseen
word forms. See ``window_training`` for training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.recurrent import ForwardPass, Weights, init_weights, sigmoid
from farelake.llm.words import (
    HASH_FACTOR,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    hash_strings,
    sizes_to_segment_ids,
    concat_ranges,
)

WINDOW_WORDS = 128
WINDOW_STRIDE = 96
NGRAM_SIZES = (3, 5, 7)
UNITS = 8
FEATURE_BITS = 21

_EMBEDDING_SIZE = 4
_EMBEDDING_ROWS = 2**16
_INPUTS = 2 * _EMBEDDING_SIZE + 3
_WORD_BATCH_SIZE = 4096
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Features:
    """Hash buckets for the words of a vocabulary and for their character n-grams, flattened in word order."""

    of_words: np.ndarray
    of_ngrams: np.ndarray
    ngram_counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Features:
        """Hash each word and its n-grams. The n-grams include the word boundary markers ``<`` and ``>``."""
        delimited_words = "".join(
            f"<{word or ' '}>" for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(code_points == ord(">")) + 1
        lengths = np.diff(ends, prepend=0)
        remaining_chars = ends.repeat(lengths) - np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        buckets_by_size = []
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = (hashes + np.roll(code_points, 1 - size)) * HASH_FACTOR
            if size in NGRAM_SIZES:
                buckets_by_size.append(_bucket(hashes))
        ngrams = np.stack(buckets_by_size, axis=1)[
            remaining_chars[:, None] >= NGRAM_SIZES
        ]
        counts = sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
        return cls(_bucket(hash_strings(vocabulary)), ngrams, counts)


@dataclass(frozen=True)
class Windows:
    """Overlapping windows covering every word in a batch of texts. A text's last window ends at its last word."""

    words: TokenizedTexts
    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> Windows:
        """Split tokenized texts into sliding windows. A text without words has no windows."""
        sizes = np.minimum(words.sizes, WINDOW_WORDS)
        last_starts = words.sizes - sizes
        counts = np.where(sizes > 0, -(-last_starts // WINDOW_STRIDE) + 1, 0)
        text_ids = sizes_to_segment_ids(counts)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            last_starts[text_ids],
        )
        return cls(words, text_ids, words.bounds[text_ids] + offsets, sizes[text_ids])

    def codes(self, batch: slice) -> np.ndarray:
        """Return the word codes for a batch of windows, shaped (steps, windows). Short windows are padded with -1."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            steps < self.sizes[batch],
            self.words.codes.take(self.starts[batch] + steps, mode="clip"),
            -1,
        )

    def highest(self, scores: np.ndarray) -> pa.Array:
        """Return the words of each text's highest-scoring window, skipping texts without windows."""
        order = np.lexsort((-scores, self.texts))
        top_indices = order[np.diff(self.texts[order], prepend=-1) > 0]
        words = self.words.vocabulary.take(
            self.words.codes[
                concat_ranges(self.starts[top_indices], self.sizes[top_indices])
            ]
        )
        return to_list_array(words, sizes_to_offsets(self.sizes[top_indices]))


@dataclass(frozen=True)
class WindowClassifier:
    """Trained lookup tables and network weights, about 10 MB regardless of the training data."""

    evidence: np.ndarray
    word_embeddings: np.ndarray
    ngram_embeddings: np.ndarray
    network: Weights

    @classmethod
    def untrained(
        cls, log_odds: np.ndarray, rng: np.random.Generator
    ) -> WindowClassifier:
        """Initialize a classifier with the given log-odds per feature bucket, zero embeddings and random weights."""
        embeddings = np.zeros((2, _EMBEDDING_SIZE, _EMBEDDING_ROWS), np.float32)
        return cls(log_odds, *embeddings, init_weights(_INPUTS, UNITS, rng))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum window probability for each text, or 0 for a text without words."""
        windows = Windows.of(words_of(texts))
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.texts, sigmoid(self.logits(windows)))
        return pa.array(scores)

    def logits(self, windows: Windows) -> np.ndarray:
        """Run the network in batches and return one logit per window."""
        inputs = self.inputs(windows.words.vocabulary)
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            codes = windows.codes(batch := slice(start, start + _WINDOW_BATCH_SIZE))
            logits[batch] = ForwardPass(
                self.network, inputs.take(codes, axis=0), codes >= 0
            ).logits
        return logits

    def inputs(self, vocabulary: pa.Array) -> np.ndarray:
        """Build the input vectors for a vocabulary of any size in batches, and append a padding row."""
        batches = (
            vocabulary[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(vocabulary), _WORD_BATCH_SIZE)
        )
        return with_padding(*(self.inputs_of(Features.of(batch)) for batch in batches))

    def inputs_of(self, features: Features) -> np.ndarray:
        """Build each word's input: word embedding, mean n-gram embedding, word log-odds, max and mean n-gram log-odds."""
        starts = sizes_to_offsets(features.ngram_counts)[:-1]
        ngram_log_odds = self.evidence.take(features.of_ngrams)
        ngram_vectors = self.ngram_embeddings.take(
            _embedding_row(features.of_ngrams), axis=1
        )
        columns = [
            *self.word_embeddings.take(_embedding_row(features.of_words), axis=1),
            *np.add.reduceat(ngram_vectors, starts, axis=1) / features.ngram_counts,
            self.evidence[features.of_words],
            np.maximum.reduceat(ngram_log_odds, starts),
            np.add.reduceat(ngram_log_odds, starts) / features.ngram_counts,
        ]
        return np.stack(columns, axis=1, dtype=np.float32)

    def move_embeddings(self, features: Features, updates: np.ndarray) -> None:
        """Apply updates of each word's input vector to the underlying word and n-gram embeddings in place."""
        for word_row, update in zip(self.word_embeddings, updates.T):
            np.add.at(word_row, _embedding_row(features.of_words), update)
        for ngram_row, update in zip(
            self.ngram_embeddings, updates.T[_EMBEDDING_SIZE:]
        ):
            ngram_updates = (
                (update / features.ngram_counts)
                .astype(np.float32)
                .repeat(features.ngram_counts)
            )
            np.add.at(ngram_row, _embedding_row(features.of_ngrams), ngram_updates)


def words_of(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words."""
    words = TokenizedTexts.between_spaces(texts)
    return words.replaced(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), NOT_ALPHANUMERIC)
    )


def with_padding(*inputs: np.ndarray) -> np.ndarray:
    """Stack the inputs and append a row of zeros, which the padding code -1 indexes."""
    return np.vstack([*inputs, np.zeros(_INPUTS, np.float32)])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _embedding_row(buckets: np.ndarray) -> np.ndarray:
    return buckets & (_EMBEDDING_ROWS - 1)
