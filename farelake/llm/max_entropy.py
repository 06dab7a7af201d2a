"""A maximum-entropy next-symbol model with feature hashing and a hierarchical softmax.

Symbols are grouped recursively into classes of 16, with frequent symbols closest to the root. A symbol's probability
is the product of one small softmax per ancestor class. The logits of each softmax are its members' log priors plus
one row of weights per context feature. Rows are looked up by hashing the feature with the class, so the model has a
fixed size and each prediction reads only a few rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from farelake.llm.words import HASH_FACTOR

CLASS_SIZE = 16

_SYMBOL_BATCH_SIZE = 4096
# Logit cap: well above anything reached in training, and well below float overflow.
_MAX_LOG_ODDS = 50
# Features are correlated, so each takes only a fraction of the step that would be optimal for it alone.
_DAMPING = 1.5
# Added to each weight's curvature to keep updates small when there are few observations.
_UPDATE_SMOOTHING = 8.0


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree. Symbol nodes are numbered first, then class nodes, with the root last."""

    classes: np.ndarray
    places: np.ndarray
    log_masses: np.ndarray
    log_frequencies: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ClassTree:
        """Assign each node a parent class and a position within it, merging the least frequent nodes first."""
        heap = sorted((count, symbol) for symbol, count in enumerate(counts.tolist()))
        num_classes = max(1, -(-(len(counts) - 1) // (CLASS_SIZE - 1)))
        classes, positions = np.zeros((2, len(counts) + num_classes), np.int64)
        log_priors = np.full((num_classes, CLASS_SIZE), -np.inf, np.float32)
        for class_id in range(num_classes):
            size = len(heap) - (num_classes - 1 - class_id) * (CLASS_SIZE - 1)
            member_counts, members = np.array(
                [heapq.heappop(heap) for _ in range(size)]
            ).T
            classes[members], positions[members] = class_id, np.arange(size)
            log_priors[class_id, :size] = np.log(member_counts / member_counts.sum())
            heapq.heappush(heap, (int(member_counts.sum()), len(counts) + class_id))
        return cls(classes, positions, log_priors, np.log(counts / counts.sum()))

    def choices(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the remaining symbols' indexes, ancestor classes and positions in them, level by level to the root."""
        indexes, nodes = np.arange(len(symbols)), symbols
        while len(nodes):
            classes = self.classes[nodes]
            yield indexes, classes, self.places[nodes]
            below_root = classes < len(self.log_masses) - 1
            indexes = indexes[below_root]
            nodes = classes[below_root] + len(self.log_frequencies)


@dataclass(frozen=True)
class MaxEntropy:
    """A maximum-entropy model with ``weights`` indexed by feature, hash bucket and position within the class.

    Each feature is a tuple of lags into the preceding symbols. Sequences are passed as a flat symbol array and offsets.
    """

    tree: ClassTree
    features: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, features: tuple[tuple[int, ...], ...], hash_bits: int
    ) -> MaxEntropy:
        """Return a zero-weight model that predicts the unigram distribution regardless of context."""
        return cls(
            ClassTree.of(counts),
            features,
            np.zeros((len(features), 2**hash_bits, CLASS_SIZE), np.float32),
        )

    def gains(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each symbol's conditional probability to its unigram probability."""
        log_ratios = -self.tree.log_frequencies[symbols]
        for indexes, _, targets, scores, normalizers in self._predictions(
            symbols, offsets
        ):
            log_ratios[indexes] += np.log(scores.take(targets) / normalizers)
        return log_ratios

    def empty_sums(self) -> np.ndarray:
        """Return a zeroed gradient accumulator, with one extra entry per row for a curvature bound."""
        return np.zeros((*self.weights.shape[:2], CLASS_SIZE + 1), np.float32)

    def add_gradient(
        self, accumulator: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Add the gradient and curvature bound of the sequences' log loss to ``accumulator`` in place."""
        gradient = np.zeros_like(self.weights)
        curvature = np.zeros(self.weights.shape[:2], np.float32)
        # Scatter-add cost scales with the number of updates, so add two adjacent floats at once as a complex number.
        gradient_pairs = gradient.view(np.complex64).reshape(len(self.features), -1)
        columns = np.tile(np.arange(CLASS_SIZE // 2), _SYMBOL_BATCH_SIZE)
        for _, rows, targets, scores, normalizers in self._predictions(
            symbols, offsets
        ):
            errors = scores / normalizers[:, None]
            max_probs = errors.T.copy().max(axis=0)
            errors.ravel()[targets] -= 1
            error_pairs = errors.view(np.complex64).ravel()
            for feature, feature_rows in enumerate(rows):
                flat_indexes = (feature_rows * (CLASS_SIZE // 2)).repeat(
                    CLASS_SIZE // 2
                ) + columns[: len(error_pairs)]
                np.add.at(gradient_pairs[feature], flat_indexes, error_pairs)
                np.add.at(curvature[feature], feature_rows, max_probs)
        accumulator[..., :CLASS_SIZE] += gradient
        accumulator[..., CLASS_SIZE] += curvature

    def updated(self, accumulator: np.ndarray) -> MaxEntropy:
        """Return the model after one gradient descent step, scaled per weight like a damped Newton step."""
        gradient = accumulator[..., :CLASS_SIZE]
        curvature = accumulator[..., CLASS_SIZE:]
        step = (
            _DAMPING
            / len(self.features)
            * gradient
            / (curvature + np.abs(gradient) / 2 + _UPDATE_SMOOTHING)
        )
        return replace(self, weights=self.weights - step)

    def _predictions(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run the forward pass for each batch and tree level.

        Yields symbol indexes, weight row indexes, flat target indexes, unnormalized softmax scores and their row sums.
        """
        hash_shift = np.uint64(65 - self.weights.shape[1].bit_length())
        ones = np.ones(CLASS_SIZE, np.float32)
        for start in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            batch_indexes = np.arange(
                start, min(start + _SYMBOL_BATCH_SIZE, len(symbols))
            )
            context_hashes = self._histories(symbols, offsets, batch_indexes)
            for indexes, classes, positions in self.tree.choices(
                symbols[batch_indexes]
            ):
                hashes = (
                    context_hashes.take(indexes, axis=1) + classes.view(np.uint64)
                ) * HASH_FACTOR
                rows = (hashes >> hash_shift).view(np.int64)
                scores = self.tree.log_masses.take(classes, axis=0)
                for feature_weights, feature_rows in zip(self.weights, rows):
                    scores += feature_weights.take(feature_rows, axis=0)
                np.exp(scores.clip(max=_MAX_LOG_ODDS, out=scores), out=scores)
                yield start + indexes, rows, np.arange(
                    len(positions)
                ) * CLASS_SIZE + positions, scores, scores @ ones

    def _histories(
        self, symbols: np.ndarray, offsets: np.ndarray, indexes: np.ndarray
    ) -> np.ndarray:
        """Hash each feature's context at the given indexes, zero-padding before the start of each sequence."""
        context_lengths = (
            indexes - offsets[np.searchsorted(offsets, indexes, side="right") - 1]
        )
        context_hashes = np.zeros((len(self.features), len(indexes)), np.uint64)
        for hashes, lags in zip(context_hashes, self.features):
            for lag in lags:
                lagged_symbols = symbols.take(indexes - lag, mode="clip") + 1
                hashes += lagged_symbols.astype(np.uint64) * (context_lengths >= lag)
                hashes *= HASH_FACTOR
                hashes ^= hashes >> np.uint64(32)
        return context_hashes
