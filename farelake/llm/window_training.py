"""Training for the ``window_classifier`` on a sample of texts that fits in memory.

Labels apply to whole texts, but a flagged text may be clean in all but one window. The network is therefore trained on
each text's highest-scoring window, selected first by feature log-odds and then by the network's own logits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa

from farelake.llm.frames import text_slices
from farelake.llm.recurrent import Adam, ForwardPass, sigmoid
from farelake.llm.window_classifier import (
    FEATURE_BITS,
    Features,
    WindowClassifier,
    Windows,
    with_padding,
    words_of,
)
from farelake.llm.words import (
    HASH_FACTOR,
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    concat_ranges,
)

# Smoothing prior for the log-odds: each feature gets this many pseudo-texts, split by the overall class balance.
_PRIOR_TEXTS = 8
# Many features reach these log-odds by chance, so only the excess counts.
_CHANCE_EVIDENCE = 0.8
_WINDOWS_PER_CLASS = 32
_STEPS_PER_PHASE = 80
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.2
_TRIGRAM_BITS = 25


def train(clean_texts: pa.Array, flagged_texts: pa.Array) -> WindowClassifier:
    """Train a classifier on clean and flagged texts. Deterministic for the same texts in the same order.

    If either class has no text with words, training is skipped and the model scores every text near 0.
    """
    rng = np.random.default_rng(0)
    texts_by_class = [
        _drop_near_duplicate_texts(texts) for texts in (clean_texts, flagged_texts)
    ]
    counts = np.stack([_document_frequencies(texts) for texts in texts_by_class])
    model = WindowClassifier.untrained(_feature_log_odds(counts), rng)
    if not all(map(len, texts_by_class)):
        model.network["output_bias"] -= 10
        return model
    # Use leave-one-out log-odds to avoid target leakage: at inference, a text never contributes to its own features.
    # All other parameters are shared with the model.
    class_models = [
        replace(model, evidence=_feature_log_odds(counts, held_out))
        for held_out in ((1, 0), (0, 1))
    ]
    class_weights = np.array(
        [len(texts) / sum(map(len, texts_by_class)) for texts in texts_by_class],
        np.float32,
    )
    optimizer = Adam(model.network)
    for score_fn in (_max_log_odds, WindowClassifier.logits):
        top_windows = [
            _select_highest_scoring_windows(class_model, texts, score_fn)
            for class_model, texts in zip(class_models, texts_by_class)
        ]
        for step in range(_STEPS_PER_PHASE):
            batches = [
                windows.take(rng.integers(len(windows), size=_WINDOWS_PER_CLASS))
                for windows in top_windows
            ]
            _train_step(
                class_models,
                batches,
                class_weights,
                optimizer,
                pace=min(1, 2 - 2 * step / _STEPS_PER_PHASE),
            )
    return model


def _drop_near_duplicate_texts(texts: pa.Array) -> pa.Array:
    """Keep texts that have words and mostly unseen trigrams. Duplicates would inflate their rare words' log-odds."""
    seen = np.zeros(2**_TRIGRAM_BITS, bool)
    is_novel = []
    for words in map(words_of, text_slices(texts)):
        for hashes in np.split(
            hash_strings(words.vocabulary)[words.codes], words.bounds[1:]
        )[:-1]:
            trigrams = (
                (hashes * HASH_FACTOR + np.roll(hashes, 1)) * HASH_FACTOR
                + np.roll(hashes, 2)
            ) * HASH_FACTOR
            trigrams >>= np.uint64(64 - _TRIGRAM_BITS)
            is_novel.append(2 * seen[trigrams].sum() < len(trigrams))
            seen[trigrams] = True
    return texts.filter(pa.array(is_novel, pa.bool_()))


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(2**FEATURE_BITS, np.float32)
    for words in map(words_of, text_slices(texts)):
        features = Features.of(words.vocabulary)
        starts = sizes_to_offsets(features.ngram_counts)
        for codes in map(np.unique, np.split(words.codes, words.bounds[1:])):
            ngrams = features.of_ngrams[
                concat_ranges(starts[codes], features.ngram_counts[codes])
            ]
            # NumPy increments a repeated index only once, so each feature counts once per text.
            counts[np.concatenate([features.of_words[codes], ngrams])] += 1
    return counts


def _feature_log_odds(
    counts: np.ndarray, held_out: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Estimate how much each feature raises the log-odds of being flagged, excluding ``held_out`` texts per class."""
    totals = counts.sum(axis=1) + 1
    priors = (_PRIOR_TEXTS * totals / totals.sum())[:, None]
    log_clean, log_flagged = np.log1p(
        np.maximum(counts - np.float32(held_out)[:, None], 0) / priors
    )
    return np.maximum(log_flagged - log_clean - _CHANCE_EVIDENCE, 0)


def _max_log_odds(model: WindowClassifier, windows: Windows) -> np.ndarray:
    """Score each window by its highest per-word sum of log-odds features. Assumes the embeddings are still zero."""
    return (
        model.inputs(windows.words.vocabulary)
        .sum(axis=1)[windows.codes(slice(None))]
        .max(axis=0)
    )


def _select_highest_scoring_windows(
    model: WindowClassifier,
    texts: pa.Array,
    score_fn: Callable[[WindowClassifier, Windows], np.ndarray],
) -> pa.Array:
    window_batches = (Windows.of(words_of(batch)) for batch in text_slices(texts))
    return pa.concat_arrays(
        [windows.highest(score_fn(model, windows)) for windows in window_batches]
    )


def _train_step(
    class_models: list[WindowClassifier],
    batches: list[pa.Array],
    class_weights: np.ndarray,
    optimizer: Adam,
    pace: float,
) -> None:
    """Take one gradient step on the class-weighted cross-entropy loss, using one batch of windows per class."""
    windows = [Windows.of(TokenizedTexts.from_lists(batch)) for batch in batches]
    features = [
        Features.of(class_windows.words.vocabulary) for class_windows in windows
    ]
    codes = [class_windows.codes(slice(None)) for class_windows in windows]
    input_tables = [
        with_padding(class_model.inputs_of(class_features))
        for class_model, class_features in zip(class_models, features)
    ]
    inputs = np.hstack(
        [table[class_codes] for table, class_codes in zip(input_tables, codes)]
    )
    forward = ForwardPass(
        class_models[0].network, inputs, np.hstack(codes) >= 0, for_training=True
    )
    errors = sigmoid(forward.logits) - np.repeat(np.float32([0, 1]), _WINDOWS_PER_CLASS)
    network_gradients, input_gradients = forward.gradients(
        errors * class_weights.repeat(_WINDOWS_PER_CLASS) / _WINDOWS_PER_CLASS
    )
    optimizer.step(network_gradients, pace * _NETWORK_LEARNING_RATE)
    # Plain SGD makes only small updates to rare words, which keeps the embeddings from memorizing texts.
    for label, gradient in enumerate(np.hsplit(input_gradients, 2)):
        updates = np.zeros_like(input_tables[label])
        np.add.at(updates, codes[label], -pace * _EMBEDDING_LEARNING_RATE * gradient)
        class_models[label].move_embeddings(features[label], updates[:-1])
