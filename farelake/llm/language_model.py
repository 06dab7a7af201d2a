"""Train a language model on a corpus and score documents by their log probability.

Training first counts every token; that table grows with the corpus and stays distributed. The counts with add-one
smoothing form the unigram *base* model. The ``max_entropy`` model then learns how the preceding words change a token's
probability: at each step, tasks compute per-partition gradients and Spark sums them.

Only the most frequent words are sent to the tasks. The rest cannot be hot keys, so their counts come from a join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from farelake.functions.columns import or_zero
from farelake.llm.frames import batch_slices, select_id_and_text, materialize_as_parquet
from farelake.llm.max_entropy import MaxEntropy
from farelake.llm.words import TokenizedTexts, to_list_array, sizes_to_offsets

# End-of-text token. It cannot collide with a real word.
END_TOKEN = " "

# Counting benefits from large slices, where more words repeat. The model needs far more memory per word.
_COUNT_SLICE_BYTES = 6 * 1024**2
_MODEL_SLICE_BYTES = 3 * 1024**2
_GRADIENT_BLOCKS = 256
_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters, all independent of the corpus.

    ``features`` defaults to the bigram, trigram and skip-bigram, each with ``2**hash_bits`` rows of weights. Up to
    ``model_words`` words get their own symbol. The rest share one out-of-vocabulary symbol, whose probability is split
    among them by count. Up to ``lookup_words`` words are sent to the tasks. Each document is used in exactly one of
    the training ``steps``.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    hash_bits: int = 16
    model_words: int = 2**14
    lookup_words: int = 2**18
    steps: int = 3


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts, by descending count. The first ``modelled`` are model symbols."""

    words: pa.Array
    counts: np.ndarray
    modelled: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the ``count`` of every ``word`` in the training corpus."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: MaxEntropy


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, split on ASCII whitespace and append ``END_TOKEN`` to each text."""
    words = TokenizedTexts.between_spaces(pc.ascii_lower(texts.cast(pa.string())))
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        codes,
        sizes_to_offsets(words.sizes + 1),
    )


def train_language_model(
    corpus: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Train on every row of the corpus, including duplicates. An empty corpus gives an empty vocabulary."""
    texts = select_id_and_text(corpus)
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    train_tokens, distinct_tokens = counts.agg(
        or_zero(F.sum("count")), count("*")
    ).first()
    lexicon = _build_lexicon(counts, config)
    smoothed_counts = lexicon.counts[: lexicon.modelled] + 1
    smoothed_counts = np.append(
        smoothed_counts, train_tokens + distinct_tokens + 1 - smoothed_counts.sum()
    )
    network = MaxEntropy.untrained(smoothed_counts, config.features, config.hash_bits)
    # Each task emits a full gradient, so use as few partitions as the size of the minibatch allows.
    num_partitions = max(1, math.ceil(texts.rdd.getNumPartitions() / config.steps))
    for step in range(config.steps):
        minibatch = texts.filter(
            pmod(xxhash64("doc_id"), lit(config.steps)) == step
        ).coalesce(num_partitions)
        network = network.updated(
            _compute_gradient(
                minibatch, lexicon.words.take(np.arange(lexicon.modelled)), network
            )
        )
    return LanguageModel(counts, train_tokens, distinct_tokens, lexicon, network)


def score_documents(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of the corpus.

    The scores are the log10 probability of the whole text under the base model and the full model. A token is known if
    it appeared in training. A null or empty text is scored as just the end token. Null ids and duplicate rows are
    preserved, other columns are ignored, and an empty corpus returns no rows.
    """
    partial_scores = _score_with_lexicon(corpus, model.lexicon, model.network)
    scored_df = materialize_as_parquet(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored_df.select("row", explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = (
        col("log_counts") + or_zero("rare_log_counts") - col("n_tokens") * log_total
    )
    return scored_df.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + or_zero("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        least(base_score + col("gain"), lit(0.0)).alias("score"),
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, _COUNT_SLICE_BYTES):
        tokens = tokenize(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
        yield pa.record_batch({"word": tokens.vocabulary, "count": counts}).filter(
            counts > 0
        )


def _build_lexicon(counts: DataFrame, config: ModelConfig) -> Lexicon:
    """Collect up to ``lookup_words`` top words, using a count histogram (at most 1,000 buckets) to pick the cutoff."""
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    cutoff, cumulative_words = math.inf, 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_words += bucket_size
        if cumulative_words <= config.lookup_words:
            cutoff = bucket_id
    top_words = (
        counts.filter(bucket >= cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    num_modelled = min(len(top_words), config.model_words)
    return Lexicon(
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
        num_modelled,
    )


def _compute_gradient(
    texts: DataFrame, symbols: pa.Array, network: MaxEntropy
) -> np.ndarray:
    """Compute the gradient over all texts. Partial sums are reduced by block, so the driver collects only one total."""

    def compute_partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = network.empty_sums()
        for batch in batch_slices(batches, _MODEL_SLICE_BYTES):
            tokens = tokenize(batch["text"])
            network.add_gradient(
                sums, _lookup_token_indices(tokens, symbols), tokens.bounds
            )
        return _serialize_gradient_blocks(
            enumerate(np.array_split(sums.ravel(), _GRADIENT_BLOCKS))
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_gradient_blocks(_sum_gradient_blocks(batches).items())

    schema = "block long, sums binary"
    block_sums = (
        texts.mapInArrow(compute_partial, schema)
        .repartition("block")
        .mapInArrow(merge_partials, schema)
    )
    gradient = network.empty_sums()
    blocks = np.array_split(gradient.ravel(), _GRADIENT_BLOCKS)
    for block_id, sums in _sum_gradient_blocks(
        block_sums.toArrow().to_batches()
    ).items():
        blocks[block_id][:] = sums
    return gradient


def _lookup_token_indices(tokens: TokenizedTexts, words: pa.Array) -> np.ndarray:
    """Return each token's index in ``words``, or ``len(words)`` for out-of-vocabulary tokens."""
    return (
        pc.index_in(tokens.vocabulary, words)
        .fill_null(len(words))
        .to_numpy()[tokens.codes]
    )


def _serialize_gradient_blocks(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for block_id, sums in blocks:
        if sums.any():
            yield pa.record_batch(
                {"block": [block_id], "sums": [sums.astype(np.float32).tobytes()]}
            )


def _sum_gradient_blocks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = defaultdict(float)
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] += np.frombuffer(sums.as_buffer(), np.float32).astype(
                float
            )
    return totals


def _score_with_lexicon(
    corpus: DataFrame, lexicon: Lexicon, network: MaxEntropy
) -> DataFrame:
    """Compute each text's partial scores from the lexicon, returning out-of-lexicon tokens as ``rare_words``."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(lexicon.counts + 1), 0)
        for batch in batch_slices(batches, _MODEL_SLICE_BYTES):
            tokens = tokenize(batch["text"])
            ranks = _lookup_token_indices(tokens, lexicon.words)
            starts = tokens.bounds[:-1]
            is_rare = ranks == len(lexicon.words)
            rare_offsets = sizes_to_offsets(is_rare)[tokens.bounds]
            gains = network.gains(np.minimum(ranks, lexicon.modelled), tokens.bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_frequent": tokens.sizes - np.diff(rare_offsets),
                    "log_counts": np.add.reduceat(log_counts[ranks], starts),
                    "gain": np.add.reduceat(gains, starts) / math.log(10),
                    "rare_words": to_list_array(
                        tokens.vocabulary.take(tokens.codes[is_rare]), rare_offsets
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_frequent long, log_counts double, gain double, rare_words array<string>"
    return select_id_and_text(corpus).mapInArrow(score_partition, schema)
