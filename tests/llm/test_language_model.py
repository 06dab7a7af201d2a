"""Test the unigram baseline against reference SQL, and that the model is normalized and learns from context."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from farelake.llm import language_model, queries
from farelake.llm.language_model import ModelConfig
from farelake.llm.max_entropy import CLASS_SIZE, MaxEntropy
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    run_reference_sql,
    create_dataframe,
    create_edge_case_corpus,
)
from tests.support import assert_tables_equal, to_records


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def create_random_model(vocab_size):
    rng = np.random.default_rng(0)
    model = MaxEntropy.untrained(
        rng.integers(1, 1000, vocab_size), ModelConfig.features, hash_bits=4
    )
    return replace(model, weights=rng.standard_normal(model.weights.shape, np.float32))


@pytest.mark.parametrize("count", [1, 2, 16, 17, 300])
def test_next_token_probabilities_sum_to_one(count):
    model = create_random_model(count)
    token_ids = np.array([[0, count // 2, next_id] for next_id in range(count)]).ravel()
    gains = model.gains(token_ids, np.arange(count + 1) * 3)[2::3]
    assert np.exp(gains + model.tree.log_frequencies).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_matches_finite_difference():
    model = create_random_model(40)
    token_ids = np.arange(60) * 7 % 40
    offsets = np.array([0, 25, 60])
    model.add_gradient(gradient_sums := model.empty_sums(), token_ids, offsets)
    delta = 0.001 * np.random.default_rng(1).standard_normal(
        model.weights.shape, np.float32
    )
    loss_plus, loss_minus = (
        -replace(model, weights=model.weights + step).gains(token_ids, offsets).sum()
        for step in (delta, -delta)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient_sums[..., :CLASS_SIZE] * delta).sum(), rel=0.01
    )


def test_baseline_matches_reference_sql_and_model_outperforms_it_on_held_out_data(
    spark, small
):
    scores = queries.language_model_scores(spark, small).toArrow()
    assert_tables_equal(
        scores.drop_columns("score"), run_reference_sql("unigram_scores", small)
    )
    held_out = [row for row in to_records(scores) if row["held_out"]]
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.8 * len(
        held_out
    )


def test_skip_gram_learns_dependency_that_bigram_misses(spark):
    """The first word of each text determines the last, regardless of the middle word."""
    rng = random.Random(0)
    rows = [
        (doc_id, f"open{doc_id % 4} filler{rng.randrange(9)} close{doc_id % 4}")
        for doc_id in range(2000)
    ]

    def compute_score_margin(features):
        model = language_model.train_language_model(
            create_dataframe(spark, rows), ModelConfig(features, hash_bits=10)
        )
        eval_df = create_dataframe(
            spark, [(1, "open1 filler2 close1"), (2, "open1 filler2 close3")]
        )
        correct, incorrect = sorted(
            language_model.score_documents(eval_df, model).collect()
        )
        return correct.score - incorrect.score

    assert compute_score_margin(((2,),)) > 1 > 5 * abs(compute_score_margin(((1,),)))


def test_scores_edge_case_rows_when_most_counts_come_from_join(spark):
    config = ModelConfig(hash_bits=8, model_words=5, lookup_words=20)
    model = language_model.train_language_model(create_edge_case_corpus(spark), config)
    unseen_doc = (10, "never seen")
    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS for token in tokenize(text)
    )
    expected = Counter()
    for doc_id, text in [*EDGE_CASE_DOCUMENTS, unseen_doc]:
        token_counts = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected[
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            round(base_score, 4),
        ] += 1
    scored_rows = language_model.score_documents(
        create_edge_case_corpus(spark, unseen_doc), model
    ).collect()
    assert (
        Counter((*row[:3], round(row.base_score, 4)) for row in scored_rows) == expected
    )
    assert (
        all(-np.inf < row.score < 0 for row in scored_rows)
        and 0 < len(model.lexicon.words) <= 20
    )
