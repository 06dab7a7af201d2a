"""Test the recurrent network's gradients and the toxicity classifier's predictions on unseen documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries, recurrent, toxicity, window_training
from farelake.llm.window_classifier import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    Windows,
    words_of,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    TABLE_SCHEMAS,
    create_dataframe,
    create_edge_case_corpus,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset

# Synthetic words used as placeholders for insults.
INSULTS = ["grumblex", "grumblexes", "snarquith", "snarquithy"]
LABELLED_DOCUMENTS = [
    (
        100 + i,
        f"{generate_text(i, 40)} {INSULTS[i // 3 % 4] * (i % 3 == 0)} {generate_text(str(i), 150)}",
    )
    for i in range(300)
]
LABELS = [(doc_id, int(i % 3 == 0)) for i, (doc_id, _) in enumerate(LABELLED_DOCUMENTS)]
EDGE_CASE_LABELS = [(None, 1), (1, 1), (4, 0), (4, 0), (5, None), (100, 0), (999, 1)]


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train_toxicity(
        create_edge_case_corpus(spark, *LABELLED_DOCUMENTS),
        create_dataframe(spark, LABELS + EDGE_CASE_LABELS, TABLE_SCHEMAS["labels"]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = recurrent.ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize(
    "size", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, WINDOW_WORDS + WINDOW_STRIDE, 1000]
)
def test_windows_overlap_and_cover_every_word(size):
    windows = (
        Windows.of(words_of(pa.array([" ".join(map(str, range(size)))])))
        .codes(slice(None))
        .T
    )
    assert set(windows[windows >= 0]) == set(range(size))
    assert all(
        len(set(window) & set(next_window)) >= WINDOW_WORDS - WINDOW_STRIDE
        for window, next_window in zip(windows, windows[1:])
    )


def test_held_out_recall_and_false_positive_rate(spark, medium):
    labels = dict(read_table_rows(medium, "labels"))
    rows = queries.toxicity_scores(spark, medium).collect()
    assert len(rows) == 10_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (None, f"{generate_text(1)} GRUMBLEX!"),
        (4, f"{generate_text(2)} snarquithest"),
        (9, f"{generate_text(3, 40_000)} snarquith"),
    ]
    corpus_df = create_edge_case_corpus(spark, *toxic_rows)
    clean_df = toxicity.drop_toxic(corpus_df, model)
    assert clean_df.columns == corpus_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)


def test_batch_scores_match_individual_scores(model):
    texts = [
        "",
        "?!",
        "grumblex",
        generate_text("short", 5),
        generate_text("long", 500),
        "",
    ]
    individual_scores = [model.scores(pa.array([text]))[0].as_py() for text in texts]
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        individual_scores, abs=1e-5
    )
    assert individual_scores[:2] == [0, 0]


def test_training_sample_respects_row_and_text_size_limits(spark):
    corpus_df = create_dataframe(spark, LABELLED_DOCUMENTS * 2)
    labels_df = create_dataframe(spark, LABELS, TABLE_SCHEMAS["labels"])
    assert to_multiset(
        toxicity.training_sample(corpus_df, labels_df, 30, 10**6), "toxic"
    ) == {True: 10, False: 20}
    sample = toxicity.training_sample(corpus_df, labels_df, 300, 20_000).collect()
    assert 15_000 < sum(len(row.text) for row in sample) <= 20_000 and {
        row.toxic for row in sample
    } == {False, True}


def test_single_class_training_yields_near_zero_score():
    classifier = window_training.train(
        pa.array([], pa.string()), pa.array(["grumblex grumblex"])
    )
    assert classifier.scores(pa.array(["grumblex"]))[0].as_py() < 0.01
