"""Test that the threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries, top_k
from tests.llm.support import (
    run_reference_sql,
    create_dataframe,
    with_conflicting_columns,
    write_corpus_dataset,
)
from tests.support import assert_tables_equal

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidate_rows
        ]
        top_matches = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, start=1)
        )


def test_query_matches_reference_sql(spark, medium):
    assert_tables_equal(
        queries.nearest_vectors(spark, medium),
        run_reference_sql("nearest_vectors", medium),
    )


def test_edge_case_embeddings_match_reference_sql(spark, tmp_path):
    invalid_vectors = [None, [1, None], [math.nan, 1], [1, -math.inf]]
    vectors = [
        [0.5, -0.0001],
        [0, 0],
        [],
        [3],
        [1e12, 0.001],
        [-1, 2, 3],
        *invalid_vectors,
    ]
    data_dir = write_corpus_dataset(
        tmp_path, embeddings=list(zip(range(-100, 1000, 100), vectors))
    )
    assert_tables_equal(
        queries.nearest_vectors(spark, data_dir),
        run_reference_sql("nearest_vectors", data_dir),
    )


def test_tie_breaking_across_blocks_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [1, 1, 0] if vec_id % 3 else rng.choices([-1, 0, 1], k=3))
        for vec_id in range(200)
    ]
    edge_case_rows = [(None, [9, 9, 9]), (500, None), (501, [9, None, 9]), *rows[:20]]
    vectors_df = with_conflicting_columns(
        create_dataframe(spark, rows + edge_case_rows, VECTOR_SCHEMA)
    )
    actual_df = top_k.top_k_search(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, k=4, block_rows=32
    )
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_top_k(rows[::2], rows, 4)
    )


@pytest.mark.parametrize("spread", [3, 1000])
def test_search_terminates_early_with_exact_results(spread):
    vectors = np.random.default_rng(0).normal(0, spread, (10_000, 3)).round()
    index = top_k.SortedLists(np.arange(len(vectors)), vectors)
    ids, scores = index.search(np.arange(10), vectors[:10], k=5)
    rows = list(enumerate(vectors.astype(int).tolist()))
    assert list(zip(ids.ravel(), scores.ravel())) == [
        row[2:] for row in brute_force_top_k(rows[:10], rows, 5)
    ]
    assert index.scored_pairs < 0.3 * 10 * len(vectors)


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_dataframe(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_dataframe(spark, [], VECTOR_SCHEMA)
    assert (
        top_k.top_k_search(vectors_df, empty_df).isEmpty()
        and top_k.top_k_search(empty_df, vectors_df).isEmpty()
    )
