"""Test the pipeline end to end and run every query against empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.frames import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_edge_case_corpus,
    generate_text,
    write_corpus_dataset,
)
from tests.llm.test_toxicity import INSULTS, LABELLED_DOCUMENTS, LABELS
from tests.support import to_multiset

QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = write_corpus_dataset(
        tmp_path,
        documents=LABELLED_DOCUMENTS,
        labels=LABELS,
        benchmark=[(0, generate_text("item", 20))],
    )
    original = generate_text("original", 3000)
    extra_rows = [
        (20, f"{original} {INSULTS[0]}"),
        (21, original),
        (22, original.upper()),
        (23, generate_text("item", 90)),
    ]
    corpus_df = create_edge_case_corpus(spark, *extra_rows)
    expected_dtypes = corpus_df.dtypes
    ids = to_multiset(corpus_df, "doc_id")
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert corpus_df.dtypes == expected_dtypes
        corpus_df = materialize_as_parquet(stage(spark, corpus_df, data_dir))
        removed_by_stage.append(set(ids - (ids := to_multiset(corpus_df, "doc_id"))))
    assert removed_by_stage == [{20}, {2, 3, 4, 22}, {23}, set()]
    empty_and_long_docs = to_multiset(
        corpus_df.filter("doc_id IN (1, 5)"), "decoded", "n_tokens > 0"
    )
    assert empty_and_long_docs == {
        ("", False): 1,
        (dict(EDGE_CASE_DOCUMENTS)[5], True): 1,
    }


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    """Run all queries on empty tables concurrently, since a single small query leaves most cores idle."""
    data_dir = write_corpus_dataset(tmp_path_factory.mktemp("empty corpus"))
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty_tables, query):
    assert on_empty_tables[query].result() == []
