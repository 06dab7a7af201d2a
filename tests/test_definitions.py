"""Test each query against its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelake import definitions
from farelake.registry import QUERIES
from tests.support import assert_tables_equal, run_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]
CHRONOLOGICAL_ORDER = [("year", "ascending"), ("month", "ascending")]
# All of these sort orders use NULLS LAST.
SORT_ORDERS = {
    "insight_driver_earnings": [
        ("earnings_per_trip", "descending"),
        ("day_of_week", "ascending"),
    ],
    "insight_underserved_areas": [("total_demand", "descending")],
    "insight_peak_day": [("total_revenue", "descending")],
    "insight_market_growth": CHRONOLOGICAL_ORDER,
    "insight_shared_matching": CHRONOLOGICAL_ORDER,
    "insight_wav_gap": CHRONOLOGICAL_ORDER,
    "silver_month_counts": CHRONOLOGICAL_ORDER,
}


def select_generated_dataset(query_name):
    """Choose a query's dataset. Reports need the larger one to return any rows; jobs that write files do not."""
    return (
        "small"
        if QUERIES[query_name].__module__.startswith("farelake.reports")
        else "tiny"
    )


CASES = [
    (name, dataset)
    for name in QUERIES_WITH_SQL
    for dataset in (select_generated_dataset(name), "odd", "empty")
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently and yield their futures, since one small query leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    unique_cases = dict.fromkeys((case["name"], case["dataset"]) for case in cases)

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in unique_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_matches_reference_sql(results, request, name, dataset):
    assert_tables_equal(
        results[name, dataset].result(),
        run_reference_sql(name, request.getfixturevalue(dataset)),
    )


@pytest.mark.parametrize(
    ("name", "dataset"), [case for case in CASES if case[0] in SORT_ORDERS]
)
def test_query_returns_rows_in_expected_order(results, name, dataset):
    result = (
        results[name, dataset]
        .result()
        .select([column for column, _ in SORT_ORDERS[name]])
    )
    assert result.equals(result.sort_by(SORT_ORDERS[name]))


@pytest.mark.parametrize(
    ("name", "dataset"),
    [(name, "empty") for name in QUERIES if name not in QUERIES_WITH_SQL],
)
def test_query_without_reference_sql_handles_empty_input(results, name, dataset):
    result = results[name, dataset].result()
    count_columns = [
        column for column in result.column_names if column.startswith("records")
    ]
    assert len(result) == 0 or (
        count_columns
        and all(set(result[column].to_pylist()) == {0} for column in count_columns)
    )
