"""Test that approximate aggregates match the exact values within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farelake.functions.calendar import Month
from farelake.plans import gold
from farelake.reports import queries
from farelake.reports.estimates import estimate_distinct_routes
from tests.support import (
    to_multiset,
    run_reference_sql,
    to_records,
    create_silver_dataframe,
    make_trip,
)


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return to_records(run_reference_sql("silver_trips", data_dir))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_fare_quantiles(spark, data_dir):
    amounts_by_group = defaultdict(list)
    for row in to_records(run_reference_sql("enrich_trips", data_dir)):
        if row["total_amount"] is not None:
            amounts_by_group[row["pickup_borough"], row["trip_date"].year].append(
                row["total_amount"]
            )
    for row in to_records(queries.approx_fare_quantiles(spark, data_dir)):
        values = sorted(amounts_by_group.pop((row["pickup_borough"], row["year"])))
        assert row["trips"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            rank_tolerance = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )
    assert not amounts_by_group


def test_distinct_routes(spark, data_dir, trips):
    routes_by_group = defaultdict(list)
    for row in trips:
        for period in ((row["year"], row["month"]), (row["year"], None), (None, None)):
            routes_by_group[row["hvfhs_license_num"], *period].append(
                (row["PULocationID"], row["DOLocationID"])
            )
    estimates = {
        tuple(row[:3]): tuple(row[3:])
        for row in queries.approx_distinct_routes(spark, data_dir).collect()
    }
    assert estimates == {
        key: (len(routes), approx_count(len(set(routes))))
        for key, routes in routes_by_group.items()
    }


def test_route_sketches_update_incrementally(spark, lake):
    gold.store_route_sketches(
        create_silver_dataframe(
            spark, [make_trip(DOLocationID=zone) for zone in (2, 3)]
        ),
        lake.gold,
    )
    february_df = create_silver_dataframe(
        spark, [make_trip("2024-02-01 08:00", DOLocationID=zone) for zone in (3, 4)]
    )
    sketch_table = gold.store_route_sketches(february_df, lake.gold, [Month(2024, 2)])
    estimates = to_multiset(
        estimate_distinct_routes(sketch_table.read()).filter("year = 2024"),
        "month",
        "trips",
        "routes",
    )
    assert set(estimates) == {(1, 2, 2), (2, 2, 2), (None, 4, 3)}


def test_heavy_hitter_routes(spark, data_dir, trips):
    route_counts = Counter((row["PULocationID"], row["DOLocationID"]) for row in trips)
    estimates = {
        tuple(row[:2]): row.estimated_trips
        for row in queries.approx_heavy_routes(spark, data_dir).collect()
    }
    assert estimates == {
        route: count
        for route, count in route_counts.items()
        if 1000 * count >= len(trips)
    }


def test_source_profile(spark, data_dir):
    raw_trips = pq.read_table(f"{data_dir}/trips_raw.parquet")
    profile = {
        row.column_name: tuple(row[1:])
        for row in queries.source_profile(spark, data_dir).collect()
    }
    assert profile == {
        name: (
            len(raw_trips),
            raw_trips[name].null_count,
            approx_count(pc.count_distinct(raw_trips[name]).as_py()),
        )
        for name in raw_trips.column_names
    }
