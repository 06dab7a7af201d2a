"""Test point-in-time (as-of) reads of the bronze layer."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from farelake.functions.calendar import Month
from farelake.plans import history, queries
from farelake.sources import schemas
from farelake.sources.tables import Table
from tests.support import (
    create_arrow_table,
    to_multiset,
    run_reference_sql,
    create_dataframe,
    to_records,
    stopped_after,
    make_trip,
)

EARLY = datetime(2026, 3, 8, 2, 30)
LATE = datetime(2026, 7, 1)


def make_delivery(spark, delivered_at, tips, pickup="2024-01-10 08:00"):
    return create_dataframe(
        spark,
        [make_trip(pickup, tips=tips, delivered_at=delivered_at)],
        schemas.DELIVERIES,
    )


def test_all_versions_remain_readable_after_out_of_order_deliveries(spark, lake):
    lake.table("bronze.trips").replace(create_dataframe(spark, [make_trip(tips=0.0)]))
    assert to_multiset(history.read_as_of(lake.bronze, EARLY), "tips") == {0.0: 1}

    later_deliveries_df = make_delivery(spark, LATE, 2.0).union(
        make_delivery(spark, LATE, 3.0, "2024-02-01 00:00")
    )
    with stopped_after(Table, "replace_partitions", calls=3):
        history.apply_deliveries(later_deliveries_df, lake.bronze)
    assert history.apply_deliveries(later_deliveries_df, lake.bronze) == [
        Month(2024, 1),
        Month(2024, 2),
    ]
    assert history.apply_deliveries(make_delivery(spark, EARLY, 1.0), lake.bronze) == []

    assert to_multiset(lake.table("bronze.trips").read(), "tips") == {2.0: 1, 3.0: 1}
    assert to_multiset(history.read_as_of(lake.bronze), "tips") == {2.0: 1, 3.0: 1}
    assert to_multiset(
        history.read_as_of(lake.bronze, EARLY), "tips", "delivered_at"
    ) == {(1.0, EARLY): 1}
    assert to_multiset(
        history.read_as_of(lake.bronze, datetime(2026, 1, 1)), "tips", "delivered_at"
    ) == {(0.0, None): 1}


def test_as_of_counts_match_brute_force(spark, odd):
    as_of = datetime(2026, 7, 15)
    rows = [
        {**row, "delivered_at": None}
        for row in to_records(pq.read_table(f"{odd}/trips_raw.parquet"))
    ]
    delivery_rows = to_records(
        pq.read_table(f"{odd}/trip_deliveries.parquet").sort_by("delivered_at")
    )
    rows += [row for row in delivery_rows if row["delivered_at"] <= as_of]
    latest_versions = {(row["year"], row["month"]): row["delivered_at"] for row in rows}
    snapshot_rows = [
        row
        for row in rows
        if row["delivered_at"] == latest_versions[row["year"], row["month"]]
    ]
    rejected_rows = to_records(
        run_reference_sql(
            "quarantine_trips",
            odd,
            trips_raw=create_arrow_table(snapshot_rows, schemas.RAW_TRIPS),
        )
    )
    row_counts, rejected_counts = (
        Counter((row["year"], row["month"]) for row in records)
        for records in (snapshot_rows, rejected_rows)
    )

    expected = {
        (*month, latest_versions[month], count, count - rejected_counts[month]): 1
        for month, count in row_counts.items()
    }
    assert to_multiset(queries.bronze_as_of(spark, odd, as_of)) == expected
