"""Incremental refreshes match a full rebuild and leave unaffected partitions untouched."""

from collections import Counter
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from farelake.functions.calendar import Month
from farelake.operators.marts import ZONE_KEY
from farelake.plans import gold, medallion, queries, silver
from farelake.plans.lakehouse import MARTS
from farelake.sources import schemas
from farelake.sources.tables import TableNotFoundError, Table
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    to_multiset,
    get_parquet_mtimes,
    run_reference_sql,
    create_dataframe,
    to_records,
    create_silver_dataframe,
    stopped_after,
    make_trip,
)

# February's file includes a late-arriving January trip and the only trip in a much older partition.
OTHER_MONTH_TRIPS = [make_trip("2024-01-31 23:00"), make_trip("2024-06-01 08:00")]
FEBRUARY_TRIPS = [
    make_trip("2024-02-05 08:00"),
    make_trip("2024-01-31 23:30", year=2024, month=2),
    make_trip("2001-01-01 00:10", year=2024, month=2),
]
REISSUED_FEBRUARY_TRIPS = [
    make_trip("2024-02-06 08:00", tips=3.0),
    make_trip("2024-02-06 09:00", trip_miles=-1.0),
]


def get_expected_after_deliveries(query_name, data_dir, **tables):
    updated_raw = run_reference_sql("bronze_replace_months", data_dir, **tables)
    return to_records(run_reference_sql(query_name, data_dir, trips_raw=updated_raw))


def test_retry_of_interrupted_refresh_matches_full_run(spark, lake, empty):
    lake.raw.write_months(create_dataframe(spark, OTHER_MONTH_TRIPS + FEBRUARY_TRIPS))
    medallion.run(lake)
    june_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(f"{lake.runs}/..").items()
        if "month=6" in path
    }

    reissued_df = create_dataframe(spark, REISSUED_FEBRUARY_TRIPS)
    with stopped_after(silver, "refresh_trips"):
        medallion.refresh_month(lake, reissued_df, 2024, 2)
    medallion.refresh_month(lake, reissued_df, 2024, 2)

    inputs = {
        "trips_raw": create_arrow_table(
            OTHER_MONTH_TRIPS + REISSUED_FEBRUARY_TRIPS, schemas.RAW_TRIPS
        ),
        "zone_lookup": lake.table("bronze.zones").read().toArrow(),
    }
    silver_trips = lake.table("silver.trips")
    assert_tables_equal(
        silver_trips.read().drop("processing_timestamp"),
        run_reference_sql("silver_trips", empty, **inputs),
    )
    for name, mart_df in lake.gold.read(MARTS).items():
        assert_tables_equal(mart_df, run_reference_sql(f"gold_{name}", empty, **inputs))
    assert_tables_equal(
        medallion.count_layer_rows(lake),
        run_reference_sql("medallion_full_run", empty, **inputs),
    )
    assert silver_trips.partitions() == [(2024, 1), (2024, 2), (2024, 6)]
    assert (
        len(june_mtimes) == 5
        and june_mtimes.items() <= get_parquet_mtimes(f"{lake.runs}/..").items()
    )


def test_refresh_fails_when_rejection_limit_is_exceeded(spark, lake):
    with pytest.raises(medallion.RejectionLimitExceededError, match="50.00%"):
        medallion.refresh_month(
            lake,
            create_dataframe(spark, REISSUED_FEBRUARY_TRIPS),
            2024,
            2,
            rejection_limit_pct=50,
        )
    assert lake.raw.landed_months() == set()


def test_silver_refresh_requires_existing_table(spark, lake):
    lake.table("bronze.trips").replace(
        create_dataframe(spark, OTHER_MONTH_TRIPS + FEBRUARY_TRIPS)
    )
    with pytest.raises(TableNotFoundError):
        silver.refresh_trips(lake.table("bronze.trips"), lake.silver, [Month(2024, 2)])


def test_silver_refresh_report_matches_brute_force(spark, odd):
    def count_by_month(trips):
        return Counter((row["year"], row["month"]) for row in trips)

    deliveries = run_reference_sql("latest_deliveries", odd).select(
        list(schemas.RAW_TRIPS)
    )
    raw_trips = to_records(pq.read_table(f"{odd}/trips_raw.parquet"))
    replaced_trips = [
        row
        for row in raw_trips
        if (row["year"], row["month"]) in count_by_month(to_records(deliveries))
    ]
    changed_trips = create_arrow_table(
        replaced_trips + to_records(deliveries), schemas.RAW_TRIPS
    )
    affected_months = count_by_month(
        to_records(run_reference_sql("silver_trips", odd, trips_raw=changed_trips))
    )
    before = count_by_month(to_records(run_reference_sql("silver_trips", odd)))
    trips = get_expected_after_deliveries("silver_trips", odd)

    def sum_revenue(month):
        amounts = [
            row["total_amount"] for row in trips if (row["year"], row["month"]) == month
        ]
        return (
            sum(filter(None, amounts))
            if any(amount is not None for amount in amounts)
            else None
        )

    after = count_by_month(trips)
    expected = {
        (
            *month,
            month in affected_months,
            before[month],
            after[month],
            sum_revenue(month),
        ): 1
        for month in before | after
    }
    assert to_multiset(queries.silver_incremental_refresh(spark, odd)) == expected
    assert (
        before.keys() - after.keys()
    ), "the data should have a month that becomes empty"


def test_daily_zone_merge_changes_match_brute_force(spark, odd):
    old_by_key, new_by_key = (
        {tuple(row[column] for column in ZONE_KEY): row for row in mart}
        for mart in (
            to_records(run_reference_sql("gold_daily_zone", odd)),
            get_expected_after_deliveries("gold_daily_zone", odd),
        )
    )
    expected = Counter()
    for key in old_by_key | new_by_key:
        before, after = old_by_key.get(key, {}), new_by_key.get(key, {})
        if before != after:
            change_type = (
                "update" if before and after else "insert" if after else "delete"
            )
            metrics = [
                row.get(column)
                for column in ("trip_count", "total_revenue")
                for row in (before, after)
            ]
            expected[(*key, change_type, *metrics)] = 1
    assert to_multiset(queries.gold_zone_merge(spark, odd)) == expected
    assert {row[4] for row in expected} == {"insert", "update", "delete"}


def test_retry_of_interrupted_merge_is_idempotent(spark, lake):
    zones_df = create_dataframe(spark, [], schemas.ZONES)
    gold.store_marts(
        create_silver_dataframe(spark, OTHER_MONTH_TRIPS + FEBRUARY_TRIPS),
        zones_df,
        lake.gold,
        ["daily_zone"],
    )
    mart = lake.table("gold.daily_zone")
    trips_df = create_silver_dataframe(
        spark, OTHER_MONTH_TRIPS + REISSUED_FEBRUARY_TRIPS
    )
    june_mtimes = get_parquet_mtimes(f"{mart.path}/year=2024/month=6")
    days = [
        date(2001, 1, 1),
        date(2024, 1, 31),
        date(2024, 2, 5),
        date(2024, 2, 6),
        date(2024, 6, 1),
    ]

    with stopped_after(Table, "_overwrite_partitions"):
        gold.merge_daily_zone(trips_df, zones_df, lake.gold, days)
    gold.merge_daily_zone(trips_df, zones_df, lake.gold, days)
    assert to_multiset(mart.read(), "trip_date", "trip_count") == {
        (days[1], 1): 1,
        (days[3], 1): 1,
        (days[4], 1): 1,
    }
    assert gold.merge_daily_zone(trips_df, zones_df, lake.gold, days).isEmpty()
    assert get_parquet_mtimes(f"{mart.path}/year=2024/month=6") == june_mtimes


def test_monthly_refresh_row_counts_match_full_runs(spark, odd):
    may_deliveries = pq.read_table(f"{odd}/trip_deliveries.parquet").filter(
        pc.field("month") == 5
    )
    before, after = (
        {(row["layer"], row["table_name"]): row["records"] for row in counts}
        for counts in (
            to_records(run_reference_sql("medallion_full_run", odd)),
            get_expected_after_deliveries(
                "medallion_full_run", odd, trip_deliveries=may_deliveries
            ),
        )
    )
    assert before != after
    assert to_multiset(queries.monthly_refresh_run(spark, odd)) == {
        (*key, before[key], after[key]): 1 for key in before
    }
