"""Test exactly-once streaming: a failure between a batch's writes and its checkpoint commit loses or duplicates no rows."""

import os
import random

import pyarrow.parquet as pq
import pytest

from farelake.datasets import Dataset
from farelake.plans import gold, history, maintenance
from farelake.plans.lakehouse import MARTS, TABLES
from farelake.sources import schemas
from farelake.sources.tables import Table
from farelake.streaming import aggregates, ingest, serving
from farelake.streaming.inbox import Inbox, TableNotEmptyError
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_parquet_mtimes,
    run_reference_sql,
    create_dataframe,
    get_physical_plan,
    stages_run,
    stopped_after,
    make_trip,
    write_parquet_file,
)

APPEND_PATCH_TARGET = (Table, "append")


@pytest.fixture
def interrupted(spark, odd, lake, tmp_path):
    """Return a runner that streams a table to a job in two random halves, fails the second batch, then restarts.

    If the failure is injected after an append, the tables are compacted before the restart.
    """

    def run_with_restart(table_name, job, stop_after=(Table, "replace_partitions")):
        rows = pq.read_table(f"{odd}/{table_name}.parquet")
        rows = rows.take(random.Random(5).sample(range(len(rows)), len(rows)))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = Inbox(spark, str(input_dir))
        checkpoint = str(tmp_path / "checkpoint")

        pq.write_table(rows.slice(0, len(rows) // 2), input_dir / "first.parquet")
        job(source, checkpoint)
        pq.write_table(rows.slice(len(rows) // 2), input_dir / "second.parquet")
        with stopped_after(*stop_after):
            job(source, checkpoint)
        if stop_after == APPEND_PATCH_TARGET:
            for table in filter(Table.exists, map(lake.table, TABLES)):
                maintenance.compact_table(table)
        return job(source, checkpoint)

    return run_with_restart


def test_bronze_ingests_each_file_exactly_once(spark, lake, tmp_path):
    source = Inbox(spark, lake.raw.path)
    checkpoint = str(tmp_path / "checkpoint")
    write_parquet_file(
        f"{lake.raw.path}/year=2024/month=02/a.parquet",
        [make_trip(), make_trip()],
        schemas.TRIP_FILE,
    )
    table = ingest.ingest_bronze(source, lake.bronze, checkpoint)
    mtimes_before = get_parquet_mtimes(table.path)
    assert (
        get_parquet_mtimes(ingest.ingest_bronze(source, lake.bronze, checkpoint).path)
        == mtimes_before
    )

    old_file = f"{lake.raw.path}/year=2024/month=01/a.parquet"
    write_parquet_file(old_file, [make_trip()], schemas.TRIP_FILE)
    os.utime(old_file, (10**9, 10**9))
    assert to_multiset(
        ingest.ingest_bronze(source, lake.bronze, checkpoint).read(), "month"
    ) == {1: 1, 2: 2}


def test_bronze_can_be_compacted_between_failure_and_restart(lake, odd, interrupted):
    table = interrupted(
        "trips_raw",
        lambda source, checkpoint: ingest.ingest_bronze(
            source, lake.bronze, checkpoint
        ),
        APPEND_PATCH_TARGET,
    )
    assert set(to_multiset(maintenance.compact_table(table), "files_after")) == {1}
    assert_tables_equal(table.read(), run_reference_sql("bronze_trips", odd))


def test_new_stream_rejects_non_empty_table(spark, lake, tmp_path):
    lake.table("bronze.trips").replace(create_dataframe(spark, [make_trip()]))
    with pytest.raises(TableNotEmptyError):
        ingest.ingest_bronze(
            Inbox(spark, lake.raw.path), lake.bronze, str(tmp_path / "checkpoint")
        )
    assert lake.table("bronze.trips").read().count() == 1


def test_silver_ingests_valid_trips_without_shuffle(spark, lake, tmp_path):
    valid_trips = [
        make_trip(f"2024-0{1 + seconds % 2}-10 08:00", trip_time=seconds)
        for seconds in range(1000)
    ]
    write_parquet_file(
        f"{lake.raw.path}/year=2024/month=02/a.parquet",
        [*valid_trips, make_trip(trip_miles=-1.0)],
        schemas.TRIP_FILE,
    )
    with stages_run(spark) as stages:
        trips, rejected = ingest.ingest_silver(
            Inbox(spark, lake.raw.path), lake.silver, str(tmp_path / "checkpoint")
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 10
    assert (to_multiset(trips.read(), "month"), rejected.read().count()) == (
        {1: 500, 2: 500},
        1,
    )


def test_silver_and_quarantine_catalog_tables_match_reference_after_restart(
    spark, lake, odd, interrupted
):
    with lake.silver.temporary_database([]) as database:
        interrupted(
            "trips_raw",
            lambda source, checkpoint: ingest.ingest_silver(
                source, lake.silver, checkpoint
            ),
            APPEND_PATCH_TARGET,
        )
        trips_df = spark.table(f"{database}.trips")
        rejected_df = spark.table(f"{database}.rejected_trips")
        expected = run_reference_sql("silver_trips", odd)
        assert_tables_equal(trips_df.select(expected.column_names), expected)
        assert_tables_equal(
            rejected_df.select(*schemas.REJECTED_TRIPS),
            run_reference_sql("quarantine_trips", odd),
        )


def test_deduplicates_trips_across_restart(lake, odd, interrupted):
    table = interrupted(
        "trips_raw",
        lambda source, checkpoint: ingest.ingest_distinct(
            source, lake.bronze, checkpoint
        ),
        APPEND_PATCH_TARGET,
    )
    assert_tables_equal(
        table.read().select(*schemas.TRIP_FILE),
        run_reference_sql("stream_dedup_trips", odd),
    )

    single_day_df = table.read().filter("date(pickup_datetime) = '2024-03-10'")
    candidates_df = ingest.read_duplicate_candidates(
        table, single_day_df.limit(1), batch=2
    )
    assert candidates_df.count() == single_day_df.count() > 0
    assert "GreaterThanOrEqual(pickup_datetime,2024-03-10T00:00)" in get_physical_plan(
        candidates_df
    )


def test_deduplication_scans_batch_at_most_three_times(spark, lake, tmp_path):
    rows = [make_trip(trip_time=seconds % 990) for seconds in range(1000)]
    write_parquet_file(
        f"{lake.raw.path}/year=2024/month=01/a.parquet", rows, schemas.TRIP_FILE
    )
    with stages_run(spark) as stages:
        table = ingest.ingest_distinct(
            Inbox(spark, lake.raw.path), lake.bronze, str(tmp_path / "checkpoint")
        )
    assert 0 < sum(stage.inputRecords() for stage in stages) <= 3 * len(rows)
    assert to_multiset(table.read(), "trip_time") == dict.fromkeys(range(990), 1)


def test_deduplication_handles_null_timestamps_within_and_across_batches(
    spark, lake, tmp_path
):
    null_row = dict.fromkeys(schemas.TRIP_FILE)
    timestamp = make_trip()["pickup_datetime"]
    # The hash skips nulls, so these three rows collide even though they do not all share a pickup date.
    picked_up, requested, dropped_off = (
        {**null_row, f"{event}_datetime": timestamp}
        for event in ("pickup", "request", "dropoff")
    )
    batches = [
        [null_row, null_row, picked_up, requested],
        [],
        [null_row, picked_up, dropped_off, dropped_off],
    ]
    for batch_index, rows in enumerate(batches):
        write_parquet_file(
            f"{lake.raw.path}/year=2024/month=01/{batch_index}.parquet",
            rows,
            schemas.TRIP_FILE,
        )
        table = ingest.ingest_distinct(
            Inbox(spark, lake.raw.path), lake.bronze, str(tmp_path / "checkpoint")
        )
    expected_df = create_dataframe(
        spark, [null_row, picked_up, requested, dropped_off], schemas.TRIP_FILE
    )
    assert to_multiset(table.read(), *schemas.TRIP_FILE) == to_multiset(expected_df)


def test_all_marts_match_reference_after_restart(spark, lake, odd, interrupted):
    def refresh(source, checkpoint):
        aggregates.refresh_marts(
            source, Dataset(spark, odd).zones, lake.gold, checkpoint
        )

    interrupted("trips_raw", refresh, stop_after=(gold, "store_days"))
    for name, mart_df in lake.gold.read(MARTS).items():
        assert_tables_equal(mart_df, run_reference_sql(f"gold_{name}", odd))


def test_hourly_demand_matches_reference_after_restart(lake, odd, interrupted):
    table = interrupted(
        "trips_raw",
        lambda source, checkpoint: aggregates.refresh_hourly_demand(
            source, lake.gold, checkpoint
        ),
    )
    assert_tables_equal(
        table.read().drop(*schemas.MONTH),
        run_reference_sql("stream_hourly_demand", odd),
    )


def test_applies_deliveries_split_across_batches(spark, lake, odd, interrupted):
    def apply(source, checkpoint):
        return ingest.apply_deliveries(source, lake.bronze, checkpoint)

    lake.table("bronze.trips").replace(Dataset(spark, odd).raw)
    table = interrupted(
        "trip_deliveries", apply, stop_after=(history, "apply_deliveries")
    )
    assert_tables_equal(table.read(), run_reference_sql("bronze_replace_months", odd))


def test_serving_upsert_matches_reference_after_restart(lake, odd, interrupted):
    def upsert(source, checkpoint):
        return serving.upsert_daily_zone(source, lake.serving, checkpoint)

    table = interrupted(
        "staged_records", upsert, stop_after=(Table, "_overwrite_partitions")
    )
    assert_tables_equal(
        table.read().select(*serving.RECORD_SCHEMA),
        run_reference_sql("stream_serving_upsert", odd),
    )
