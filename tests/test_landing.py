"""Tests for landing monthly files in the raw area and loading them into bronze."""

import logging

import pytest

from farelake.functions.calendar import Month
from farelake.plans import bronze, landing
from farelake.sources import schemas
from farelake.sources.raw_area import RawArea, read_published_files
from farelake.sources.tables import TableNotFoundError
from tests.support import (
    to_multiset,
    get_parquet_mtimes,
    create_dataframe,
    stopped_after,
    make_trip,
    write_parquet_file,
)

JANUARY, FEBRUARY, MARCH = QUARTER = Month(2024, 1).through(Month(2024, 3))


@pytest.fixture
def published(spark):
    return create_dataframe(
        spark,
        [
            make_trip("2024-01-10 08:00"),
            make_trip("2024-01-10 08:00"),
            make_trip("2024-03-01 00:00"),
        ],
    )


def test_landing_overwrites_only_target_month(spark, lake, published):
    lake.raw.write_months(published)
    march_mtimes = get_parquet_mtimes(f"{lake.raw.path}/year=2024/month=03")
    reissued_df = create_dataframe(
        spark, [make_trip(tips=1.0), make_trip("2024-03-01 00:00", tips=1.0)]
    )
    for _ in range(2):
        assert landing.land_month(reissued_df, lake.raw, 2024, 1)
    assert not landing.land_month(reissued_df.limit(0), lake.raw, 2024, 1)
    assert to_multiset(lake.raw.read(), "month", "tips") == {(1, 1.0): 1, (3, 0.0): 1}
    assert (
        march_mtimes
        and get_parquet_mtimes(f"{lake.raw.path}/year=2024/month=03") == march_mtimes
    )


def test_restarted_backfill_skips_completed_months(lake, published):
    with stopped_after(RawArea, "write_months", calls=3):
        landing.backfill(published, lake.raw, QUARTER, months_per_write=1)
    assert lake.raw.landed_months() == {JANUARY}
    january_mtimes = get_parquet_mtimes(f"{lake.raw.path}/year=2024/month=01")

    report_df = landing.backfill(published, lake.raw, QUARTER)
    assert set(to_multiset(report_df, "month", "records", "status")) == {
        (1, 2, "landed"),
        (2, 0, "missing"),
        (3, 1, "landed"),
    }
    assert get_parquet_mtimes(f"{lake.raw.path}/year=2024/month=01") == january_mtimes


def test_ingestion_handles_schema_drift_across_files(spark, lake, tmp_path, caplog):
    write_parquet_file(
        tmp_path / "trips_2024-01.parquet",
        [make_trip()],
        {**schemas.TRIP_FILE, "trip_time": "bigint"},
    )
    write_parquet_file(
        tmp_path / "trips_2024-03.parquet",
        [make_trip(new_fee=1.5)],
        {**schemas.TRIP_FILE, "new_fee": "double"},
    )
    landing.backfill(
        read_published_files(spark, str(tmp_path), QUARTER), lake.raw, QUARTER
    )

    with caplog.at_level(logging.INFO, "farelake"):
        bronze_trips = bronze.load_trips(lake.raw, lake.bronze)
    assert bronze_trips.read().dtypes == [
        *schemas.RAW_TRIPS.items(),
        ("new_fee", "double"),
    ]
    assert set(to_multiset(bronze_trips.read(), "month", "trip_time", "new_fee")) == {
        (1, 600, None),
        (3, 600, 1.5),
    }
    assert "Loaded 2 trips with 27 columns" in caplog.text and "new_fee" in caplog.text


def test_missing_raw_path_does_not_truncate_bronze(spark, lake, published):
    lake.table("bronze.trips").replace(published)
    with pytest.raises(TableNotFoundError):
        bronze.load_trips(RawArea(spark, f"{lake.raw.path}-typo"), lake.bronze)
    assert lake.table("bronze.trips").read().count() == 3
