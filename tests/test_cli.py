"""Test the CLI end to end on a small lakehouse."""

import itertools
from datetime import datetime

import pytest

from farelake import cli
from farelake.sources import schemas
from tests.support import ZONE_CSV, to_multiset, make_trip, write_parquet_file


@pytest.fixture
def farelake(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on a temporary lakehouse and returns its output DataFrame, if any."""
    monkeypatch.setattr(cli, "build_session", spark.newSession)
    (tmp_path / "zones.csv").write_text(ZONE_CSV)
    output_paths = (tmp_path / f"output-{i}" for i in itertools.count())

    def run_command(command, *args, folder=tmp_path / "lake"):
        output_path = next(output_paths)
        argv = [
            command,
            folder,
            *args,
            "--zone-list",
            tmp_path / "zones.csv",
            "--output",
            output_path,
        ]
        cli.main(list(map(str, argv)))
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


def test_end_to_end_from_backfill_to_reports(farelake, tmp_path):
    source_dir = tmp_path / "published"
    write_parquet_file(
        source_dir / "trips_2024-01.parquet",
        [make_trip(), make_trip(), make_trip(trip_miles=-1.0)],
        schemas.TRIP_FILE,
    )
    assert to_multiset(
        farelake("backfill", "2024-01", "2024-02", "--source", source_dir), "status"
    ) == {"landed": 1, "missing": 1}
    assert ("silver", "trips", 2) in to_multiset(farelake("run"))

    write_parquet_file(
        source_dir / "trips_2024-02.parquet",
        [make_trip("2024-02-01 08:00")] * 3,
        schemas.TRIP_FILE,
    )
    farelake("refresh", "2024-02", "--source", source_dir, "--rejection-limit", 5)
    assert set(
        to_multiset(
            farelake("query", "insight_market_growth"), "total_trips", "growth_pct"
        )
    ) == {(2, None), (3, 50)}

    write_parquet_file(
        tmp_path / "reissue.parquet",
        [make_trip(delivered_at=datetime(2024, 3, 1))],
        schemas.DELIVERIES,
    )
    assert ("silver", "trips", 4) in to_multiset(
        farelake("deliver", tmp_path / "reissue.parquet")
    )
    assert ("bronze", "trips", 4) in to_multiset(farelake("run", "--layers", "bronze"))
    assert farelake("as-of", "2024-02-29").count() == 6

    farelake(
        "cluster", "silver.trips", "trip_date", "PULocationID", "--months", "2024-02"
    )
    assert to_multiset(farelake("compact", "bronze.trips"), "files_after") == {1: 2}
    assert to_multiset(
        farelake("sketch-routes", "--months", "2024-02"), "trips", "routes"
    ) == {(3, 1): 3}
    assert to_multiset(farelake("reconcile"), "balanced") == {True: 2}
    assert to_multiset(
        farelake("list-stage").groupBy("folder").sum("records"), "`sum(records)`"
    ) == {2: 3}
    statement = "SELECT pickup_zone, sum(trip_count) FROM daily_zone WHERE is_airport_trip = 'false' GROUP BY ALL"
    assert to_multiset(farelake("sql", statement, "--prefix", "cli_")) == {
        ("Alpha", 4): 1
    }

    (tmp_path / "newer.csv").write_text(ZONE_CSV.replace("Beta", "Gamma"))
    assert to_multiset(farelake("upsert-zones", tmp_path / "newer.csv"), "action") == {
        "unchanged": 1,
        "update": 1,
    }
    assert to_multiset(
        farelake("sql", "SELECT dropoff_zone FROM daily_zone", "--prefix", "cli_")
    ) == {"Gamma": 2}

    assert ("silver", "trips", 5) in to_multiset(farelake("restore", "2024-02-29"))
    assert to_multiset(
        farelake("change-rules", "--switch-off", "miles_range"), "month", "admitted"
    ) == {(1, 1): 1, (2, 0): 1}
    assert to_multiset(
        farelake("insights", "market_growth", "--prefix", "cli_"), "total_trips"
    ) == {3: 2}
    assert ("silver", "trips", 2024, 1, 3) in to_multiset(
        farelake("inventory", "--prefix", "cli_")
    )
    assert (
        to_multiset(
            farelake("lookup-costs", "silver.trips"), "lookup_by", "files_read"
        )["trip_date", 1]
        == 1
    )


def test_load_staged_records(farelake, spark, tmp_path):
    staged_records = [
        (1, "daily_zone", "a", '{"trip_count":2}'),
        (2, "daily_zone", "a", '{"trip_count":"two"}'),
    ]
    write_parquet_file(
        tmp_path / "stage.parquet", staged_records, schemas.STAGED_RECORDS
    )
    assert ("DAILY_ZONE", 2, 1, 1, 1) in to_multiset(
        farelake("load", tmp_path / "stage.parquet")
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/lake/serving/load_rejects"), "failed_columns"
    ) == {"trip_count": 1}


def test_stream_writes_to_marts(farelake, spark, tmp_path):
    write_parquet_file(
        tmp_path / "inbox/year=2024/month=01/a.parquet",
        [make_trip()],
        schemas.TRIP_FILE,
    )
    farelake("stream", "marts", tmp_path / "inbox")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/lake/gold/daily_borough"), "pickup_borough"
    ) == {"North": 1}


def test_query_parameters_are_parsed_by_type(farelake, tiny):
    assert set(
        to_multiset(
            farelake("query", "seasonal_demand", "first=2026-03", folder=tiny), "month"
        )
    ) == {3, 4}
    with pytest.raises(SystemExit, match="no parameter"):
        farelake("query", "seasonal_demand", "frist=2026-03", folder=tiny)


def test_land_fails_for_unpublished_month(farelake, tmp_path):
    with pytest.raises(SystemExit):
        farelake("land", "2024-01", "--source", tmp_path)


def test_prints_result_by_default(farelake, tiny, capsys):
    cli.main(["query", tiny, "zone_quality"])
    assert "duplicate_ids" in capsys.readouterr().out
