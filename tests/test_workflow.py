"""Test running the medallion layers in order, resuming a failed run, and reporting on the persisted tables."""

import logging

import pytest

from farelake.datasets import FIRST_MONTH, LAST_MONTH, Dataset
from farelake.plans import export, gold, medallion
from farelake.plans.lakehouse import SERVING_TABLES, Lakehouse
from farelake.plans.workflow import Run
from farelake.registry import QUERIES
from farelake.reports import insights
from farelake.sources.tables import IncompleteTableError
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_parquet_mtimes,
    run_reference_sql,
    create_dataframe,
    stopped_after,
    make_trip,
)


@pytest.fixture(scope="module")
def built(spark, odd, tmp_path_factory):
    """Run the full pipeline on the edge-case dataset and return the lakehouse directory."""
    lake_dir = str(tmp_path_factory.mktemp("built") / "a+b lake")
    lake = Lakehouse.at(spark, lake_dir, zone_list=f"{odd}/zone_lookup.parquet")
    lake.raw.write_months(Dataset(spark, odd).raw)
    medallion.run(lake)
    return lake_dir


def test_resumed_run_skips_succeeded_tasks(spark, lake, caplog):
    lake.raw.write_months(
        create_dataframe(
            spark, [make_trip(), make_trip(), make_trip(), make_trip(trip_miles=-1.0)]
        )
    )
    with caplog.at_level(logging.INFO, "farelake"), stopped_after(gold, "store_marts"):
        medallion.run(lake, "first")
    assert "Trips: 4 initial, 3 valid, 1 rejected (25.00%)" in caplog.text
    assert "Zones: 2 in all, 0 null ids, 0 duplicate ids" in caplog.text
    states = list(map(Run(spark, f"{lake.runs}/first").state, medallion.LAYERS))
    assert states == ["succeeded", "succeeded", "failed", "not_started", "not_started"]
    mtimes_before = get_parquet_mtimes(lake.bronze.path) | get_parquet_mtimes(
        lake.silver.path
    )

    with pytest.raises(ValueError, match="No run"):
        medallion.resume(lake, "frist")
    report = medallion.resume(lake, "first").collect()
    assert [task.first_run for task in report] == states
    assert [task.second_run for task in report] == [
        "skipped",
        "skipped",
        "succeeded",
        "succeeded",
        "succeeded",
    ]
    assert (
        get_parquet_mtimes(lake.bronze.path) | get_parquet_mtimes(lake.silver.path)
        == mtimes_before
    )
    assert to_multiset(
        lake.table("serving.daily_zone").read(), "pickup_zone", "trip_count"
    ) == {("Alpha", 3): 1}


def test_failed_silver_write_preserves_downstream_layers(spark, lake):
    lake.raw.write_months(create_dataframe(spark, [make_trip()]))
    medallion.run(lake)
    with pytest.raises(Exception, match="fails in a task"):
        lake.table("silver.trips").replace(
            lake.raw.read().filter("assert_true(tips > 0, 'fails in a task') IS NULL")
        )
    with pytest.raises(IncompleteTableError):
        medallion.run(lake, layers=("gold", "export", "serving"))
    assert to_multiset(
        medallion.count_layer_rows(lake, ("gold", "export", "serving")), "records"
    ) == {1: 9}


@pytest.mark.parametrize(
    "name",
    ["executive_summary", "rejection_reasons", "unmatched_zones", "zone_wait_times"],
)
def test_reports_on_persisted_layers_match_reference(spark, odd, built, name):
    assert_tables_equal(QUERIES[name](spark, built), run_reference_sql(name, odd))


def test_executive_summary_on_serving_tables_matches_reference(spark, odd, built):
    """Exclude the airport share, which differs because the load skips the routes of a zone whose name is too long."""
    serving_dfs = Lakehouse.at(spark, built).serving.read(SERVING_TABLES)
    summary = (
        insights.executive_summary(**serving_dfs, first=FIRST_MONTH, last=LAST_MONTH)
        .toArrow()
        .sort_by("finding")
    )
    expected = run_reference_sql("executive_summary", odd).sort_by("finding")
    assert summary["finding"][0].as_py() == "airport_share"
    assert_tables_equal(summary.slice(1), expected.slice(1))


def test_stage_listing_shows_exported_files(spark, odd, built):
    lake = Lakehouse.at(spark, built)
    export_mtimes = get_parquet_mtimes(lake.export.path)
    listing_df = export.list_stage(lake.export, lake.serving).read()
    assert (
        set(to_multiset(listing_df, "replace(path, 'file:')")) == export_mtimes.keys()
    )
    summary_df = export.summarize_listing(listing_df).filter(
        "files > 0 AND size_bytes > 0"
    )
    expected = run_reference_sql("export_marts", odd).select(["table_name", "records"])
    assert_tables_equal(
        summary_df.selectExpr("folder AS table_name", "records"), expected
    )
    assert get_parquet_mtimes(lake.export.path) == export_mtimes
