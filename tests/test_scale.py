"""Tests for the query plan and session properties needed to scale on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from farelake import session
from farelake.datasets import Dataset
from farelake.operators import joins
from farelake.plans import bronze
from farelake.plans.silver import to_silver_rows
from farelake.registry import QUERIES
from tests.support import (
    to_multiset,
    create_dataframe,
    get_physical_plan,
    stages_run,
    make_trip,
)


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    """Return the trip columns read by the physical plan."""
    [read_schema] = re.findall(
        r"ReadSchema: struct<(hvfhs_license_num.*)>", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+):", read_schema))


def test_validation_filters_are_pushed_down(spark, tiny):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)",
        get_physical_plan(QUERIES["insight_wav_gap"](spark, tiny)),
    )
    for predicate in (
        "IsNotNull(PULocationID)",
        "LessThan(trip_miles,500.005)",
        "In(hvfhs_license_num",
    ):
        assert predicate in pushed_filters


def test_report_prunes_unused_columns(spark, tiny):
    validation_columns = get_scanned_columns(QUERIES["validation_summary"](spark, tiny))
    flag_columns = {"shared_request_flag", "wav_request_flag", "wav_match_flag"}
    assert len(validation_columns) == 8
    assert (
        get_scanned_columns(QUERIES["insight_wav_gap"](spark, tiny))
        == validation_columns | flag_columns
    )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, tiny):
    """The JVM skips JIT compilation for methods of 8,000 bytes or more, making cleaning about four times slower."""
    generated_code = get_physical_plan(
        to_silver_rows(Dataset(spark, tiny).raw), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)))
        < 8000
    )


def test_enrichment_shuffles_zones_but_not_trips(spark, tiny):
    enriched_df = QUERIES["enrich_trips"](spark, tiny)
    assert get_plan_operators(enriched_df).count("BroadcastHashJoin") == 2
    assert set(
        re.findall(r"hashpartitioning\((\w+)", get_physical_plan(enriched_df))
    ) == {"LocationID"}


def test_unused_zone_joins_are_eliminated(spark, tiny):
    assert not [
        name
        for name in get_plan_operators(QUERIES["insight_airport_revenue"](spark, tiny))
        if "Join" in name
    ]


def test_top_routes_applies_window_group_limit_before_shuffle(spark, tiny):
    assert (
        get_plan_operators(QUERIES["top_routes"](spark, tiny)).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["zone_wait_times", "peak_concurrent_trips", "rolling_zone_demand", "feed_gaps"],
)
def test_trips_are_aggregated_before_any_shuffle_or_window(spark, tiny, name):
    operators = get_plan_operators(QUERIES[name](spark, tiny))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Window")
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200_000, True), (100_000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_MEASURED_BYTES", limit)
    facts_df = spark.range(2_000_000).select((col("id") % 1000).alias("key"))
    lookup_df = facts_df.distinct().withColumn("text", lit("x" * 100))
    joined_df = facts_df.join(joins.broadcast_if_small(lookup_df), "key")
    assert ("BroadcastHashJoin" in get_plan_operators(joined_df)) == is_broadcast
    assert joined_df.count() == 2_000_000


def mock_cluster_session(conf):
    """Return a mock SparkSession for a YARN cluster with the given config."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get(session.SHARED_DIR_SETTING)
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_work_dir_is_under_shared_dir():
    cluster_session = mock_cluster_session(
        {session.SHARED_DIR_SETTING: "hdfs:///shared/"}
    )
    assert session.new_work_folder(cluster_session).startswith(
        "hdfs:///shared/farelake-"
    )


def test_cluster_work_dir_requires_shared_dir():
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.new_work_folder(mock_cluster_session({}))


def test_landing_and_loading_do_not_buffer_trips_in_memory(spark, lake):
    trips_df = create_dataframe(
        spark,
        [make_trip(f"2024-0{1 + i % 3}-10 08:00", trip_time=i) for i in range(300)],
    )
    with stages_run(spark) as stages:
        lake.raw.write_months(trips_df)
        table = bronze.load_trips(lake.raw, lake.bronze)
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert to_multiset(table.read()) == to_multiset(trips_df)


def test_overlapping_writes_keep_writer_setting_and_restore_session_config(spark):
    isolated_session = spark.newSession()
    first_write = session.writing_unsorted(isolated_session)
    first_write.__enter__()
    with session.writing_unsorted(isolated_session):
        first_write.__exit__(None, None, None)
        assert isolated_session.conf.get(session.CONCURRENT_WRITERS_SETTING) == str(
            session.MAX_WRITERS_PER_TASK
        )
    assert isolated_session.conf.get(session.CONCURRENT_WRITERS_SETTING, None) is None

    isolated_session.conf.set(session.CONCURRENT_WRITERS_SETTING, 0)
    with session.writing_unsorted(isolated_session):
        assert isolated_session.conf.get(session.CONCURRENT_WRITERS_SETTING) == "0"
    assert isolated_session.conf.get(session.CONCURRENT_WRITERS_SETTING, None) == "0"
