"""Run the streaming jobs on a dataset by replaying an input table as files over several micro-batches."""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import Dataset
from farelake.functions.calendar import in_months
from farelake.plans import history, medallion
from farelake.plans.lakehouse import (
    BRONZE_TRIPS,
    DAILY_BOROUGH,
    REJECTED_TRIPS,
    SILVER_TRIPS,
    Lakehouse,
)
from farelake.reports import by_name, table_contents
from farelake.session import checkpoint, new_work_folder, run_concurrently
from farelake.sources.partitions import collect_months
from farelake.sources.schemas import MONTH, TRIP_FILE
from farelake.streaming import aggregates, ingest, serving
from farelake.streaming.inbox import Inbox

DEFAULT_NUM_BATCHES = 3


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files in two runs, earlier months first, and return a monthly summary of bronze."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    for incoming_df in _split_raw_by_month(dataset):
        lake.raw.write_months(incoming_df)
        ingest.ingest_bronze(
            Inbox(spark, lake.raw.path), lake.bronze, _checkpoint_path(lake)
        )
    return table_contents.summarize_file_months(lake.bronze.table(BRONZE_TRIPS).read())


def stream_silver_trips(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream trips into the silver and quarantine tables, and return their row counts per pickup date."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    trips, quarantine = ingest.ingest_silver(
        _replay_trips(dataset, lake, batches), lake.silver, _checkpoint_path(lake)
    )
    return table_contents.daily_validation(trips.read(), quarantine.read())


def stream_refresh_marts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally refresh the three marts from the trip stream, and return the borough mart."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    aggregates.refresh_marts(
        _replay_trips(dataset, lake, batches),
        dataset.zones,
        lake.gold,
        _checkpoint_path(lake),
    )
    return lake.gold.table(DAILY_BOROUGH).read()


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally aggregate hourly pickups and revenue per zone, and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    demand = aggregates.refresh_hourly_demand(
        _replay_trips(dataset, lake, batches), lake.gold, _checkpoint_path(lake)
    )
    return demand.read().drop(*MONTH)


def stream_dedup_trips(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate trips across micro-batches and monthly files, and return the stored rows."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    distinct_trips = ingest.ingest_distinct(
        _replay_trips(dataset, lake, batches), lake.bronze, _checkpoint_path(lake)
    )
    return distinct_trips.read().select(*TRIP_FILE)


def stream_apply_deliveries(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream the deliveries into bronze, and return each month's current version and totals."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    lake.bronze.table(BRONZE_TRIPS).replace(dataset.raw)
    trips = ingest.apply_deliveries(
        _replay_rows(dataset.deliveries, batches), lake.bronze, _checkpoint_path(lake)
    )
    versions = history.get_current_versions(lake.bronze)
    monthly_summary = table_contents.summarize_file_months(trips.read()).join(
        versions, list(MONTH), "left"
    )
    return monthly_summary.select(*versions.columns, "records", "total_trip_time")


def stream_serving_upsert(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert the staged route summaries as they arrive, and return the serving table."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.new_lakehouse()
    table = serving.upsert_daily_zone(
        _replay_rows(dataset.stage, batches), lake.serving, _checkpoint_path(lake)
    )
    return table.read().select(*serving.RECORD_SCHEMA)


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the batch and streaming tables, and query their monthly row counts through the catalog."""
    dataset = Dataset(spark, data_dir)
    batch_lake = dataset.new_lakehouse()
    stream_lake = dataset.new_lakehouse()
    layers = ("bronze", "silver", "gold")
    stack = ExitStack()

    def build_batch_tables() -> dict[tuple[str, str], str]:
        batch_lake.raw.write_months(dataset.raw)
        medallion.run(batch_lake, layers=layers)
        tables = {}
        for layer in layers:
            database = stack.enter_context(
                getattr(batch_lake, layer).temporary_database(
                    medallion.LAYER_OUTPUTS[layer]
                )
            )
            tables |= {
                (layer, spec.name): f"{database}.{spec.name}"
                for spec in medallion.LAYER_OUTPUTS[layer]
            }
        return tables

    def build_stream_tables() -> dict[tuple[str, str], str]:
        specs = {"trips": SILVER_TRIPS, "quarantine": REJECTED_TRIPS}
        earlier_trips, later_trips = _split_raw_by_month(dataset)
        _stream_into_silver(stream_lake, earlier_trips)
        database = stack.enter_context(
            stream_lake.silver.temporary_database(specs.values())
        )
        _stream_into_silver(stream_lake, later_trips)
        return {
            ("stream", label): f"{database}.{spec.name}"
            for label, spec in specs.items()
        }

    with stack:
        batch_tables, stream_tables = run_concurrently(
            spark, [build_batch_tables, build_stream_tables]
        )
        return checkpoint(
            by_name.count_catalog_rows(spark, batch_tables | stream_tables)
        )


def _split_raw_by_month(dataset: Dataset) -> list[DataFrame]:
    months = collect_months(dataset.raw)
    return [
        dataset.raw.filter(in_months(half))
        for half in (months[: len(months) // 2], months[len(months) // 2 :])
    ]


def _stream_into_silver(lake: Lakehouse, incoming_df: DataFrame) -> None:
    lake.raw.write_months(incoming_df)
    ingest.ingest_silver(
        Inbox(lake.spark, lake.raw.path), lake.silver, _checkpoint_path(lake)
    )


def _checkpoint_path(lake: Lakehouse) -> str:
    return f"{lake.runs}/stream"


def _replay_trips(dataset: Dataset, lake: Lakehouse, batches: int) -> Inbox:
    lake.raw.write_months(dataset.raw)
    return _create_inbox(lake.raw.read(), lake.raw.path, batches)


def _replay_rows(rows: DataFrame, batches: int) -> Inbox:
    path = new_work_folder(rows.sparkSession)
    rows.write.option("maxRecordsPerFile", math.ceil(rows.count() / batches)).parquet(
        path
    )
    return _create_inbox(
        rows.sparkSession.read.schema(rows.schema).parquet(path), path, batches
    )


def _create_inbox(source_df: DataFrame, path: str, batches: int) -> Inbox:
    return Inbox(
        source_df.sparkSession, path, math.ceil(len(source_df.inputFiles()) / batches)
    )
