"""Entry points for running the batch jobs on a dataset.

Each entry point sets up a new lakehouse with the job's input layers, runs the job, and returns the stored result
or a summary of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.datasets import FIRST_MONTH, LAST_MONTH, Dataset
from farelake.functions.calendar import Month, in_months, distinct_months
from farelake.functions.columns import union_all
from farelake.operators import cleaning, editions, layout, validation, zones
from farelake.plans import (
    bronze,
    export,
    file_skipping,
    gold,
    history,
    landing,
    maintenance,
    medallion,
    serving,
    silver,
)
from farelake.plans.lakehouse import (
    EXPORTS,
    MARTS,
    SERVING_TABLES,
    SILVER_TRIPS,
    Lakehouse,
)
from farelake.reports import by_name, reconciliation, table_contents
from farelake.session import checkpoint, new_work_folder, run_concurrently
from farelake.sources import zone_file
from farelake.sources.partitions import collect_days, find_rewritten_months
from farelake.sources.schemas import MONTH

# Writes one of a job's input tables.
_SetupStep = Callable[[Dataset, Lakehouse], object]


def land_month(
    spark: SparkSession, data_dir: str, month: Month = LAST_MONTH
) -> DataFrame:
    """Land a month's latest delivery over the original files, and summarize the raw area by month."""
    data = Dataset(spark, data_dir)
    raw = _setup_lakehouse(data, _setup_raw_area).raw
    landing.land_month(
        editions.get_latest_deliveries(data.deliveries), raw, month.year, month.month
    )
    return table_contents.summarize_file_months(raw.read()).drop("total_trip_time")


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = tuple(FIRST_MONTH.through(LAST_MONTH)),
) -> DataFrame:
    """Backfill an empty raw area with the given months, defaulting to the reporting period."""
    data = Dataset(spark, data_dir)
    return landing.backfill(data.raw, data.new_lakehouse().raw, months)


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw area into the bronze table, and return that table."""
    lake = _setup_lakehouse(Dataset(spark, data_dir), _setup_raw_area)
    return bronze.load_trips(lake.raw, lake.bronze).read()


def bronze_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the newer zone CSV file into the bronze zone table, and return that table."""
    data = Dataset(spark, data_dir)
    return bronze.load_zones(
        zone_file.read_zone_csv(spark, _write_newer_zone_file(data)),
        data.new_lakehouse().bronze,
    ).read()


def bronze_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest deliveries into the bronze table, and return that table."""
    data = Dataset(spark, data_dir)
    trips = _setup_lakehouse(data, _setup_bronze).table("bronze.trips")
    bronze.replace_months(data.deliveries, trips)
    return trips.read()


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the bronze schema to add ``district_fee``, present only in the deliveries, and sum it by month."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse_with_deliveries(data, data.deliveries)
    return table_contents.fee_coverage(
        bronze.load_trips(lake.raw, lake.bronze).read(), "district_fee"
    )


def bronze_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 7, 15)
) -> DataFrame:
    """Apply all deliveries to bronze, then count each month's rows as of ``moment``."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_bronze)
    history.apply_deliveries(data.deliveries, lake.bronze)
    return validation.count_valid(
        history.read_as_of(lake.bronze, moment), *editions.DELIVERY_KEY
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's unchanged, added and removed rows relative to the month's original version."""
    data = Dataset(spark, data_dir)
    return editions.diff_against_first_edition(data.raw, data.deliveries)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw trip columns and derive flags, calendar fields, totals and speed."""
    return cleaning.clean(Dataset(spark, data_dir).raw)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from the stored bronze table, and return its trips."""
    lake = _setup_lakehouse(Dataset(spark, data_dir), _setup_bronze)
    return (
        silver.build_trips(lake.table("bronze.trips").read(), lake.silver)
        .read()
        .drop("processing_timestamp")
    )


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected trips with their rule violations, and return them."""
    data = Dataset(spark, data_dir)
    return silver.quarantine_trips(data.raw, data.new_lakehouse().silver).read()


def silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and standardize the zone list, and return the stored silver zone table."""
    data = Dataset(spark, data_dir)
    return silver.build_zones(data.zone_list, data.new_lakehouse().silver).read()


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the zone list by id, and return the stored dimension."""
    data = Dataset(spark, data_dir)
    return silver.build_zone_dimension(
        data.zone_list, data.new_lakehouse().silver
    ).read()


def zone_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer zone file into the stored dimension, and return the merge action for each id."""
    data = Dataset(spark, data_dir)
    lake = data.new_lakehouse()
    silver.build_zone_dimension(data.zone_list, lake.silver)
    return silver.upsert_zones(
        zone_file.read_zone_csv(spark, _write_newer_zone_file(data)), lake.silver
    )


def zone_rename_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the newer zone file to the stored marts, and summarize the resulting partition rewrites."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_silver, _setup_silver_zones, _setup_marts)
    marts_before = {
        name: checkpoint(lake.table(f"gold.{name}").read())
        for name in ("daily_zone", "daily_borough")
    }
    rewritten = medallion.rename_zones(lake, _write_newer_zone_file(data))

    def summarize_mart(name: str) -> DataFrame:
        mart = lake.table(f"gold.{name}")
        summary = table_contents.summarize_rewrite(
            marts_before[name], mart.read(), mart.spec.partition_by, rewritten[name]
        )
        return summary.select(lit(name).alias("table_name"), "*")

    return union_all(map(summarize_mart, marts_before))


def silver_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored silver trips per partition and in total."""
    trips = _setup_lakehouse(Dataset(spark, data_dir), _setup_silver).table(
        "silver.trips"
    )
    return table_contents.count_monthly_rows_with_total(trips.read())


def silver_month_read(
    spark: SparkSession, data_dir: str, month: Month = LAST_MONTH
) -> DataFrame:
    """Return one month's daily trips, zones and revenue, reading only that partition of the silver table."""
    trips = _setup_lakehouse(Dataset(spark, data_dir), _setup_silver).table(
        "silver.trips"
    )
    return table_contents.daily_activity(trips.read([month]))


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver after the latest deliveries, and compare each pickup month before and after."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_bronze, _setup_silver_with_load_log)
    bronze_table = lake.table("bronze.trips")
    silver_table = lake.table("silver.trips")
    counts_before = checkpoint(table_contents.count_rows_per_month(silver_table.read()))
    days = silver.refresh_trips(
        bronze_table, lake.silver, bronze.replace_months(data.deliveries, bronze_table)
    )
    return table_contents.summarize_refresh(
        counts_before, silver_table.read(), distinct_months(days)
    )


def cluster_silver_trips(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Z-order an unclustered silver table, and return its totals by date and pickup zone."""
    trips = _setup_lakehouse(Dataset(spark, data_dir), _setup_silver).table(
        "silver.trips"
    )
    maintenance.cluster_table(trips, SILVER_TRIPS.cluster_by, target_file_bytes)
    return table_contents.trip_totals(trips.read(), SILVER_TRIPS.cluster_by)


def file_skipping_report(
    spark: SparkSession, data_dir: str, rows_per_file: int = layout.ROWS_PER_FILE
) -> DataFrame:
    """Compare the files and bytes scanned by lookups on the silver and gold tables against unclustered copies."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_silver_zones)
    trips = silver.build_trips(data.raw, lake.silver, rows_per_file).read()
    gold.store_marts(trips, data.zones, lake.gold, rows_per_file=rows_per_file)
    return file_skipping.compare_layouts(
        lake, file_skipping.write_unclustered_copies(lake, data.raw, rows_per_file)
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid trip with its pickup and dropoff borough, zone and service area."""
    data = Dataset(spark, data_dir)
    return zones.enrich(data.trips, data.zones)


def gold_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borough mart from the stored silver tables, and return it."""
    return _build_and_read_mart(Dataset(spark, data_dir), "daily_borough")


def gold_daily_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart from the stored silver tables, and return it."""
    return _build_and_read_mart(Dataset(spark, data_dir), "daily_zone")


def gold_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service mart from the stored silver trips, and return it."""
    return _build_and_read_mart(Dataset(spark, data_dir), "daily_service")


def gold_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three marts in one run, and return the row and trip counts of each."""
    lake = _setup_lakehouse(
        Dataset(spark, data_dir), _setup_silver, _setup_silver_zones
    )
    gold.build_marts(lake.silver, lake.gold)
    return table_contents.mart_totals(lake.gold.read(MARTS)).drop("revenue")


def gold_zone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes from the latest deliveries into the stored route mart, and return the changed rows."""
    data = Dataset(spark, data_dir)
    lake = data.new_lakehouse()
    gold.store_marts(data.trips, data.zones, lake.gold, ["daily_zone"])
    unchanged, superseded = editions.split_by_delivery_status(data.raw, data.deliveries)
    latest_deliveries = editions.get_latest_deliveries(data.deliveries)
    days = collect_days(
        validation.get_valid_trips(union_all([superseded, latest_deliveries]))
    )
    return gold.merge_daily_zone(
        validation.get_valid_trips(union_all([unchanged, latest_deliveries])),
        data.zones,
        lake.gold,
        days,
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, the quarantine, silver and the marts, and reconcile them by pickup month."""
    lake = _setup_lakehouse(
        Dataset(spark, data_dir),
        _setup_silver,
        _setup_bronze,
        _setup_quarantine,
        _setup_silver_zones,
    )
    gold.build_marts(lake.silver, lake.gold)
    return medallion.reconcile(lake)


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three stored marts as plain Parquet folders, and summarize their contents."""
    return export.describe_export(
        _setup_lakehouse_with_export(Dataset(spark, data_dir)).export
    )


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exported files, and sum their row counts and sizes by folder."""
    lake = _setup_lakehouse_with_export(Dataset(spark, data_dir))
    return export.summarize_listing(export.list_stage(lake.export, lake.serving).read())


def serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported marts, and report the rows, trips and revenue missing from the serving tables."""
    lake = _setup_lakehouse_with_export(Dataset(spark, data_dir))
    serving.load_export(lake.export, lake.serving)
    return reconciliation.reconcile_serving(
        lake.export.read(EXPORTS), lake.serving.read(SERVING_TABLES)
    )


def load_daily_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged borough summaries with case-sensitive field matching, and return the serving table."""
    return _load_and_read_table(Dataset(spark, data_dir), "daily_borough")


def load_daily_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged route summaries with case-insensitive field matching, and return the serving table."""
    return _load_and_read_table(Dataset(spark, data_dir), "daily_zone")


def load_daily_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged service summaries with case-insensitive field matching, and return the serving table."""
    return _load_and_read_table(Dataset(spark, data_dir), "daily_service")


def serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole stage into the serving tables, and reconcile the staged, loaded and rejected counts."""
    data = Dataset(spark, data_dir)
    return serving.load_stage(data.stage, data.new_lakehouse().serving)


def serving_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stage, run the seven business reports on the registered serving tables, and unpivot their metrics."""
    data = Dataset(spark, data_dir)
    namespace = data.new_lakehouse().serving
    serving.load_stage(data.stage, namespace)
    with namespace.temporary_database(SERVING_TABLES.values()) as database:
        return checkpoint(
            by_name.unpivot_reports(
                spark, by_name.build_serving_reports(spark, database)
            )
        )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged records rejected by the load, and return them."""
    data = Dataset(spark, data_dir)
    return serving.quarantine_rejects(data.stage, data.new_lakehouse().serving).read()


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw area to the serving tables, and count the rows of every output."""
    lake = _setup_lakehouse(Dataset(spark, data_dir), _setup_raw_area)
    medallion.run(lake)
    return medallion.count_layer_rows(lake)


def monthly_refresh_run(
    spark: SparkSession, data_dir: str, month: Month = LAST_MONTH.plus(1)
) -> DataFrame:
    """After a full run, refresh every layer with a newly delivered month, and count the rows before and after."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_raw_area)
    medallion.run(lake)
    counts_before = checkpoint(
        medallion.count_layer_rows(lake).withColumnRenamed("records", "records_before")
    )
    medallion.refresh_month(
        lake, editions.get_latest_deliveries(data.deliveries), month.year, month.month
    )
    counts_after = medallion.count_layer_rows(lake).withColumnRenamed(
        "records", "records_after"
    )
    return counts_before.join(counts_after, ["layer", "table_name"])


def medallion_new_columns(
    spark: SparkSession, data_dir: str, month: Month = LAST_MONTH.plus(1)
) -> DataFrame:
    """Return bronze and serving totals after a full run and a monthly refresh on files that add ``district_fee``."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse_with_deliveries(
        data, data.deliveries.filter(~in_months([month]))
    )

    def compute_metrics(run_label: str) -> DataFrame:
        fees = table_contents.fee_coverage(
            lake.table("bronze.trips").widened().read(), "district_fee"
        )
        serving_totals = _read_serving_totals(lake).toDF(
            *MONTH, "served_trips", "served_revenue"
        )
        monthly_metrics = table_contents.join_monthly_metrics(
            fees, serving_totals, may_be_null=["fee_total"]
        )
        return monthly_metrics.select(lit(run_label).alias("run"), "*")

    medallion.run(lake)
    full_run_metrics = checkpoint(compute_metrics("full"))
    medallion.refresh_month(
        lake, editions.get_latest_deliveries(data.deliveries), month.year, month.month
    )
    return full_run_metrics.union(compute_metrics("refresh"))


def medallion_restore(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2026, 7, 5)
) -> DataFrame:
    """Build all layers from the latest deliveries, roll back to ``moment``, and compare each month before and after."""
    data = Dataset(spark, data_dir)
    lake = _setup_lakehouse(data, _setup_bronze, _setup_bronze_zones)
    history.apply_deliveries(data.deliveries, lake.bronze)
    medallion.run(lake, layers=medallion.LAYERS[1:])

    def compute_metrics(
        suffix: str, months_by_layer: Mapping[str, list[Month]]
    ) -> DataFrame:
        return table_contents.join_monthly_metrics(
            table_contents.count_rows_per_month(
                lake.table("bronze.trips").read(months_by_layer.get("bronze")),
                f"bronze_{suffix}",
            ),
            table_contents.count_rows_per_month(
                lake.table("silver.trips").read(months_by_layer.get("silver")),
                f"silver_{suffix}",
            ),
            _read_serving_totals(lake).select(
                *MONTH, col("revenue").alias(f"revenue_{suffix}")
            ),
        )

    def list_trip_files() -> dict[str, list[str]]:
        return {
            layer: lake.table(f"{layer}.trips").read().inputFiles()
            for layer in ("bronze", "silver")
        }

    metrics_before = checkpoint(compute_metrics("before", {}))
    files_before = list_trip_files()
    medallion.restore(lake, moment)
    # Unchanged files imply unchanged rows, so only recount the rewritten months.
    rewritten = {
        layer: find_rewritten_months(files_before[layer], files)
        for layer, files in list_trip_files().items()
    }
    unchanged_counts = (
        metrics_before.filter(~in_months(months)).select(
            *MONTH, col(f"{layer}_before").alias(f"{layer}_after")
        )
        for layer, months in rewritten.items()
    )
    comparison = table_contents.join_monthly_metrics(
        metrics_before, compute_metrics("after", rewritten), *unchanged_counts
    )
    metric_columns = [
        f"{metric}_{suffix}"
        for metric in ("bronze", "silver", "revenue")
        for suffix in ("before", "after")
    ]
    return comparison.join(
        history.get_current_versions(lake.bronze), list(MONTH), "left"
    ).select(*editions.DELIVERY_KEY, *metric_columns)


def rule_change_reprocess(
    spark: SparkSession,
    data_dir: str,
    max_miles: float = 100,
    switched_off: Sequence[str] = ("pickup_after_request",),
) -> DataFrame:
    """Reprocess the stored layers with new validation rules, and count the trips whose validity changes by month."""
    lake = _setup_lakehouse(
        Dataset(spark, data_dir),
        _setup_bronze,
        _setup_silver_with_load_log,
        _setup_silver_zones,
        _setup_quarantine,
        _setup_marts,
    )
    validity_changes = medallion.change_rules(
        lake, validation.Rules(max_miles, switched_off=tuple(switched_off))
    )
    rejected_trips = cleaning.with_pickup_date(
        lake.table("silver.rejected_trips").read()
    )
    borough_totals = table_contents.monthly_serving_totals(
        lake.table("gold.daily_borough").read()
    )
    return table_contents.join_monthly_metrics(
        validity_changes,
        table_contents.count_rows_per_month(
            lake.table("silver.trips").read(), "silver_records"
        ),
        table_contents.count_rows_per_month(rejected_trips, "rejected_records"),
        borough_totals.toDF(*MONTH, "borough_trips", "borough_revenue"),
    )


def _setup_lakehouse(data: Dataset, *setup_steps: _SetupStep) -> Lakehouse:
    lake = data.new_lakehouse()
    run_concurrently(data.spark, [partial(step, data, lake) for step in setup_steps])
    return lake


def _setup_lakehouse_with_deliveries(data: Dataset, deliveries: DataFrame) -> Lakehouse:
    """Seed the raw area with each month's latest delivery, falling back to the original, which has fewer columns."""
    lake = data.new_lakehouse()
    unchanged, _ = editions.split_by_delivery_status(data.raw, deliveries)
    lake.raw.write_months(unchanged)
    lake.raw.write_months(editions.get_latest_deliveries(deliveries))
    return lake


def _setup_raw_area(data: Dataset, lake: Lakehouse) -> None:
    lake.raw.write_months(data.raw)


def _setup_bronze(data: Dataset, lake: Lakehouse) -> None:
    lake.table("bronze.trips").replace(data.raw)


def _setup_bronze_zones(data: Dataset, lake: Lakehouse) -> None:
    lake.table("bronze.zones").replace(data.zone_list)


def _setup_silver(data: Dataset, lake: Lakehouse) -> None:
    """Write the silver trips without clustering, since the downstream jobs read whole month partitions."""
    lake.table("silver.trips").replace(silver.to_silver_rows(data.raw))


def _setup_silver_with_load_log(data: Dataset, lake: Lakehouse) -> None:
    silver.build_trips(data.raw, lake.silver)


def _setup_silver_zones(data: Dataset, lake: Lakehouse) -> None:
    lake.table("silver.zones").replace(zones.standardize(data.zone_list))


def _setup_quarantine(data: Dataset, lake: Lakehouse) -> None:
    silver.quarantine_trips(data.raw, lake.silver)


def _setup_marts(data: Dataset, lake: Lakehouse) -> None:
    gold.store_marts(data.trips, data.zones, lake.gold)


def _read_serving_totals(lake: Lakehouse) -> DataFrame:
    return table_contents.monthly_serving_totals(
        lake.table("serving.daily_borough").read()
    )


def _build_and_read_mart(data: Dataset, name: str) -> DataFrame:
    lake = _setup_lakehouse(data, _setup_silver, _setup_silver_zones)
    gold.build_marts(lake.silver, lake.gold, [name])
    return lake.gold.table(MARTS[name]).read()


def _setup_lakehouse_with_export(data: Dataset) -> Lakehouse:
    lake = _setup_lakehouse(data, _setup_marts)
    export.export_marts(lake.gold, lake.export)
    return lake


def _load_and_read_table(data: Dataset, name: str) -> DataFrame:
    namespace = data.new_lakehouse().serving
    serving.load_table(data.stage, namespace, name)
    return namespace.table(SERVING_TABLES[name]).read()


def _write_newer_zone_file(data: Dataset) -> str:
    path = f"{new_work_folder(data.spark)}/zones.csv"
    zone_file.write_lines(data.zone_file_lines, path)
    return path
