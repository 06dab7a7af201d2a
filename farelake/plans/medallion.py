"""End-to-end medallion pipeline: raw area, bronze, silver, gold, export and serving tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from farelake.functions.calendar import Month, in_months
from farelake.functions.columns import any_of, sum_columns, union_all
from farelake.operators import editions, validation
from farelake.plans import bronze, export, gold, history, landing, serving, silver
from farelake.plans.lakehouse import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    EXPORTS,
    MARTS,
    REJECTED_TRIPS,
    SERVING_TABLES,
    SILVER_TRIPS,
    SILVER_ZONES,
    Lakehouse,
)
from farelake.plans.workflow import Run, Tasks
from farelake.reports import quality, reconciliation, table_contents
from farelake.session import checkpoint, run_concurrently
from farelake.sources.literals import create_literal_df
from farelake.sources.partitions import Partition, collect_months
from farelake.sources.tables import TableSpec
from farelake.sources.zone_file import read_zone_list

log = logging.getLogger(__name__)

LAYER_OUTPUTS = {
    "bronze": (BRONZE_TRIPS, BRONZE_ZONES),
    "silver": (SILVER_TRIPS, SILVER_ZONES),
    "gold": MARTS.values(),
    "export": EXPORTS.values(),
    "serving": SERVING_TABLES.values(),
}
LAYERS = tuple(LAYER_OUTPUTS)


class RejectionLimitExceededError(ValueError):
    """Raised when a published file's rejection rate reaches the limit."""


def build_tasks(lake: Lakehouse) -> Tasks:
    """Return one workflow task per layer, in order. Each task reads only the previous layer's stored output."""
    return {
        "bronze": partial(_build_bronze, lake),
        "silver": partial(_build_silver, lake),
        "gold": partial(gold.build_marts, lake.silver, lake.gold),
        "export": partial(export.export_marts, lake.gold, lake.export),
        "serving": partial(serving.load_export, lake.export, lake.serving),
    }


def run(
    lake: Lakehouse, run_id: str | None = None, layers: Collection[str] = LAYERS
) -> dict[str, str]:
    """Rebuild the given layers, skipping any already completed under the same run id."""
    run_id = run_id or uuid.uuid4().hex
    log.info("Run %s.", run_id)
    selected_tasks = {
        layer: task for layer, task in build_tasks(lake).items() if layer in layers
    }
    return Run(lake.spark, f"{lake.runs}/{run_id}").attempt(selected_tasks)


def resume(lake: Lakehouse, run_id: str, layers: Collection[str] = LAYERS) -> DataFrame:
    """Resume an interrupted run, and return each task's previous state, new outcome and output row count."""
    previous_run = Run(lake.spark, f"{lake.runs}/{run_id}")
    previous_states = {layer: previous_run.state(layer) for layer in layers}
    if set(previous_states.values()) == {"not_started"}:
        raise ValueError(f"No run was started at {previous_run.folder}.")
    outcomes = run(lake, run_id, layers)
    states = create_literal_df(
        lake.spark,
        [
            (task, position, previous_states[task], outcomes[task])
            for position, task in enumerate(outcomes, start=1)
        ],
        {
            "task": "string",
            "position": "int",
            "first_run": "string",
            "second_run": "string",
        },
    )
    row_counts = (
        count_layer_rows(lake, layers)
        .groupBy(col("layer").alias("task"))
        .agg(*sum_columns("records"))
    )
    return states.join(row_counts, "task").orderBy("position")


def refresh_month(
    lake: Lakehouse,
    published: DataFrame,
    year: int,
    month: int,
    rejection_limit_pct: float | None = None,
) -> None:
    """Land one month's file and incrementally refresh every layer, with the same result as a full run.

    Only the bronze, silver and gold partitions affected by the old or new version of the file are rewritten. Each
    step is idempotent, as is the whole refresh. Nothing changes if ``published`` lacks the month, or if the month's
    rejection rate reaches ``rejection_limit_pct``.
    """
    file_month = Month(year, month)
    if rejection_limit_pct is not None:
        incoming_trips = published.filter(in_months([file_month]))
        rules = silver.get_active_rules(lake.silver)
        gate_result = quality.monthly_quality_gate(
            incoming_trips, rejection_limit_pct, rules
        ).first()
        if gate_result and not gate_result.passed:
            raise RejectionLimitExceededError(
                f"{gate_result.rejection_rate_pct}% of the trips in the file of {file_month} are invalid."
            )
    if landing.land_month(published, lake.raw, year, month):
        lake.bronze.table(BRONZE_TRIPS).replace_partitions(
            lake.raw.read_all_columns([file_month])
        )
        refresh_from_bronze(lake, [file_month])


def apply_deliveries(lake: Lakehouse, deliveries: DataFrame) -> None:
    """Apply redelivered monthly files to every layer, retaining the superseded versions in the bronze history.

    The new versions are also written to the raw area so that a later full run does not revert them.
    """
    months = history.apply_deliveries(deliveries, lake.bronze)
    lake.raw.write_months(
        editions.get_latest_deliveries(deliveries).filter(in_months(months))
    )
    lake.raw.mark_landed(months)
    refresh_from_bronze(lake, months)


def restore(lake: Lakehouse, as_of: datetime) -> None:
    """Roll back deliveries received after ``as_of`` in the raw area and every layer.

    Only months whose version changes are rewritten. An interrupted restore is safe to retry, and rerunning a
    completed one is a no-op.
    """
    with history.restoring(lake.bronze, as_of) as months:
        if months:
            trips = lake.bronze.table(BRONZE_TRIPS)
            lake.raw.write_months(trips.widened(months).read(months))
            lake.raw.withdraw_months(set(months) - set(trips.partitions()))
            lake.raw.mark_landed(months)
            refresh_from_bronze(lake, months)


def change_rules(lake: Lakehouse, rules: validation.Rules) -> DataFrame:
    """Activate new validation rules, reprocess stored trips, and return monthly counts of validity changes.

    Bronze is not modified. Downstream partitions are rewritten if their source files contain a trip whose validity
    changes. The previous rules stay recorded until the last step, so a retry after a failure selects the same files.
    """
    trips = lake.bronze.table(BRONZE_TRIPS).read()
    previous_rules = silver.read_recorded_rules(lake.silver)
    revalidation = silver.revalidate(trips, previous_rules, rules)
    impact = quality.rule_change_impact(revalidation.disputed, previous_rules[0], rules)
    # Report months whose trips all remain valid too, with zero counts.
    still_valid_months = create_literal_df(
        lake.spark, revalidation.staying, {"year": "int", "month": "int"}
    )
    validity_changes = checkpoint(
        table_contents.join_monthly_metrics(impact, still_valid_months)
    )
    is_reclassified = any_of(
        validation.is_valid(old_rules) != validation.is_valid(rules)
        for old_rules in previous_rules
    )
    silver.record_rules(lake.silver, [*previous_rules, rules])
    _refresh_valid_trips(
        lake,
        collect_months(revalidation.disputed.filter(is_reclassified)),
        revalidation,
    )
    silver.quarantine_trips(revalidation.disputed, lake.silver)
    silver.record_rules(lake.silver, [rules])
    return validity_changes


def rename_zones(lake: Lakehouse, zone_file: str) -> dict[str, set[Partition]]:
    """Upsert a newer zone file into the dimension; rewrite and return the mart partitions that use a renamed zone.

    The dimension is written last, so a retry after a failure detects the same renamed zones.
    """
    zone_updates = read_zone_list(lake.spark, zone_file)
    rewritten = gold.rename_zones(
        lake.silver, lake.gold, silver.preview_zone_upsert(zone_updates, lake.silver)
    )
    if any(rewritten.values()):
        _republish(lake)
    silver.upsert_zones(zone_updates, lake.silver)
    return rewritten


def refresh_from_bronze(lake: Lakehouse, file_months: Collection[Month]) -> None:
    """Propagate changes in the given bronze months to all downstream layers, and the quarantine table if it exists."""
    _refresh_valid_trips(lake, file_months)
    if (quarantine := lake.silver.table(REJECTED_TRIPS)).exists():
        changed_trips = lake.bronze.table(BRONZE_TRIPS).read(file_months)
        rules = silver.get_active_rules(lake.silver)
        quarantine.replace_partitions(
            validation.rejected_trips(changed_trips, rules), file_months
        )


def count_layer_rows(lake: Lakehouse, layers: Collection[str] = LAYERS) -> DataFrame:
    """Count the ``records`` in each output table of the given layers, by ``layer`` and ``table_name``."""

    def count_table_rows(layer: str, spec: TableSpec) -> DataFrame:
        df = getattr(lake, layer).table(spec).read()
        return df.select(lit(layer), lit(spec.name), count("*")).toDF(
            "layer", "table_name", "records"
        )

    return union_all(
        count_table_rows(layer, spec)
        for layer in layers
        for spec in LAYER_OUTPUTS[layer]
    )


def reconcile(lake: Lakehouse) -> DataFrame:
    """Reconcile bronze, the quarantine, silver and the marts by pickup month, reading each from its own table."""
    return reconciliation.reconcile_layers(
        raw=lake.bronze.table(BRONZE_TRIPS).read(),
        rejected=lake.silver.table(REJECTED_TRIPS).read(),
        trips=lake.silver.table(SILVER_TRIPS).read(),
        marts=lake.gold.read(MARTS),
    )


def _refresh_valid_trips(
    lake: Lakehouse,
    file_months: Collection[Month],
    revalidation: silver.RevalidationResult | None = None,
) -> None:
    if days := silver.refresh_trips(
        lake.bronze.table(BRONZE_TRIPS), lake.silver, file_months, revalidation
    ):
        gold.refresh_marts(lake.silver, lake.gold, days)
        _republish(lake)


def _republish(lake: Lakehouse) -> None:
    """Re-export the marts and reload the serving tables, unless no export exists yet."""
    if any(lake.export.table(spec).exists() for spec in EXPORTS.values()):
        export.export_marts(lake.gold, lake.export)
        serving.load_export(lake.export, lake.serving)


def _build_bronze(lake: Lakehouse) -> None:
    trips_task = partial(bronze.load_trips, lake.raw, lake.bronze)
    zones_task = partial(
        bronze.load_zones, read_zone_list(lake.spark, lake.zone_list), lake.bronze
    )
    run_concurrently(lake.spark, [trips_task, zones_task])


def _build_silver(lake: Lakehouse) -> None:
    trips_task = partial(
        silver.build_trips, lake.bronze.table(BRONZE_TRIPS).read(), lake.silver
    )
    zones_task = partial(
        silver.build_zones, lake.bronze.table(BRONZE_ZONES).read(), lake.silver
    )
    run_concurrently(lake.spark, [trips_task, zones_task])
