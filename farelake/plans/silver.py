"""The silver layer: cleaned, valid trips partitioned by pickup month, and standardized zones."""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, to_date, when

from farelake.functions.calendar import Month, in_months, distinct_months
from farelake.functions.columns import all_of, sum_columns, union_all
from farelake.operators import cleaning, layout, validation, zones
from farelake.operators.layout import ROWS_PER_FILE
from farelake.operators.validation import DEFAULT_RULES, Rules
from farelake.plans.lakehouse import (
    REJECTED_TRIPS,
    SILVER_TRIPS,
    SILVER_ZONES,
    TRIP_LOADS,
    ZONE_DIMENSION,
)
from farelake.session import checkpoint, run_concurrently
from farelake.sources import files
from farelake.sources.partitions import collect_days, collect_months
from farelake.sources.schemas import MONTH
from farelake.sources.tables import TableNotFoundError, Namespace, Table

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class RevalidationResult:
    """Result of revalidating the bronze trips for a rule change.

    ``counts`` covers all trips, for the load log. ``staying`` maps each pickup month to the number of trips valid
    under both the previous and new rules. ``disputed`` holds the remaining raw trips: newly valid, newly rejected
    and still rejected.
    """

    counts: DataFrame
    staying: dict[Month, int]
    disputed: DataFrame


def build_trips(
    bronze_trips: DataFrame, silver: Namespace, rows_per_file: int = ROWS_PER_FILE
) -> Table:
    """Overwrite the silver trips table, including its schema, and log the validation counts.

    One column-pruned scan counts the trips for both the load log and the file boundaries. One full scan then
    writes compacted, clustered files, avoiding a later rewrite.
    """
    table = silver.table(SILVER_TRIPS)
    rules = get_active_rules(silver)
    counts = _count_trips(bronze_trips, rules)
    run_concurrently(
        silver.spark,
        [
            lambda: table.replace(
                _build_clustered_rows(bronze_trips, rules, counts, rows_per_file)
            ),
            lambda: _log_load(counts, silver.table(TRIP_LOADS).replace),
        ],
    )
    return table


def revalidate(
    bronze_trips: DataFrame, previous_rules: Sequence[Rules], rules: Rules
) -> RevalidationResult:
    """Count the trips that remain valid in one column-pruned scan, and checkpoint the rest in one full scan."""
    always_valid = all_of(map(validation.is_valid, [*previous_rules, rules]))
    counts, trips_to_reprocess = run_concurrently(
        bronze_trips.sparkSession,
        [
            lambda: _count_trips(bronze_trips.filter(always_valid), rules),
            lambda: checkpoint(bronze_trips.filter(~always_valid)),
        ],
    )
    monthly_counts = (
        counts.groupBy(F.year("trip_date"), F.month("trip_date"))
        .agg(*sum_columns("records"))
        .collect()
    )
    still_valid_counts = {
        Month(year, month): count for year, month, count in monthly_counts
    }
    return RevalidationResult(
        counts.union(_count_trips(trips_to_reprocess, rules)),
        still_valid_counts,
        trips_to_reprocess,
    )


def refresh_trips(
    bronze_trips: Table,
    silver: Namespace,
    file_months: Collection[Month],
    revalidation: RevalidationResult | None = None,
) -> list[date]:
    """Incrementally refresh silver from the changed bronze file months, and return the affected pickup dates.

    A file can contain pickups from any month. The load log identifies the dates covered by the old and new versions,
    and the other source files for the same months, so only those files are read and only those months rewritten.
    The log is append-only here, so a retry after a failure selects the same partitions.

    Pass ``revalidation`` when only the rules changed. Stored trips that remain valid are then copied as is, since
    they are already cleaned and clustered. Only the remaining trips are shuffled, and bronze is read only for months
    that are incomplete in silver.
    """
    if not file_months:
        return []
    load_log = silver.table(TRIP_LOADS)
    if not load_log.exists():
        raise TableNotFoundError(
            f"{silver.path} must be built whole once before it can be refreshed."
        )
    rules = get_active_rules(silver)
    if revalidation:
        counts = revalidation.counts.filter(in_months(file_months))
    else:
        counts = _count_trips(bronze_trips.read(file_months), rules)
    _log_load(counts, load_log.append)
    lineage = load_log.read().filter("trip_date IS NOT NULL")
    days = collect_days(lineage.filter(in_months(file_months)))

    pickup_months = distinct_months(days)
    table = silver.table(SILVER_TRIPS)
    always_valid = all_of(map(validation.is_valid, read_recorded_rules(silver)))
    complete_months = (
        _find_complete_months(revalidation.staying, table, pickup_months, always_valid)
        if revalidation
        else {}
    )
    months_to_rebuild = set(pickup_months) - set(complete_months)
    source_months = set(
        collect_months(lineage.filter(in_months(months_to_rebuild, "trip_date")))
    )
    counted_trips = bronze_trips.read(source_months & set(file_months)).filter(
        in_months(months_to_rebuild, "pickup_datetime")
    )
    uncounted_trips = _filter_by_pickup_months(
        months_to_rebuild, bronze_trips, source_months - set(file_months)
    )
    if complete_months:
        uncounted_trips = uncounted_trips.union(
            revalidation.disputed.filter(in_months(complete_months, "pickup_datetime"))
        )
    counts = counts.filter(in_months(months_to_rebuild, "trip_date")).union(
        _count_trips(uncounted_trips, rules)
    )
    refreshed = _build_clustered_rows(
        counted_trips.union(uncounted_trips), rules, counts, ROWS_PER_FILE
    )
    if complete_months:
        refreshed = _union_added_trips(
            _with_processing_timestamp(
                table.read(list(complete_months)).filter(always_valid)
            ),
            complete_months,
            checkpoint(refreshed),
        )
    table.replace_partitions(refreshed, pickup_months)
    log.info(
        "Rewrote %d silver months from %d bronze months.",
        len(pickup_months),
        len(source_months),
    )
    return days


def to_silver_rows(bronze_trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid trips in the silver schema, without clustering them."""
    return _with_processing_timestamp(validation.get_valid_trips(bronze_trips, rules))


def get_active_rules(silver: Namespace) -> Rules:
    """Return the validation rules currently used by all silver jobs."""
    return read_recorded_rules(silver)[-1]


def read_recorded_rules(silver: Namespace) -> list[Rules]:
    """Return the active rules, preceded by any that stored trips may still reflect after an incomplete rule change."""
    recorded = json.loads(
        files.read_text(silver.spark, f"{silver.path}/_rules", default="[]")
    )
    return [
        Rules(miles, fare, tuple(disabled_rules))
        for miles, fare, disabled_rules in recorded
    ] or [DEFAULT_RULES]


def record_rules(silver: Namespace, rules: Sequence[Rules]) -> None:
    """Persist the rules for ``read_recorded_rules``. Use ``medallion.change_rules`` to also update the tables."""
    files.write_text(
        silver.spark,
        f"{silver.path}/_rules",
        json.dumps(list(map(dataclasses.astuple, rules))),
    )


def quarantine_trips(bronze_trips: DataFrame, silver: Namespace) -> Table:
    """Overwrite the quarantine table with the raw rejected trips and their rule violations."""
    table = silver.table(REJECTED_TRIPS)
    table.replace(validation.rejected_trips(bronze_trips, get_active_rules(silver)))
    return table


def build_zones(bronze_zones: DataFrame, silver: Namespace) -> Table:
    """Overwrite the silver zone table, and upsert the zones into the zone dimension if it exists.

    Null and duplicate ids are logged but kept; a schema mismatch raises an error.
    """
    log.info(
        "Zones: %d in all, %d null ids, %d duplicate ids.",
        *zones.profile_zone_ids(bronze_zones).first(),
    )
    table = silver.table(SILVER_ZONES)
    table.replace_keeping_schema(zones.standardize(bronze_zones))
    if silver.table(ZONE_DIMENSION).exists():
        upsert_zones(bronze_zones, silver)
    return table


def build_zone_dimension(zone_list: DataFrame, silver: Namespace) -> Table:
    """Overwrite the zone dimension with one row per zone id, and warn about ids with conflicting rows."""
    for conflict in zones.find_conflicts(zone_list).toLocalIterator():
        log.warning("Zone %d is listed in %d different ways.", *conflict)
    table = silver.table(ZONE_DIMENSION)
    table.replace(zones.build_dimension(zone_list))
    return table


def upsert_zones(zone_updates: DataFrame, silver: Namespace) -> DataFrame:
    """Upsert a newer zone list into the stored zone dimension, and return each row with its merge ``action``."""
    merged = preview_zone_upsert(zone_updates, silver)
    silver.table(ZONE_DIMENSION).rewrite_partitions(merged.drop("action"))
    return merged


def preview_zone_upsert(zone_updates: DataFrame, silver: Namespace) -> DataFrame:
    """Return the result of ``upsert_zones`` without writing to the dimension."""
    return checkpoint(
        zones.upsert(read_zones(silver), zones.build_dimension(zone_updates))
    )


def read_zones(silver: Namespace) -> DataFrame:
    """Read the zone dimension (one row per id), or derive it from the silver zone table if it does not exist."""
    dimension = silver.table(ZONE_DIMENSION)
    return (
        dimension.read()
        if dimension.exists()
        else zones.build_dimension(silver.table(SILVER_ZONES).read())
    )


def _filter_by_pickup_months(
    months: set[Month], bronze_trips: Table, file_months: set[Month]
) -> DataFrame:
    """Return the trips from ``file_months`` that were picked up in ``months``.

    The result is read more than once. Files for other months contribute only a few out-of-period trips, which are
    checkpointed so that those files are scanned only once.
    """
    pickup_filter = in_months(months, "pickup_datetime")
    rows = bronze_trips.read(file_months & months).filter(pickup_filter)
    if other_file_months := file_months - months:
        rows = rows.union(
            checkpoint(bronze_trips.read(other_file_months).filter(pickup_filter))
        )
    return rows


def _union_added_trips(
    existing_trips: DataFrame, monthly_counts: dict[Month, int], added_trips: DataFrame
) -> DataFrame:
    """Union existing and added trips. Small months are coalesced to one file; larger months get additional files."""
    rows = existing_trips.unionByName(added_trips)
    small_months = [
        month for month, count in monthly_counts.items() if count <= ROWS_PER_FILE
    ]
    return union_all(
        [
            rows.filter(~in_months(small_months)),
            *(rows.filter(in_months([month])).coalesce(1) for month in small_months),
        ]
    )


def _find_complete_months(
    bronze_counts: dict[Month, int],
    silver_table: Table,
    months: Collection[Month],
    is_valid: Column,
) -> dict[Month, int]:
    """Return the valid trip count for each pickup month where the silver and bronze counts match.

    This excludes months with files missing after an interrupted write, or where cleaning nulled a numeric value
    that now fails a rule.
    """
    if not silver_table.exists():
        return {}
    silver_counts = sorted(
        silver_table.read(months).filter(is_valid).groupBy(*MONTH).count().collect()
    )
    return {
        Month(year, month): count
        for year, month, count in silver_counts
        if bronze_counts.get(Month(year, month)) == count
    }


def _count_trips(bronze_trips: DataFrame, rules: Rules) -> DataFrame:
    """Count trips by file month, pickup date and pickup zone. The date and zone are null for rejected trips."""
    is_valid = validation.is_valid(rules)
    day = when(is_valid, to_date("pickup_datetime"))
    zone = when(is_valid, col("PULocationID"))
    group_keys = (*MONTH, day.alias("trip_date"), zone.alias("PULocationID"))
    return checkpoint(validation.count_valid(bronze_trips, *group_keys, rules=rules))


def _build_clustered_rows(
    bronze_trips: DataFrame, rules: Rules, counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Return the ``to_silver_rows`` output in Z-order. Rows are shuffled before cleaning adds derived columns."""
    histogram = (
        counts.filter("trip_date IS NOT NULL")
        .groupBy(
            F.year("trip_date").alias("year"),
            F.month("trip_date").alias("month"),
            *SILVER_TRIPS.cluster_by,
        )
        .agg(*sum_columns("records"))
    )
    valid_trips = cleaning.with_pickup_date(
        validation.filter_valid_raw(bronze_trips, rules)
    )
    file_counts = layout.files_per_partition(histogram, MONTH, rows_per_file)
    return _with_processing_timestamp(
        cleaning.to_silver(
            layout.repartition_by_z_order(
                valid_trips, MONTH, SILVER_TRIPS.cluster_by, file_counts, histogram
            )
        )
    )


def _log_load(counts: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Write daily trip counts to the load log, and log the validation totals."""
    observation = Observation()
    daily_counts = counts.groupBy(*MONTH, "trip_date").agg(
        *sum_columns("records", "valid_records")
    )
    write(
        _with_processing_timestamp(
            daily_counts.observe(observation, *sum_columns("records", "valid_records"))
        )
    )
    total_count = observation.get["records"] or 0
    valid_count = observation.get["valid_records"] or 0
    rejection_rate = (
        100 * (total_count - valid_count) / total_count if total_count else 0
    )
    log.info(
        "Trips: %d initial, %d valid, %d rejected (%.2f%%).",
        total_count,
        valid_count,
        total_count - valid_count,
        rejection_rate,
    )


def _with_processing_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("processing_timestamp", current_timestamp())
