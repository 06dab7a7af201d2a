"""Streaming ingestion of trips: raw, validated, deduplicated, or as new versions of a month.

Sink tables use the same partitioning as batch jobs, so they can be read, registered in the catalog and compacted
like any other table. Each table must be written by a single stream with a single checkpoint.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    lit,
    month,
    to_date,
    unix_date,
    year,
)

from farelake.functions.columns import any_of
from farelake.operators import duplicates, validation
from farelake.plans import history
from farelake.plans.lakehouse import (
    BRONZE_TRIPS,
    DISTINCT_TRIPS,
    REJECTED_TRIPS,
    SILVER_TRIPS,
)
from farelake.plans.silver import get_active_rules, to_silver_rows
from farelake.session import run_concurrently
from farelake.sources import schemas
from farelake.sources.tables import Namespace, Table
from farelake.streaming.inbox import Inbox, init_sink_tables, process_available_batches

log = logging.getLogger(__name__)


def ingest_bronze(source: Inbox, bronze: Namespace, checkpoint_path: str) -> Table:
    """Append new files from year/month directories to the bronze table, unchanged and exactly once."""
    table = bronze.table(BRONZE_TRIPS)
    init_sink_tables(checkpoint_path, table)
    process_available_batches(
        source.read(schemas.RAW_TRIPS), checkpoint_path, table.append_batch
    )
    return table


def ingest_silver(
    source: Inbox, silver: Namespace, checkpoint_path: str
) -> tuple[Table, Table]:
    """Append valid trips to silver and invalid trips to the quarantine table, and return both tables.

    Each valid trip is read, cleaned and written in the same task, with no shuffle or sort. Clustering is deferred to
    ``maintenance.cluster_table``, which processes all of a month's batches together.
    """
    trips = silver.table(SILVER_TRIPS)
    quarantine = silver.table(REJECTED_TRIPS)
    init_sink_tables(checkpoint_path, trips, quarantine)
    rules = get_active_rules(silver)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        jobs = [
            validation.count_valid(batch_df, rules=rules).first,
            partial(trips.append_batch, to_silver_rows(batch_df, rules), batch),
            partial(
                quarantine.append_batch,
                validation.rejected_trips(batch_df, rules),
                batch,
            ),
        ]
        total_count, valid_count = run_concurrently(silver.spark, jobs)[0]
        log.info(
            "Batch %d: %d valid and %d rejected trips.",
            batch,
            valid_count,
            total_count - valid_count,
        )

    process_available_batches(
        source.read(schemas.RAW_TRIPS), checkpoint_path, process_batch
    )
    return trips, quarantine


def ingest_distinct(source: Inbox, namespace: Namespace, checkpoint_path: str) -> Table:
    """Deduplicate incoming trips against the table's full history and append the new ones.

    No watermark could safely expire the deduplication state, so the table itself is used instead of streaming state.
    """
    table = namespace.table(DISTINCT_TRIPS)
    init_sink_tables(checkpoint_path, table)
    partition_columns = {
        "pickup_year": year("pickup_datetime"),
        "pickup_month": month("pickup_datetime"),
    }

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        # Every scan of a micro-batch reads all columns, so get fingerprints and pickup dates in a single pass.
        counts = duplicates.count_by_fingerprint(
            batch_df, to_date("pickup_datetime").alias("pickup_datetime")
        )
        candidates = read_duplicate_candidates(
            table, counts.withColumns(partition_columns), batch
        )
        table.append_batch(
            duplicates.deduplicate_incremental(batch_df, candidates, counts), batch
        )

    trips = duplicates.with_fingerprint(
        source.read(schemas.RAW_TRIPS).select(*schemas.TRIP_FILE), schemas.TRIP_FILE
    )
    process_available_batches(
        trips.withColumns(partition_columns), checkpoint_path, process_batch
    )
    return table


def read_duplicate_candidates(
    distinct_trips: Table, incoming_df: DataFrame, batch: int
) -> DataFrame:
    """Read trips from earlier batches on the incoming pickup dates, since duplicates share a pickup time.

    Files are sorted by pickup time and the range filters are pushed down, so an outlier row scans a day, not a month.
    """
    pickup_days = collect_set(unix_date(to_date("pickup_datetime"))).alias("days")
    days_by_month = (
        incoming_df.groupBy(*schemas.PICKUP_MONTH).agg(pickup_days).collect()
    )
    existing_df = distinct_trips.read_without_batch(
        batch, [row[:2] for row in days_by_month]
    )
    return existing_df.filter(
        any_of(_pickup_day_filter(row.days) for row in days_by_month)
    )


def apply_deliveries(source: Inbox, bronze: Namespace, checkpoint_path: str) -> Table:
    """Apply reissued monthly files to bronze as they arrive, in any order and split over any number of batches."""
    init_sink_tables(checkpoint_path, bronze.table(history.TRIP_VERSIONS))
    stream = source.read(schemas.DELIVERIES)
    process_available_batches(
        stream,
        checkpoint_path,
        lambda batch_df, batch: history.apply_deliveries(batch_df, bronze, part=batch),
    )
    return bronze.table(BRONZE_TRIPS)


def _pickup_day_filter(epoch_days: list[int]) -> Column:
    """Build a predicate matching pickups on the given epoch days, or null pickup times if the list is empty."""
    pickup = col("pickup_datetime")
    if not epoch_days:
        return pickup.isNull()
    start, end = (
        date_from_unix_date(lit(day)).cast("timestamp_ntz")
        for day in (min(epoch_days), max(epoch_days) + 1)
    )
    return (
        (pickup >= start) & (pickup < end) & unix_date(to_date(pickup)).isin(epoch_days)
    )
