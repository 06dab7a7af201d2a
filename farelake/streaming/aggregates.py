"""Streaming jobs that incrementally update aggregate tables.

Trips must be counted even if they arrive years late or have timestamps far in the future. That rules out watermarks,
and without a watermark streaming state grows unbounded. Instead, each micro-batch is reduced to additive partial
aggregates, partitioned by pickup month and batch ID, and the affected months are re-aggregated from those. Earlier
trips are never reprocessed, and batch retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, month, year

from farelake.functions.calendar import hour_start, distinct_months
from farelake.functions.columns import sum_columns
from farelake.functions.decimals import exact_sum
from farelake.operators import marts, validation
from farelake.operators.layout import one_file_per_partition, rebalanced
from farelake.operators.validation import DEFAULT_RULES, Rules
from farelake.plans import gold as gold_layer
from farelake.plans.lakehouse import HOURLY_DEMAND, MARTS
from farelake.sources.partitions import Partition, collect_days
from farelake.sources.schemas import MONTH, RAW_TRIPS
from farelake.sources.tables import Namespace, Table, TableSpec
from farelake.streaming.inbox import Inbox, init_sink_tables, process_available_batches

_BATCH_PARTITION_SCHEMA = {"year": "int", "month": "int", "batch": "bigint"}
MART_TOTALS = TableSpec(
    "mart_totals",
    {**marts.TOTALS_SCHEMA, **_BATCH_PARTITION_SCHEMA},
    tuple(_BATCH_PARTITION_SCHEMA),
    layout=rebalanced,
)
HOURLY_TOTALS = TableSpec(
    "hourly_totals",
    {**HOURLY_DEMAND.schema, **_BATCH_PARTITION_SCHEMA},
    tuple(_BATCH_PARTITION_SCHEMA),
    layout=one_file_per_partition,
)

_HOURLY_KEY = ("hour_start", "PULocationID")
_HOURLY_COUNT_COLUMNS = ("trips", "shared_requests", "wav_requests")


def refresh_marts(
    source: Inbox,
    zones: DataFrame,
    gold: Namespace,
    checkpoint_path: str,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Update the three daily marts with each micro-batch's valid trips. ``zones`` is the zone dimension."""
    totals = gold.table(MART_TOTALS)
    init_sink_tables(checkpoint_path, totals, *map(gold.table, MARTS.values()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = totals.read(
            _write_batch_totals(
                totals, marts.aggregate_totals(batch_df), "trip_date", batch_id
            )
        )
        if affected_days := collect_days(batch_totals):
            gold_layer.store_days(
                totals.read(distinct_months(affected_days)), zones, gold, affected_days
            )

    process_available_batches(
        marts.as_totals(validation.get_valid_trips(source.read(RAW_TRIPS), rules)),
        checkpoint_path,
        process_batch,
    )


def refresh_hourly_demand(
    source: Inbox, gold: Namespace, checkpoint_path: str, rules: Rules = DEFAULT_RULES
) -> Table:
    """Update pickup counts and revenue per zone and wall-clock hour with each micro-batch's valid trips."""
    totals = gold.table(HOURLY_TOTALS)
    demand = gold.table(HOURLY_DEMAND)
    init_sink_tables(checkpoint_path, totals, demand)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(*_HOURLY_KEY).agg(
            count("*").alias("trips"),
            count_if("shared_request_flag").alias("shared_requests"),
            count_if("wav_request_flag").alias("wav_requests"),
            exact_sum("total_amount").alias("total_revenue"),
        )
        affected_months = [
            partition[:2]
            for partition in _write_batch_totals(
                totals, batch_totals, "hour_start", batch_id
            )
        ]
        revenue = (
            F.sum("total_revenue")
            .try_cast(HOURLY_DEMAND.schema["total_revenue"])
            .alias("total_revenue")
        )
        grouped_totals = totals.read(affected_months).groupBy(*_HOURLY_KEY, *MONTH)
        demand.replace_partitions(
            grouped_totals.agg(*sum_columns(*_HOURLY_COUNT_COLUMNS), revenue)
        )

    # Column pruning does not cross the foreachBatch boundary, so select the required columns up front.
    valid_trips = validation.get_valid_trips(source.read(RAW_TRIPS), rules)
    stream = valid_trips.withColumn("hour_start", hour_start("pickup_datetime"))
    projected_stream = stream.select(
        *_HOURLY_KEY, "shared_request_flag", "wav_request_flag", "total_amount"
    )
    process_available_batches(projected_stream, checkpoint_path, process_batch)
    return demand


def _write_batch_totals(
    table: Table, batch_totals: DataFrame, pickup_column: str, batch_id: int
) -> list[Partition]:
    """Write a batch's totals partitioned by pickup month and batch ID, and return the partitions written."""
    partition_columns = {
        "year": year(pickup_column),
        "month": month(pickup_column),
        "batch": lit(batch_id),
    }
    table.replace_partitions(batch_totals.withColumns(partition_columns))
    return [partition for partition in table.partitions() if partition[-1] == batch_id]
