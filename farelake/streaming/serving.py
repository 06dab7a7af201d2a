"""Streaming upserts of staged route summaries into their serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, month, row_number, year

from farelake.functions.columns import union_all
from farelake.operators import typed_load
from farelake.plans.lakehouse import LATEST_DAILY_ZONE
from farelake.plans.serving import convert_staged
from farelake.sources import schemas
from farelake.sources.partitions import collect_partitions
from farelake.sources.tables import Namespace, Table
from farelake.streaming.inbox import Inbox, process_available_batches

KEY_COLUMNS = ("trip_date", "pulocationid", "dolocationid", "is_airport_trip")
RECORD_SCHEMA = {**schemas.SERVING_ZONE, "record_id": "bigint"}


def upsert_daily_zone(source: Inbox, serving: Namespace, checkpoint_path: str) -> Table:
    """Upsert staged records, keeping the highest record_id per key. Invalid records are skipped.

    Only the months present in a micro-batch are rewritten. The result does not depend on arrival order, so replaying
    a batch after an interruption is idempotent.
    """
    table = serving.table(LATEST_DAILY_ZONE).create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            if affected_months := collect_partitions(batch_df, table.spec.partition_by):
                table.rewrite_partitions(
                    _latest_per_key(union_all([batch_df, table.read(affected_months)]))
                )
        finally:
            batch_df.unpersist()

    accepted_df = typed_load.filter_accepted(
        convert_staged(source.read(schemas.STAGED_RECORDS), "daily_zone")
    )
    trip_month = 100 * year("trip_date") + month("trip_date")
    process_available_batches(
        accepted_df.select(*RECORD_SCHEMA, trip_month.alias("trip_month")),
        checkpoint_path,
        process_batch,
    )
    return table


def _latest_per_key(records: DataFrame) -> DataFrame:
    """Return the record with the highest record_id for each key.

    Spark applies the top-1 limit before and after the shuffle, so a skewed key shuffles only one row per task.
    """
    window = Window.partitionBy(*KEY_COLUMNS).orderBy(desc("record_id"))
    return (
        records.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )
