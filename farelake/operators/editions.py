"""Select and compare editions (versions) of the monthly files.

A *delivery* is a full snapshot of one month's file, identified by year, month and delivered_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct

from farelake.functions.calendar import in_months
from farelake.functions.columns import or_zero, quoted
from farelake.operators.joins import broadcast_if_small
from farelake.sources.partitions import collect_months
from farelake.sources.schemas import MONTH, TRIP_FILE

DELIVERY_KEY = (*MONTH, "delivered_at")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows of each month's latest delivery, without the ``delivered_at`` column."""
    latest_keys = deliveries.groupBy(*MONTH).agg(
        F.max("delivered_at").alias("delivered_at")
    )
    latest_rows = deliveries.join(
        broadcast_if_small(latest_keys), list(DELIVERY_KEY), "left_semi"
    )
    return latest_rows.select(*map(quoted, deliveries.columns)).drop("delivered_at")


def split_by_delivery_status(
    raw: DataFrame, deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into rows from months without a delivery and rows from months with one."""
    is_delivered = in_months(collect_months(deliveries))
    return raw.filter(~is_delivered), raw.filter(is_delivered)


def diff_against_first_edition(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows in each delivery relative to the month's first edition.

    Duplicates are counted individually, and an updated row counts as one removal and one addition. Identical rows
    are pre-aggregated, so a heavily duplicated row enters the join only once.
    """
    # A struct gives a null-safe grouping and join key that also treats NaN as equal to NaN.
    trip = struct(*TRIP_FILE).alias("trip")
    _, first_edition = split_by_delivery_status(raw, deliveries)
    first_sizes = first_edition.groupBy(*MONTH).agg(count("*").alias("first_size"))
    first_counts = first_edition.groupBy(*MONTH, trip).agg(
        count("*").alias("first_copies")
    )
    delivery_counts = deliveries.groupBy(*DELIVERY_KEY, trip).agg(
        count("*").alias("copies")
    )
    return (
        delivery_counts.join(first_counts, [*MONTH, "trip"], "left")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("copies").alias("size"),
            F.sum(least("copies", or_zero("first_copies"))).alias("unchanged"),
        )
        .join(first_sizes, list(MONTH), "left")
        .select(
            *DELIVERY_KEY,
            "unchanged",
            (col("size") - col("unchanged")).alias("added"),
            (or_zero("first_size") - col("unchanged")).alias("removed"),
        )
    )
