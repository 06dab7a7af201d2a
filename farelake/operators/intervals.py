"""Compute the peak concurrency of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, minute, to_date, when

from farelake.functions.columns import explode_rows, sum_columns


def daily_peak_concurrency(
    df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the number of interval ``starts`` and the peak concurrency per key and ``day``.

    ``peak`` is the maximum number of intervals open at any of the day's start times, and ``peak_at`` is the first
    start time that reaches it. Intervals are half-open: [start, end). The sweep-line algorithm is hierarchical, so no
    task scans all events of a key or day: events are rolled up by minute, then by day, and only a key's daily
    aggregates are sorted in a single partition.
    """
    start_event = {"moment": start_col, "change": lit(1), "starts": lit(1)}
    end_event = {"moment": end_col, "change": lit(-1), "starts": lit(0)}
    events = (
        df.select(key, explode_rows(start_event, end_event))
        .groupBy(key, "moment")
        .agg(*sum_columns("change", "starts"))
        .withColumns(
            {
                "day": to_date("moment"),
                "minute": 60 * hour("moment") + minute("moment"),
                "peak": when(col("starts") > 0, col("change")),
                "peak_at": col("moment"),
            }
        )
    )
    minute_spans = _merge_spans(events, (key, "day", "minute"), "moment")
    day_spans = _merge_spans(minute_spans, (key, "day"), "minute")
    return (
        _offset_peaks(day_spans, (key,), "day")
        .filter("starts > 0")
        .select(key, "day", "starts", "peak", "peak_at")
    )


def _offset_peaks(
    spans: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Offset each span's peak by the cumulative net change of the preceding spans in its group."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return spans.withColumn(
        "peak", col("peak") + F.sum("change").over(running_window) - col("change")
    )


def _merge_spans(
    spans: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge consecutive spans into one per group, with its net change and its peak relative to the group's start."""
    is_peak = col("peak") == F.max("peak").over(Window.partitionBy(*partition_by))
    return (
        _offset_peaks(spans, partition_by, order_by)
        .withColumn("peak_at", when(is_peak, col("peak_at")))
        .groupBy(*partition_by)
        .agg(
            *sum_columns("change", "starts"),
            F.max("peak").alias("peak"),
            F.min("peak_at").alias("peak_at"),
        )
    )
