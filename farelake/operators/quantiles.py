"""Compute exact quantiles per group without shuffling all of a group's rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

MEDIAN = Fraction(1, 2)


def build_cumulative_histogram(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram with one row per key and distinct value, for use with ``quantile``.

    ``copies`` is the value's frequency, ``reached`` is the cumulative non-null count and ``population`` is the group's
    total non-null count. Rows are counted before the shuffle, so a task holds one row per distinct value in a group.
    For whole seconds and cents, that number is bounded by the value range regardless of group size.
    """
    non_null_count = F.sum(when(isnull(value_col), 0).otherwise(col("copies")))
    ordered_window = Window.partitionBy(*key).orderBy(value_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*key, value_col)
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "reached": non_null_count.over(running_window),
                "population": non_null_count.over(full_window),
            }
        )
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank quantile, at rank ``ceil(probability * population)``."""
    reaches_rank = (
        col("reached") * probability.denominator
        >= col("population") * probability.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))
