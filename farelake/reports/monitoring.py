"""Feed gap and volume monitoring. Trips are aggregated by day first, so every window holds one row per day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    sqrt,
    weekday,
    when,
)

from farelake.functions.calendar import explode_date_range
from farelake.functions.columns import sum_columns
from farelake.operators.validation import KNOWN_LICENSES
from farelake.operators.zones import with_zone_names
from farelake.session import checkpoint
from farelake.sources.literals import create_literal_df

BASELINE_WEEKS = 8

# Wide enough for any trip count, and narrow enough to be squared without losing precision.
_SQUARE_SAFE_TYPE = "decimal(16,0)"


def feed_gaps(
    trips: DataFrame,
    first_day: date,
    last_day: date,
    licenses: Sequence[str] = KNOWN_LICENSES,
) -> DataFrame:
    """Find the ranges of consecutive days within the period on which a company reported no valid trips."""
    in_scope = col("trip_date").between(first_day, last_day) & col(
        "hvfhs_license_num"
    ).isin(list(licenses))
    reported_days = (
        trips.filter(in_scope).select("hvfhs_license_num", "trip_date").distinct()
    )
    # Add a sentinel date just outside each end of the period so leading and trailing gaps need no special handling.
    sentinels = [
        (code, day)
        for code in licenses
        for day in (first_day - timedelta(1), last_day + timedelta(1))
    ]
    prev_date = lag("trip_date").over(
        Window.partitionBy("hvfhs_license_num").orderBy("trip_date")
    )
    return (
        reported_days.unionByName(
            create_literal_df(trips.sparkSession, sentinels, dict(reported_days.dtypes))
        )
        .withColumns(
            {"first_day": date_add(prev_date, 1), "last_day": date_sub("trip_date", 1)}
        )
        .filter("first_day <= last_day")
        .select(
            "hvfhs_license_num",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("days"),
        )
    )


def detect_volume_anomalies(
    trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_day: date,
    weeks: int = BASELINE_WEEKS,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days on which a borough's trip count is an outlier relative to the same weekday in the preceding weeks.

    An outlier is more than ``z_threshold`` standard deviations from the baseline mean, with the standard deviation
    floored at one trip. Days without trips count as 0. The comparison uses squared integers so that rounding cannot
    affect borderline days: ``scaled_diff`` is ``weeks`` times the difference from the mean, and ``scaled_variance``
    is ``weeks`` squared times the variance.
    """
    daily_counts = _count_daily_trips(
        trips, zones, first_day - timedelta(weeks=weeks), last_day
    )
    window = (
        Window.partitionBy("pickup_borough", weekday("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(-weeks, -1)
    )
    count, total = col("trips"), col("total")
    baseline = {
        "total": F.sum(count).over(window),
        "squares": F.sum(count.cast(_SQUARE_SAFE_TYPE) * count).over(window),
    }
    scaled_diff = (weeks * count - total).cast(_SQUARE_SAFE_TYPE)
    scaled_variance = weeks * col("squares") - total.cast(_SQUARE_SAFE_TYPE) * total
    return (
        daily_counts.withColumns(baseline)
        .filter(col("trip_date").between(first_day, last_day))
        .filter(
            scaled_diff * scaled_diff
            > z_threshold**2 * greatest(scaled_variance, lit(weeks**2))
        )
        .select(
            *daily_counts.columns,
            (total / weeks).alias("expected_trips"),
            (sqrt(scaled_variance) / weeks).alias("deviation"),
            when(scaled_diff > 0, "high").otherwise("low").alias("side"),
        )
    )


def _count_daily_trips(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count trips per pickup borough and day, zero-filling missing days within the period."""
    group_cols = ("pickup_borough", "trip_date")
    counts = checkpoint(
        with_zone_names(trips, zones)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("trips"))
    )
    boroughs = counts.select("pickup_borough").distinct()
    date_spine = boroughs.select(
        "*",
        explode_date_range(first_day, last_day).alias("trip_date"),
        lit(0).alias("trips"),
    )
    return (
        counts.unionByName(date_spine).groupBy(*group_cols).agg(*sum_columns("trips"))
    )
