"""Forecasting a month of daily pickups per zone.

A single zone's daily counts are mostly noise, so the forecast is the product of three more stable components: the
recent citywide level for the weekday, the zone's share of citywide trips, and the zone's weekday seasonality relative
to that share. The full history is used, but older days and outliers (outages, spikes of duplicate rows) are
downweighted.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    greatest,
    lit,
    map_from_entries,
    percentile,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
)

from farelake.functions.calendar import Month, explode_date_range
from farelake.functions.columns import or_zero
from farelake.session import checkpoint

log = logging.getLogger(__name__)

LEVEL_HALF_LIFE_DAYS = 21
PATTERN_HALF_LIFE_DAYS = 91
# A day is downweighted when its citywide trip count is above or below the rolling median by more than this factor.
OUTLIER_FACTOR = 3
NEIGHBORING_DAYS = 56
# Shrinkage prior: a zone's own weekday seasonality gets 50% weight when it is based on this many trips.
PATTERN_PRIOR_TRIPS = 50

_KEY = ["PULocationID", "trip_date"]


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count trips per pickup zone and day."""
    return trips.groupBy(*_KEY).agg(count("*").alias("trips"))


def forecast(daily_counts: DataFrame, month: Month) -> DataFrame:
    """Predict ``forecast_trips`` for each day of the month and each previously seen zone, using only earlier data."""
    history = daily_counts.filter(col("trip_date") < month.first_day)
    days = checkpoint(_weighted_days(history))
    weighted_city_trips = col("weight") * col("city_trips")
    weighted_zone_trips = col("weight") * col("trips")
    weekdays = days.groupBy("weekday").agg(
        F.sum(weighted_city_trips).alias("city_weight"),
        try_divide(F.sum(weighted_city_trips * col("trend")), F.sum("weight")).alias(
            "city_level"
        ),
    )
    zones = (
        history.join(days, "trip_date")
        .groupBy("PULocationID", "weekday")
        .agg(
            F.sum(weighted_zone_trips).alias("weight"),
            F.sum(weighted_zone_trips / col("all_weight")).alias("share"),
        )
        .groupBy("PULocationID")
        .agg(
            F.sum("share").alias("share"),
            map_from_entries(collect_list(struct("weekday", "weight"))).alias(
                "by_weekday"
            ),
        )
    )
    observed = or_zero(try_element_at("by_weekday", "weekday"))
    expected = col("share") * col("city_weight")
    seasonality = (observed + PATTERN_PRIOR_TRIPS) / (expected + PATTERN_PRIOR_TRIPS)
    return (
        history.select("PULocationID")
        .distinct()
        .join(zones, "PULocationID", "left")
        .withColumn("trip_date", explode_date_range(month.first_day, month.last_day))
        .withColumn("weekday", weekday("trip_date"))
        .join(weekdays, "weekday", "left")
        .select(
            *_KEY,
            or_zero(col("city_level") * col("share") * seasonality).alias(
                "forecast_trips"
            ),
        )
    )


def backtest(trips: DataFrame, month: Month) -> tuple[DataFrame, Row]:
    """Compare the forecast with actuals and with a seasonal naive baseline that repeats the week before the month.

    Returns the comparison and the root mean squared error of each forecast.
    """
    daily_counts = checkpoint(daily_pickups(trips))
    start = lit(month.first_day)
    comparison = checkpoint(
        forecast(daily_counts, month)
        .join(daily_counts, _KEY, "left")
        .withColumn("naive_date", date_add(start, datediff("trip_date", start) % 7 - 7))
        .join(
            daily_counts.toDF("PULocationID", "naive_date", "naive"),
            ["PULocationID", "naive_date"],
            "left",
        )
        .select(
            *_KEY,
            or_zero("trips").alias("actual_trips"),
            or_zero("naive").alias("naive_trips"),
            "forecast_trips",
        )
    )
    errors = comparison.agg(_rmse("forecast"), _rmse("naive")).first()
    log.info(
        "Root mean squared error in trips: %s for the forecast, %s for the naive one.",
        *errors,
    )
    return comparison, errors


def _rmse(prefix: str) -> Column:
    return sqrt(avg(F.pow(col(f"{prefix}_trips") - col("actual_trips"), 2))).alias(
        f"{prefix}_error"
    )


def _weighted_days(history: DataFrame) -> DataFrame:
    """Return each day's citywide trip count and ``weight``. The unpartitioned windows hold only one row per day.

    ``trend`` is the ratio of the recent level (the last few weeks) to the long-term level.
    """
    trips = col("city_trips")
    all_days = Window.partitionBy()
    rolling_median = percentile(trips, 0.5).over(
        Window.orderBy("trip_date").rowsBetween(-NEIGHBORING_DAYS, NEIGHBORING_DAYS)
    )
    outlier_penalty = (
        greatest(trips / rolling_median, rolling_median / trips, lit(OUTLIER_FACTOR))
        - OUTLIER_FACTOR
    )

    def compute_decay_weight(half_life_days: int) -> Column:
        """Apply exponential decay and the outlier penalty, scaled to a maximum of 1 so old histories don't underflow."""
        log_weight = unix_date("trip_date") * math.log(2) / half_life_days - col(
            "oddness"
        )
        return exp(log_weight - F.max(log_weight).over(all_days))

    def compute_level(weight_column: str) -> Column:
        return F.sum(col(weight_column) * trips).over(all_days) / F.sum(
            weight_column
        ).over(all_days)

    return (
        history.groupBy("trip_date")
        .agg(F.sum("trips").alias("city_trips"))
        .withColumn("oddness", outlier_penalty)
        .withColumns(
            {
                "weight": compute_decay_weight(PATTERN_HALF_LIFE_DAYS),
                "recent_weight": compute_decay_weight(LEVEL_HALF_LIFE_DAYS),
            }
        )
        .select(
            "trip_date",
            "city_trips",
            "weight",
            weekday("trip_date").alias("weekday"),
            F.sum(col("weight") * trips).over(all_days).alias("all_weight"),
            (compute_level("recent_weight") / compute_level("weight")).alias("trend"),
        )
    )
