"""Service-level reports: rider wait times and vehicle demand by location and time."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    try_divide,
    unix_date,
    when,
)

from farelake.functions.calendar import duration_seconds
from farelake.functions.columns import alias_columns, explode_rows, or_zero, sum_columns
from farelake.operators import intervals
from farelake.operators.quantiles import MEDIAN, build_cumulative_histogram, quantile
from farelake.operators.zones import with_zone_names


def zone_wait_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 wait time from request to vehicle arrival per pickup zone."""
    wait_times = trips.select(
        "PULocationID",
        duration_seconds("request_datetime", "on_scene_datetime").alias("wait"),
    )
    metrics = {
        "trips": F.sum("copies"),
        "timed_trips": F.max("population"),
        "mean_wait_seconds": try_divide(
            F.sum(col("wait").cast("double") * col("copies")), F.max("population")
        ),
        "median_wait_seconds": quantile("wait", MEDIAN),
        "p90_wait_seconds": quantile("wait", Fraction(9, 10)),
    }
    zone_stats = (
        build_cumulative_histogram(wait_times, ["PULocationID"], "wait")
        .groupBy("PULocationID")
        .agg(*alias_columns(metrics))
    )
    return with_zone_names(zone_stats, zones).select(
        "PULocationID", "pickup_borough", "pickup_zone", *metrics
    )


def wav_wait_gap(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare request-to-pickup wait times for wheelchair users and other riders by borough and year."""
    is_wav_request = col("wav_request_flag")
    wait_seconds = col("wait")
    return (
        with_zone_names(trips, zones)
        .withColumn("wait", duration_seconds("request_datetime", "pickup_datetime"))
        .groupBy("pickup_borough", "year")
        .agg(
            count_if(is_wav_request).alias("wav_requests"),
            count_if(is_wav_request & ~col("wav_match_flag")).alias("wav_unmet"),
            count_if(~is_wav_request).alias("other_trips"),
            avg(when(is_wav_request, wait_seconds)).alias("wav_wait_seconds"),
            avg(when(~is_wav_request, wait_seconds)).alias("other_wait_seconds"),
        )
        .withColumn("wait_ratio", try_divide("wav_wait_seconds", "other_wait_seconds"))
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per company and day, as a measure of required vehicle supply."""
    peaks = intervals.daily_peak_concurrency(
        trips, "hvfhs_license_num", "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed(
        {"day": "trip_date", "starts": "trips", "peak": "peak_trips"}
    )


def zone_flow_balance(trips: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net inflow per zone and hour of day to show vehicle surpluses and shortages."""
    trip_events = explode_rows(
        {
            "LocationID": "PULocationID",
            "moment": "pickup_datetime",
            "departures": lit(1),
            "arrivals": lit(0),
        },
        {
            "LocationID": "DOLocationID",
            "moment": "dropoff_datetime",
            "departures": lit(0),
            "arrivals": lit(1),
        },
    )
    return (
        trips.select(trip_events)
        .groupBy("LocationID", hour("moment").alias("hour_of_day"))
        .agg(*sum_columns("departures", "arrivals"))
        .withColumn("net_inflow", col("arrivals") - col("departures"))
    )


def rolling_zone_demand(trips: DataFrame) -> DataFrame:
    """Count daily trips per pickup zone, with rolling totals over 7 and 28 calendar days and a 7-day lag."""
    zone_window = Window.partitionBy("PULocationID").orderBy(unix_date("trip_date"))
    rolling_metrics = {
        "trips_7d": F.sum("trips").over(zone_window.rangeBetween(-6, 0)),
        "trips_28d": F.sum("trips").over(zone_window.rangeBetween(-27, 0)),
        "trips_week_before": or_zero(
            F.sum("trips").over(zone_window.rangeBetween(-7, -7))
        ),
    }
    return (
        trips.groupBy("PULocationID", "trip_date")
        .agg(count("*").alias("trips"))
        .withColumns(rolling_metrics)
    )
