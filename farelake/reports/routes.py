"""Route-level reports. A route is an ordered (pickup zone, dropoff zone) pair."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from farelake.functions.decimals import exact_sum, from_hundredths, to_hundredths
from farelake.operators.joins import broadcast_if_small
from farelake.operators.quantiles import build_cumulative_histogram, quantile
from farelake.sources.schemas import MONTH, ROUTE


def top_routes(daily_zone: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top routes by trip count, with their revenue. Ties are broken by ascending zone IDs."""
    zone_name_cols = ("pickup_zone", "dropoff_zone")
    rank_window = Window.partitionBy(*MONTH).orderBy(desc("trips"), *ROUTE)
    return (
        daily_zone.groupBy(*MONTH, *ROUTE, *zone_name_cols)
        .agg(
            F.sum("trip_count").alias("trips"),
            exact_sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(*MONTH, "position", *ROUTE, *zone_name_cols, "trips", "total_revenue")
    )


def route_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Compare each route's speed by pickup hour with its overall speed. Speed is total miles divided by total time."""
    route_window = Window.partitionBy(*ROUTE)
    return (
        trips.filter("trip_miles > 0 AND trip_time_seconds > 0")
        .groupBy(*ROUTE, "pickup_hour")
        .agg(
            count("*").alias("trips"),
            (F.sum(to_hundredths("trip_miles")) / 100).alias("miles"),
            (F.sum("trip_time_seconds") / 3600).alias("hours"),
        )
        .withColumn("speed_mph", col("miles") / col("hours"))
        .withColumn(
            "route_speed_mph",
            F.sum("miles").over(route_window) / F.sum("hours").over(route_window),
        )
        .withColumn("speed_ratio", col("speed_mph") / col("route_speed_mph"))
        .drop("miles", "hours")
    )


def route_fare_outliers(trips: DataFrame, min_route_trips: int = 10) -> DataFrame:
    """Return trips whose base fare is more than 1.5 * IQR below Q1 or above Q3 for their route."""
    output_cols = (
        "hvfhs_license_num",
        "pickup_datetime",
        *ROUTE,
        "base_passenger_fare",
    )
    fares = trips.select(
        *output_cols, to_hundredths("base_passenger_fare").alias("cents")
    )
    quartiles = (
        build_cumulative_histogram(fares, ROUTE, "cents")
        .filter(col("population") >= min_route_trips)
        .groupBy(*ROUTE)
        .agg(
            quantile("cents", Fraction(1, 4)).alias("q1"),
            quantile("cents", Fraction(3, 4)).alias("q3"),
            F.max("population").alias("route_trips"),
        )
    )
    fare = col("cents")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = 1.5 * (q3 - q1)
    return (
        fares.join(broadcast_if_small(quartiles), list(ROUTE))
        .filter(~fare.between(q1 - iqr_margin, q3 + iqr_margin))
        .select(
            *output_cols,
            from_hundredths(q1, precision=10).alias("q1"),
            from_hundredths(q3, precision=10).alias("q3"),
            "route_trips",
            when(fare < q1, "low").otherwise("high").alias("side"),
        )
    )
