"""Financial reports on market share, driver earnings, fare components and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    try_sum,
)

from farelake.functions.calendar import Month, in_months
from farelake.functions.columns import explode_rows, or_zero, sum_where
from farelake.functions.decimals import (
    exact_sum,
    from_hundredths,
    percent,
    percent_change,
    to_hundredths,
    unrounded_mean,
)
from farelake.operators.zones import with_zone_names
from farelake.sources.schemas import MONEY_COLUMNS, MONTH, ROUTE

# Fare rollup level names, indexed by the number of rolled-up grouping columns.
_ROLLUP_LEVELS = ["borough", "month", "year", "all"]


def airport_fare_premium(trips: DataFrame) -> DataFrame:
    """Compute the monthly ratio of the average airport trip amount to the average non-airport trip amount."""
    is_airport = col("is_airport_trip")
    return (
        trips.groupBy(*MONTH, is_airport)
        .agg(count("*").alias("trips"), unrounded_mean("total_amount").alias("amount"))
        .groupBy(*MONTH)
        .agg(
            or_zero(sum_where("trips", is_airport)).alias("airport_trips"),
            or_zero(sum_where("trips", ~is_airport)).alias("other_trips"),
            sum_where("amount", is_airport).alias("airport_avg_amount"),
            sum_where("amount", ~is_airport).alias("other_avg_amount"),
        )
        .withColumn(
            "premium_ratio", try_divide("airport_avg_amount", "other_avg_amount")
        )
    )


def company_market_share(trips: DataFrame, licensees: DataFrame) -> DataFrame:
    """Compute monthly trips, revenue and market share for each licensed company."""
    month_window = Window.partitionBy(*MONTH)
    return (
        trips.groupBy(*MONTH, "hvfhs_license_num")
        .agg(
            count("*").alias("trips"), exact_sum("total_amount").alias("total_revenue")
        )
        .join(licensees, "hvfhs_license_num", "left")
        .select(*MONTH, "hvfhs_license_num", "company", "trips", "total_revenue")
        .withColumn(
            "trip_share_pct", percent("trips", F.sum("trips").over(month_window))
        )
        .withColumn(
            "revenue_share_pct",
            percent("total_revenue", F.sum("total_revenue").over(month_window)),
        )
    )


def year_over_year_growth(daily_borough: DataFrame) -> DataFrame:
    """Compute year-over-year trip and revenue growth per borough and month, to separate growth from seasonality."""
    prior_year_window = (
        Window.partitionBy("pickup_borough", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        daily_borough.groupBy("pickup_borough", *MONTH)
        .agg(
            F.sum("trip_count").alias("trips"),
            exact_sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("prior_trips", F.max("trips").over(prior_year_window))
        .withColumn("prior_revenue", F.max("total_revenue").over(prior_year_window))
        .select(
            "pickup_borough",
            *MONTH,
            "trips",
            "prior_trips",
            "total_revenue",
            "prior_revenue",
        )
        .withColumn("trip_growth_pct", percent_change("trips", "prior_trips"))
        .withColumn(
            "revenue_growth_pct", percent_change("total_revenue", "prior_revenue")
        )
    )


def seasonal_demand(daily_service: DataFrame, first: Month, last: Month) -> DataFrame:
    """Compute trips per day and a seasonal index (period average = 100) for each calendar month in the period.

    Normalizing by day avoids understating short months such as February. Days with no trips are treated as feed
    outages rather than zero demand, and are excluded.
    """
    period_window = Window.partitionBy()
    avg_trips_per_day = F.sum("trips").over(period_window) / F.sum("days").over(
        period_window
    )
    return (
        daily_service.filter(in_months(first.through(last)))
        .groupBy("month")
        .agg(
            count_distinct("trip_date").alias("days"),
            F.sum("trip_count").alias("trips"),
        )
        .withColumn("trips_per_day", col("trips") / col("days"))
        .withColumn("seasonal_index", 100 * col("trips_per_day") / avg_trips_per_day)
        .orderBy("month")
    )


def fare_component_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Break revenue down into fare, fees, taxes and tips at the 'borough', 'month', 'year' and 'all' levels.

    Trips are pre-aggregated to borough totals because the rollup replicates its input once per level.
    """
    group_cols = (*MONTH, "pickup_borough")
    money_cols = (*MONEY_COLUMNS, "total_amount")
    return (
        with_zone_names(trips, zones)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("trips"),
            *(try_sum(to_hundredths(column)).alias(column) for column in money_cols),
        )
        .rollup(*group_cols)
        .agg(
            get(lit(_ROLLUP_LEVELS), bit_count(grouping_id())).alias("level"),
            F.sum("trips").alias("trips"),
            *(from_hundredths(try_sum(column)).alias(column) for column in money_cols),
        )
        .select("level", *group_cols, "trips", *money_cols)
    )


def hourly_driver_earnings(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute driver pay per trip and per hour driven, by pickup borough, weekday and hour of day."""
    earnings = col("driver_earnings").cast("double")
    # Handle null pay in the aggregates: a filter would convert driver_pay a second time on a lazily cleaned input.
    return (
        with_zone_names(trips.filter("trip_time_seconds > 0"), zones)
        .groupBy("pickup_borough", "day_of_week", "pickup_hour")
        .agg(
            count("driver_pay").alias("trips"),
            exact_sum("driver_pay").alias("driver_earnings"),
            sum_where("trip_time_seconds", isnotnull("driver_pay")).alias(
                "driven_seconds"
            ),
        )
        .filter("trips > 0")
        .withColumn("pay_per_trip", earnings / col("trips"))
        .withColumn("pay_per_hour", 3600 * earnings / col("driven_seconds"))
    )


def shared_ride_discount(trips: DataFrame) -> DataFrame:
    """Compare fares paid on shared-ride requests with the mean solo fare for the same route and month.

    Conditional aggregation totals solo and shared fares per route, which avoids a join on the trips.
    """
    is_request = col("shared_request_flag")
    is_match = col("shared_match_flag")
    ride_types = {
        "solo": ~is_request,
        "matched": is_request & is_match,
        "unmatched": is_request & ~is_match,
    }
    route_totals = (
        trips.withColumn("cents", to_hundredths("base_passenger_fare"))
        .groupBy(*MONTH, *ROUTE)
        .agg(
            *(
                count_if(condition).alias(f"{ride_type}_trips")
                for ride_type, condition in ride_types.items()
            ),
            *(
                sum_where("cents", condition).alias(f"{ride_type}_cents")
                for ride_type, condition in ride_types.items()
            ),
        )
    )
    shared_requests = route_totals.select(
        *MONTH,
        try_divide("solo_cents", 100.0 * col("solo_trips")).alias("solo_fare"),
        explode_rows(
            {
                "shared_match_flag": lit(True),
                "trips": "matched_trips",
                "cents": "matched_cents",
            },
            {
                "shared_match_flag": lit(False),
                "trips": "unmatched_trips",
                "cents": "unmatched_cents",
            },
        ),
    )
    has_solo_fare = isnotnull("solo_fare")
    return (
        shared_requests.filter("trips > 0")
        .groupBy(*MONTH, "shared_match_flag")
        .agg(
            F.sum("trips").alias("requests"),
            or_zero(sum_where("trips", has_solo_fare)).alias("compared"),
            from_hundredths(sum_where("cents", has_solo_fare)).alias("paid"),
            F.sum(col("trips") * col("solo_fare")).alias("solo_value"),
        )
        .withColumn("price_ratio", try_divide(col("paid").cast("double"), "solo_value"))
    )
