"""The seven standard business reports on the daily marts, and the summaries derived from them.

The reports accept either the gold marts or the serving tables. Averages are unweighted means over mart rows, so
low-volume and high-volume days count equally; use ``trip_weighted_averages`` for trip-level means. Unpartitioned
windows are applied only to aggregated results, which have one row per month, weekday or flag.

``digits`` is the decimal precision of a report's ratio. The defaults fit any ratio that valid trips can produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    format_string,
    lag,
    lit,
    try_divide,
    try_sum,
    when,
)

from farelake.functions.calendar import Month, in_months
from farelake.functions.columns import explode_rows, or_zero, sum_where, union_all
from farelake.functions.decimals import (
    exact_sum,
    percent,
    percent_change,
    rounded_ratio,
    to_hundredths,
    unrounded_mean,
)
from farelake.operators.zones import with_zone_names
from farelake.sources.schemas import MONTH

SERVICES = ("shared", "wav")


def driver_earnings(
    daily_borough: DataFrame, top: int = 10, digits: int = 12
) -> DataFrame:
    """Return the top weekday and pickup borough pairs by driver earnings per trip."""
    return (
        daily_borough.groupBy("day_of_week", "pickup_borough")
        .agg(exact_sum("total_driver_pay").alias("driver_earnings"), _total_trips())
        .withColumn(
            "earnings_per_trip", rounded_ratio("driver_earnings", "total_trips", digits)
        )
        .orderBy(desc_nulls_last("earnings_per_trip"), "day_of_week", "pickup_borough")
        .limit(top)
    )


def market_growth(daily_borough: DataFrame, digits: int = 18) -> DataFrame:
    """Compute monthly trips and revenue, plus trip growth relative to the previous month with data."""
    return (
        daily_borough.groupBy(*MONTH)
        .agg(_total_trips(), _total_revenue())
        .withColumn(
            "prev_month_trips",
            lag("total_trips").over(Window.orderBy(*_month_sort_order())),
        )
        .withColumn(
            "growth_pct", percent_change("total_trips", "prev_month_trips", digits)
        )
        .orderBy(*_month_sort_order())
    )


def underserved_areas(daily_borough: DataFrame) -> DataFrame:
    """Rank pickup boroughs by demand, including average trip duration and total revenue."""
    return (
        daily_borough.groupBy("pickup_borough")
        .agg(
            F.sum("trip_count").alias("total_demand"),
            unrounded_mean("avg_trip_duration").alias("avg_duration_mins"),
            _total_revenue(),
        )
        .orderBy(desc("total_demand"))
    )


def airport_revenue(daily_zone: DataFrame, digits: int = 18) -> DataFrame:
    """Compare airport and non-airport trips by count, revenue share, average fare and average distance."""
    by_airport_flag = daily_zone.groupBy("is_airport_trip").agg(
        _total_trips(),
        _total_revenue(),
        unrounded_mean("avg_fare_per_trip").alias("avg_fare"),
        unrounded_mean("avg_trip_distance").alias("avg_distance_miles"),
    )
    share = _revenue_share(digits).alias("revenue_pct")
    return by_airport_flag.select(
        "is_airport_trip",
        "total_trips",
        "total_revenue",
        share,
        "avg_fare",
        "avg_distance_miles",
    )


def shared_matching(daily_service: DataFrame, digits: int = 5) -> DataFrame:
    """Compute the monthly match rate for shared-ride requests."""
    return _monthly_match_rates(daily_service, "shared", digits)


def wav_gap(daily_service: DataFrame, digits: int = 5) -> DataFrame:
    """Compute the monthly match rate for wheelchair-accessible vehicle (WAV) requests."""
    return _monthly_match_rates(daily_service, "wav", digits)


def peak_day(daily_borough: DataFrame, digits: int = 18) -> DataFrame:
    """Rank the days of the week by revenue."""
    return (
        daily_borough.groupBy("day_of_week")
        .agg(
            _total_trips(),
            _total_revenue(),
            unrounded_mean("avg_fare_per_trip").alias("avg_fare"),
        )
        .withColumn("revenue_share_pct", _revenue_share(digits))
        .orderBy(desc_nulls_last("total_revenue"))
    )


def executive_summary(
    daily_borough: DataFrame,
    daily_zone: DataFrame,
    daily_service: DataFrame,
    first: Month,
    last: Month,
) -> DataFrame:
    """Return each report's key findings as ``finding``, ``subject`` and ``value``, omitting those with a null value.

    Lowest and highest revenue cover the months ``first`` through ``last``. Match rates are for ``last`` only.
    """
    borough = coalesce("pickup_borough", lit("(none)"))
    month = format_string("%04d-%02d", *MONTH)
    in_last_month = in_months([last])
    monthly_totals = market_growth(daily_borough).filter(in_months(first.through(last)))
    airport_totals = airport_revenue(daily_zone).filter(_is_flag_set("is_airport_trip"))
    top_earnings = driver_earnings(daily_borough, top=1)
    return union_all(
        [
            _select_finding(
                "best_earning",
                top_earnings,
                concat_ws("/", "day_of_week", borough),
                "earnings_per_trip",
            ),
            _select_finding(
                "lowest_revenue", monthly_totals, month, "total_revenue", lowest=True
            ),
            _select_finding("highest_revenue", monthly_totals, month, "total_revenue"),
            _select_finding(
                "longest_trips",
                underserved_areas(daily_borough),
                borough,
                "avg_duration_mins",
            ),
            _select_finding(
                "peak_day", peak_day(daily_borough), col("day_of_week"), "total_trips"
            ),
            _select_finding(
                "airport_share", airport_totals, lit("airport"), "revenue_pct"
            ),
            _select_finding(
                "shared_match",
                shared_matching(daily_service).filter(in_last_month),
                month,
                "match_rate_pct",
            ),
            _select_finding(
                "wav_match",
                wav_gap(daily_service).filter(in_last_month),
                month,
                "match_rate_pct",
            ),
        ]
    )


def service_period_change(
    daily_service: DataFrame, first: Month, last: Month
) -> DataFrame:
    """Compare request volume and match rate between two months for shared and wheelchair-accessible rides."""
    period_filters = {"first": in_months([first]), "last": in_months([last])}

    def build_count_exprs(service: str) -> dict[str, Column]:
        exprs = {"service": lit(service)}
        for period, in_period in period_filters.items():
            is_request = in_period & _is_flag_set(f"{service}_request_flag")
            exprs[f"{period}_requests"] = or_zero(sum_where("trip_count", is_request))
            exprs[f"{period}_matched"] = or_zero(
                sum_where(f"{service}_matched_count", is_request)
            )
        return exprs

    return (
        daily_service.filter(in_months([first, last]))
        .agg(explode_rows(*map(build_count_exprs, SERVICES)))
        .select(
            "service",
            "first_requests",
            "last_requests",
            percent("first_matched", "first_requests", precision=5).alias(
                "first_rate_pct"
            ),
            percent("last_matched", "last_requests", precision=5).alias(
                "last_rate_pct"
            ),
            percent_change("last_requests", "first_requests").alias(
                "request_growth_pct"
            ),
        )
        .withColumn(
            "rate_change_points",
            (col("last_rate_pct") - col("first_rate_pct")).cast("decimal(5,2)"),
        )
    )


def trip_weighted_averages(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip-level average fare, distance and duration by pickup borough, by weekday and by airport flag."""
    measures = {
        "avg_fare": "total_amount",
        "avg_distance": "trip_miles",
        "avg_duration": "trip_duration_minutes",
    }
    totals = trips.groupBy("PULocationID", "day_of_week", "is_airport_trip").agg(
        count("*").alias("trips"),
        *(
            try_sum(to_hundredths(column)).alias(f"{name}_sum")
            for name, column in measures.items()
        ),
        *(count(column).alias(f"{name}_count") for name, column in measures.items()),
    )
    dimension_rows = [
        {"dimension": lit(dimension), "member": col(dimension).cast("string")}
        for dimension in ("pickup_borough", "day_of_week", "is_airport_trip")
    ]
    means = [
        try_divide(F.sum(f"{name}_sum"), 100.0 * F.sum(f"{name}_count")).alias(name)
        for name in measures
    ]
    return (
        with_zone_names(totals, zones)
        .select("*", explode_rows(*dimension_rows))
        .groupBy("dimension", "member")
        .agg(F.sum("trips").alias("trips"), *means)
    )


def _total_trips() -> Column:
    return F.sum("trip_count").alias("total_trips")


def _total_revenue() -> Column:
    return exact_sum("total_revenue").alias("total_revenue")


def _month_sort_order() -> list[Column]:
    return list(map(asc_nulls_last, MONTH))


def _revenue_share(digits: int) -> Column:
    return percent(
        "total_revenue", F.sum("total_revenue").over(Window.partitionBy()), digits
    )


def _is_flag_set(flag: str) -> Column:
    """Check whether a flag is true, handling both booleans (gold marts) and strings (serving tables)."""
    return col(flag).cast("string") == "true"


def _monthly_match_rates(
    daily_service: DataFrame, service: str, digits: int
) -> DataFrame:
    """Compute a service's monthly requests, matches and match rate, excluding matches without a request."""
    requests = f"{service}_requests"
    matched = f"{service}_matched"
    is_request = _is_flag_set(f"{service}_request_flag")
    return (
        daily_service.groupBy(*MONTH)
        .agg(
            F.sum(when(is_request, col("trip_count")).otherwise(0)).alias(requests),
            F.sum(when(is_request, col(f"{matched}_count")).otherwise(0)).alias(
                matched
            ),
        )
        .withColumn("match_rate_pct", percent(matched, requests, digits))
        .orderBy(*_month_sort_order())
    )


def _select_finding(
    name: str, report: DataFrame, subject: Column, value_col: str, lowest: bool = False
) -> DataFrame:
    candidates = report.select(
        subject.alias("subject"), col(value_col).alias("value")
    ).filter("value IS NOT NULL")
    top_ranked = candidates.orderBy(
        asc("value") if lowest else desc("value"), "subject"
    ).limit(1)
    return top_ranked.select(
        lit(name).alias("finding"), "subject", col("value").cast("double")
    )
