"""Report entry points that run on stored lakehouse layers or directly on a dataset's input tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import FIRST_MONTH, LAST_MONTH, open_layers
from farelake.functions.calendar import Month
from farelake.operators import zones
from farelake.plans import gold
from farelake.reports import (
    estimates,
    insights,
    market,
    monitoring,
    network,
    quality,
    routes,
    service_levels,
)
from farelake.session import checkpoint


def insight_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten weekday and borough combinations by driver earnings per trip."""
    return insights.driver_earnings(open_layers(spark, data_dir).mart("daily_borough"))


def insight_market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trips and revenue with month-over-month trip growth."""
    return insights.market_growth(open_layers(spark, data_dir).mart("daily_borough"))


def insight_underserved_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickup boroughs by demand, trip duration and revenue."""
    return insights.underserved_areas(
        open_layers(spark, data_dir).mart("daily_borough")
    )


def insight_airport_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of revenue from airport trips."""
    return insights.airport_revenue(open_layers(spark, data_dir).mart("daily_zone"))


def insight_shared_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly match rate for shared-ride requests."""
    return insights.shared_matching(open_layers(spark, data_dir).mart("daily_service"))


def insight_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by revenue."""
    return insights.peak_day(open_layers(spark, data_dir).mart("daily_borough"))


def insight_wav_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly fulfillment of wheelchair-accessible vehicle (WAV) requests."""
    return insights.wav_gap(open_layers(spark, data_dir).mart("daily_service"))


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    first: Month = FIRST_MONTH,
    last: Month = LAST_MONTH,
) -> DataFrame:
    """Summarize the key findings of the seven insight reports from a single snapshot of the marts."""
    daily_borough, daily_zone, daily_service = open_layers(spark, data_dir).marts(
        "daily_borough", "daily_zone", "daily_service"
    )
    return insights.executive_summary(
        checkpoint(daily_borough), daily_zone, daily_service, first, last
    )


def trip_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip-weighted averages by borough, weekday and airport flag."""
    data = open_layers(spark, data_dir)
    return insights.trip_weighted_averages(data.trips, data.zones)


def service_period_change(
    spark: SparkSession,
    data_dir: str,
    first: Month = FIRST_MONTH,
    last: Month = LAST_MONTH,
) -> DataFrame:
    """Compare demand and match rate of shared and wheelchair-accessible rides between two months."""
    return insights.service_period_change(
        open_layers(spark, data_dir).mart("daily_service"), first, last
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw trips pass validation, and the rejection rate."""
    data = open_layers(spark, data_dir)
    return quality.validation_summary(data.raw, data.rules)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected trips per validation rule."""
    data = open_layers(spark, data_dir)
    return quality.rejection_reasons(data.raw, data.rules)


def monthly_quality_gate(
    spark: SparkSession, data_dir: str, limit_pct: float = 5
) -> DataFrame:
    """Check each monthly file's rejection rate against the ``limit_pct`` threshold."""
    data = open_layers(spark, data_dir)
    return quality.monthly_quality_gate(data.raw, limit_pct, data.rules)


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far pickup times fall outside their source file's month."""
    data = open_layers(spark, data_dir)
    return quality.late_trips(data.raw, data.rules)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defaulted, rounded and unparseable values per column when cleaning valid trips."""
    data = open_layers(spark, data_dir)
    return quality.cleaning_impact(data.raw, data.rules)


def duration_consistency(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Count valid trips whose duration is missing or inconsistent with their timestamps, by company and month."""
    return quality.duration_consistency(
        open_layers(spark, data_dir).trips, tolerance_seconds
    )


def zone_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the zone lookup for null and duplicate IDs."""
    return zones.profile_zone_ids(open_layers(spark, data_dir).zone_list)


def unmatched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs referenced by valid trips but missing from the zone lookup."""
    data = open_layers(spark, data_dir)
    return quality.unmatched_zones(data.trips, data.zone_list)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within or across monthly files."""
    return quality.duplicate_trips(open_layers(spark, data_dir).raw)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw trips."""
    return quality.source_profile(open_layers(spark, data_dir).raw)


def feed_gaps(
    spark: SparkSession,
    data_dir: str,
    first: Month = FIRST_MONTH,
    last: Month = LAST_MONTH,
) -> DataFrame:
    """Find date ranges in which a company reported no valid trips."""
    return monitoring.feed_gaps(
        open_layers(spark, data_dir).trips, first.first_day, last.last_day
    )


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first: Month = FIRST_MONTH,
    last: Month = LAST_MONTH,
) -> DataFrame:
    """Detect daily volume anomalies per borough. The period's first weeks are used only as the baseline."""
    data = open_layers(spark, data_dir)
    first_day = first.first_day + timedelta(weeks=monitoring.BASELINE_WEEKS)
    return monitoring.detect_volume_anomalies(
        data.trips, data.zones, first_day, last.last_day
    )


def airport_fare_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly per-trip revenue premium of airport trips over other trips."""
    return market.airport_fare_premium(open_layers(spark, data_dir).trips)


def company_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each licensed company's monthly trips, revenue and market share."""
    data = open_layers(spark, data_dir)
    return market.company_market_share(data.trips, data.licensees)


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth by borough and month."""
    return market.year_over_year_growth(
        open_layers(spark, data_dir).mart("daily_borough")
    )


def seasonal_demand(
    spark: SparkSession,
    data_dir: str,
    first: Month = FIRST_MONTH,
    last: Month = LAST_MONTH,
) -> DataFrame:
    """Measure demand seasonality using average daily trips per calendar month."""
    return market.seasonal_demand(
        open_layers(spark, data_dir).mart("daily_service"), first, last
    )


def fare_component_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down revenue by fare component, with subtotals by borough, month and year."""
    data = open_layers(spark, data_dir)
    return market.fare_component_rollup(data.trips, data.zones)


def hourly_driver_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driver earnings per trip and per hour driven, by borough, weekday and hour of day."""
    data = open_layers(spark, data_dir)
    return market.hourly_driver_earnings(data.trips, data.zones)


def shared_ride_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shared and solo fares for the same route and month."""
    return market.shared_ride_discount(open_layers(spark, data_dir).trips)


def zone_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times from request to vehicle arrival per zone."""
    data = open_layers(spark, data_dir)
    return service_levels.zone_wait_times(data.trips, data.zones)


def wav_wait_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickup wait times for wheelchair users and other riders by borough."""
    data = open_layers(spark, data_dir)
    return service_levels.wav_wait_gap(data.trips, data.zones)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per company and day."""
    return service_levels.peak_concurrent_trips(open_layers(spark, data_dir).trips)


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per zone and hour of day."""
    return service_levels.zone_flow_balance(open_layers(spark, data_dir).trips)


def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily demand per pickup zone with rolling 7-day and 28-day totals."""
    return service_levels.rolling_zone_demand(open_layers(spark, data_dir).trips)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten busiest routes, with their revenue."""
    return routes.top_routes(open_layers(spark, data_dir).mart("daily_zone"))


def route_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average speed by route and pickup hour."""
    return routes.route_speed_by_hour(open_layers(spark, data_dir).trips)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    return routes.route_fare_outliers(open_layers(spark, data_dir).trips)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how likely a random walk over the trip graph is to end in each one."""
    return network.zone_flow_rank(open_layers(spark, data_dir).trips)


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix from the observed routes."""
    return network.fastest_zone_paths(open_layers(spark, data_dir).trips)


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by following each zone's most frequent destination."""
    return network.zone_catchments(open_layers(spark, data_dir).trips)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of rider fares per borough and year."""
    data = open_layers(spark, data_dir)
    return estimates.estimate_fare_quantiles(data.trips, data.zones)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly route sketches and estimate each company's distinct routes per month, per year and overall."""
    data = open_layers(spark, data_dir)
    return estimates.estimate_distinct_routes(
        gold.store_route_sketches(data.trips, data.new_lakehouse().gold).read()
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of all trips."""
    return estimates.find_heavy_routes(open_layers(spark, data_dir).trips)
