"""Queries that train the models on trips from a lakehouse or dataset and evaluate them on later trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import LAST_MONTH, open_layers
from farelake.functions.calendar import Month
from farelake.models import (
    demand_clusters,
    demand_forecast,
    fare_rates,
    rebalancing,
    shared_match,
    trip_duration,
)

TEST_FROM = date(2026, 1, 1)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, month: Month = LAST_MONTH
) -> DataFrame:
    """Forecast a month's daily pickups per zone and compare the forecast with actuals."""
    return demand_forecast.backtest(open_layers(spark, data_dir).trips, month)[0]


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train on trips before a cutoff date and predict the durations of the remaining trips."""
    return trip_duration.backtest(open_layers(spark, data_dir).trips, test_from)[0]


def shared_match_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train on shared-ride requests before a cutoff date and predict the match probability of the remaining ones."""
    return shared_match.backtest(open_layers(spark, data_dir).trips, test_from)[0]


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's yearly base, per-mile and per-minute rates for fares and driver pay."""
    return fare_rates.fit_rates(open_layers(spark, data_dir).trips)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their hourly demand profiles."""
    return demand_clusters.cluster_zones(open_layers(spark, data_dir).trips, clusters)


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan empty-vehicle moves from zones with a surplus to zones with demand, for every day and hour."""
    layers = open_layers(spark, data_dir)
    return rebalancing.rebalancing_plan(layers.trips, layers.zones)
