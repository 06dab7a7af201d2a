"""Reports built on mergeable sketches and aggregates whose size does not grow with the number of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from farelake.operators.zones import with_zone_names
from farelake.reports.quality import SKETCH_BITS
from farelake.sources.schemas import MONTH, ROUTE

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_fare_quantiles(
    trips: DataFrame, zones: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 of the total fare per pickup borough and year, with rank error at most 1/accuracy."""
    estimates = percentile_approx("total_amount", list(_PERCENTILES.values()), accuracy)
    percentiles = [
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        with_zone_names(trips, zones)
        .groupBy("pickup_borough", "year")
        .agg(count("total_amount").alias("trips"), *percentiles)
        .filter("trips > 0")
    )


def build_monthly_route_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes per company and month."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE), SKETCH_BITS)
    return trips.groupBy("hvfhs_license_num", *MONTH).agg(
        count("*").alias("trips"), sketch.alias("sketch")
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate each company's distinct route count per month, per year and overall."""
    group_cols = ["hvfhs_license_num", *MONTH]
    grouped = sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    )
    return grouped.agg(
        F.sum("trips").alias("trips"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
    )


def find_heavy_routes(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the heavy hitters: routes that account for at least 1/``share_denominator`` of all trips.

    The counts are exact, because one counter per zone pair takes no more space than a frequency sketch would.
    """
    counts = trips.groupBy(*ROUTE).agg(count("*").alias("estimated_trips"))
    return counts.filter(
        col("estimated_trips") * share_denominator
        >= counts.agg(F.sum("estimated_trips")).scalar()
    )
