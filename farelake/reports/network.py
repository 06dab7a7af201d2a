"""Zone graph reports. Trips are aggregated to one edge per route in a single pass before the iterative algorithms run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from farelake.functions.columns import explode_rows, sum_columns
from farelake.operators import graphs
from farelake.operators.quantiles import MEDIAN, build_cumulative_histogram, quantile
from farelake.session import checkpoint
from farelake.sources.schemas import ROUTE


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Score zones with PageRank, weighting each route by its trip count. The scores sum to 1."""
    edges = _as_edges(trips.groupBy(*ROUTE).count())
    endpoints = explode_rows(
        {"node": "source", "departures": "weight", "arrivals": lit(0)},
        {"node": "target", "departures": lit(0), "arrivals": "weight"},
    )
    traffic = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(*sum_columns("departures", "arrivals"))
    )
    return traffic.join(graphs.pagerank(edges), "node").withColumnsRenamed(
        {"node": "LocationID", "share": "score"}
    )


def fastest_zone_paths(trips: DataFrame, min_leg_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times between zones, allowing paths through intermediate zones.

    Each route with at least ``min_leg_trips`` trips of positive duration is a directed edge weighted by their median
    duration.
    """
    timed_trips = trips.filter("trip_time_seconds > 0 AND PULocationID <> DOLocationID")
    edges = _as_edges(
        build_cumulative_histogram(timed_trips, ROUTE, "trip_time_seconds")
        .filter(col("population") >= min_leg_trips)
        .groupBy(*ROUTE)
        .agg(quantile("trip_time_seconds", MEDIAN).cast("bigint"))
    )
    paths = graphs.shortest_paths(edges).toDF(
        "from_zone", "to_zone", "best_seconds", "legs"
    )
    return paths.join(
        edges.toDF("from_zone", "to_zone", "direct_seconds"),
        ["from_zone", "to_zone"],
        "left",
    )


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into catchment areas by linking each zone to its most frequent destination other than itself."""
    candidate_links = explode_rows(
        {"node": "PULocationID", "destination": nullif("DOLocationID", "PULocationID")},
        {"node": "DOLocationID", "destination": lit(None)},
    )
    sort_key = when(isnotnull("destination"), struct(-col("count"), "destination"))
    links = checkpoint(
        trips.groupBy(*ROUTE)
        .count()
        .select(candidate_links, "count")
        .groupBy("node")
        .agg(min_by("destination", sort_key).alias("main_destination"))
    )
    components = graphs.pointer_components(
        links.select("node", coalesce("main_destination", "node").alias("target"))
    )
    catchments = components.groupBy("component").agg(
        F.min("node").alias("catchment_id"), count("*").alias("catchment_zones")
    )
    return (
        links.join(components, "node")
        .join(catchments, "component")
        .select(
            col("node").alias("LocationID"),
            "main_destination",
            "catchment_id",
            "catchment_zones",
        )
    )


def _as_edges(route_weights: DataFrame) -> DataFrame:
    return checkpoint(route_weights.toDF("source", "target", "weight"))
