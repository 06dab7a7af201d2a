"""Standardize the zone list, build the zone dimension, and enrich trips with zone names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnull,
    struct,
    trim,
    when,
)

from farelake.functions.columns import all_of, or_zero, sum_where
from farelake.operators.joins import broadcast_if_small

NAME_COLUMNS = ("borough", "zone", "service_zone")
ZONE_ID_COLUMNS = {"pickup": "PULocationID", "dropoff": "DOLocationID"}

# Trip columns exposed to analysts alongside the zone names.
_ANALYSIS_COLUMNS = (
    "trip_date",
    "day_of_week",
    "is_weekend",
    "PULocationID",
    "DOLocationID",
    "shared_request_flag",
    "shared_match_flag",
    "wav_request_flag",
    "wav_match_flag",
    "is_airport_trip",
    "total_amount",
    "total_fare",
    "trip_miles",
    "trip_duration_minutes",
    "driver_pay",
    "tips",
)


def standardize(zone_list: DataFrame) -> DataFrame:
    """Select the zone id and name columns, trimming the names and aliasing their columns in lowercase."""
    return zone_list.select(
        "LocationID", *(trim(column).alias(column) for column in NAME_COLUMNS)
    )


def profile_zone_ids(zone_list: DataFrame) -> DataFrame:
    """Return one row counting total zones, null ids and duplicate ids. Repeated nulls count as duplicates."""
    id_counts_df = zone_list.groupBy("LocationID").agg(count("*").alias("copies"))
    return id_counts_df.agg(
        or_zero(F.sum("copies")).alias("total_zones"),
        or_zero(sum_where("copies", isnull("LocationID"))).alias("null_ids"),
        or_zero(F.sum(col("copies") - 1)).alias("duplicate_ids"),
    )


def build_dimension(zone_list: DataFrame) -> DataFrame:
    """Deduplicate to one row per id to prevent join fan-out. Conflicts resolve to each name column's maximum."""
    valid_df = standardize(zone_list).filter("LocationID IS NOT NULL")
    return valid_df.groupBy("LocationID").agg(
        *(F.max(column).alias(column) for column in NAME_COLUMNS)
    )


def find_conflicts(zone_list: DataFrame) -> DataFrame:
    """Return the ids with conflicting rows, and the number of distinct ``versions`` of each."""
    versions_df = standardize(zone_list).filter("LocationID IS NOT NULL").distinct()
    return (
        versions_df.groupBy("LocationID")
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )


def upsert(zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Upsert a new dimension into the current one, recording the outcome for each id in ``action``.

    New names overwrite existing ones, even when null. Retired ids are kept because historical trips reference them.
    """
    current_df = zones.select("LocationID", struct(*NAME_COLUMNS).alias("old"))
    new_df = new_zones.select("LocationID", struct(*NAME_COLUMNS).alias("new"))
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "kept")
        .when(equal_null("old", "new"), "unchanged")
        .otherwise("update")
    )
    names = [coalesce("new", "old")[column].alias(column) for column in NAME_COLUMNS]
    return current_df.join(new_df, "LocationID", "full").select(
        "LocationID", *names, action.alias("action")
    )


def find_renamed_zones(zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return the ids whose names changed, with a ``has_new_borough`` flag. Missing ids compare as null names."""
    matches = {
        column: equal_null(f"old.{column}", f"new.{column}") for column in NAME_COLUMNS
    }
    joined_df = zones.alias("old").join(new_zones.alias("new"), "LocationID", "full")
    return joined_df.filter(~all_of(matches.values())).select(
        "LocationID", (~matches["borough"]).alias("has_new_borough")
    )


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough``, ``dropoff_zone`` and so on for each zone id column present in ``df``.

    ``zones`` must have one row per id (see ``build_dimension``). Unmatched rows are kept with null names.
    """
    zones = broadcast_if_small(zones.select("LocationID", *NAME_COLUMNS))
    for prefix, id_column in ZONE_ID_COLUMNS.items():
        if id_column in df.columns:
            lookup_df = zones.toDF(
                "_zone_id", *(f"{prefix}_{column}" for column in NAME_COLUMNS)
            )
            df = df.join(lookup_df, col(id_column) == col("_zone_id"), "left").drop(
                "_zone_id"
            )
    return df


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Select the analysis columns and add the pickup and dropoff borough, zone and service zone."""
    return with_zone_names(trips.select(*_ANALYSIS_COLUMNS), zones)
