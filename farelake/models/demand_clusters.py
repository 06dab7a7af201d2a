"""Clustering of pickup zones by hourly demand profile, for shift planning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    min_by,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from farelake.functions.columns import or_zero
from farelake.session import checkpoint

HOURS = range(24)
_MAX_ITERATIONS = 1000
_SEEDS = range(20)


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count, peak hour (earliest if tied) and share of trips per hour as ``profile``."""
    per_zone = (
        trips.groupBy("PULocationID", "pickup_hour")
        .count()
        .groupBy("PULocationID")
        .agg(
            F.sum("count").alias("trips"),
            min_by("pickup_hour", struct(-col("count"), "pickup_hour")).alias(
                "peak_hour"
            ),
            map_from_entries(collect_list(struct("pickup_hour", "count"))).alias(
                "by_hour"
            ),
        )
    )
    shares = transform(
        lit(list(HOURS)),
        lambda hour: or_zero(try_element_at("by_hour", hour)) / col("trips"),
    )
    return per_zone.withColumn("profile", shares).drop("by_hour")


def cluster_zones(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster zone profiles with k-means. A cluster's ID is its lowest zone ID; ``distance`` is to its center."""
    profiles = checkpoint(hourly_profiles(trips).orderBy("PULocationID"))
    labelled = _fit_k_means(
        profiles, min(num_clusters, profiles.select("profile").distinct().count())
    )
    center = array(*(avg(get("profile", hour)) for hour in HOURS))
    centers = labelled.groupBy("label").agg(
        F.min("PULocationID").alias("cluster_id"), center.alias("center")
    )
    squared_diffs = zip_with(
        "profile", "center", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return labelled.join(centers, "label").select(
        "PULocationID", "trips", "peak_hour", "cluster_id", distance.alias("distance")
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Label the profiles, trying seeds until k-means converges with no empty cluster. One nearly always suffices."""
    if num_clusters < 2:
        return profiles.withColumn("label", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="label",
        ).fit(points)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"K-means found no stable division into {num_clusters} clusters."
    )
