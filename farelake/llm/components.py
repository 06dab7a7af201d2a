"""Connected components: distributed in Spark for graphs of any size, and in memory for the edges within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from farelake.session import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The iteration count is polylogarithmic in
    the size of the largest component. Adjacency lists are never collected: the minimum neighbor is found by partial
    aggregation, and adaptive query execution handles join skew from high-degree nodes. Each iteration is checkpointed.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges_df = checkpoint(edges_df.filter(col("node") != col("root")).distinct())
    while True:
        observation = Observation()
        updated_df = (
            _small_star(_large_star(edges_df))
            .groupBy("node", "root")
            .agg(bool_or("moved").alias("moved"))
        )
        edges_df = checkpoint(
            updated_df.observe(observation, count_if("moved").alias("moves")).drop(
                "moved"
            )
        )
        if not observation.get["moves"]:
            return edges_df


def merge_local_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Apply union-find to new edges, updating ``roots`` (the smallest index in each node's component) in place."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    joined_df = edges_df.join(
        _min_neighbors(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select(
        "node",
        coalesce("lowest", "root").alias("root"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and connect its other smaller neighbors to that minimum."""
    is_not_min = col("root") != col("lowest")
    return edges_df.join(_min_neighbors(edges_df), "node").select(
        when(is_not_min, col("root")).otherwise(col("node")).alias("node"),
        col("lowest").alias("root"),
        (col("moved") | is_not_min).alias("moved"),
    )
