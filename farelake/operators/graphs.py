"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm runs several iterations as one query, then checkpoints its state to shared storage. This truncates the
lineage and limits recomputation after an executor failure to the iterations since the last checkpoint. All of them
run until convergence rather than for a fixed number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftleft, shiftright, when

from farelake.functions.columns import explode_rows, or_zero, sum_columns, union_all
from farelake.operators.joins import broadcast_if_small, materialize_for_join
from farelake.session import checkpoint
from farelake.sources.literals import create_literal_df

# Outside the 32-bit range of node IDs, so it cannot collide with a real node.
_HUB_NODE = -(2**32)
# The self-loop keeps the walk aperiodic, so it cannot oscillate between the hub and the real nodes indefinitely.
_HUB_SELF_LOOP_PROBABILITY = 0.25
# A path length packs the cost into the high bits and the hop count into these low bits, so min() picks the best path.
_HOP_BITS = 20


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    checkpoint_interval: int = 10,
) -> DataFrame:
    """Compute the weighted PageRank (``share``) of each ``node`` from edges (source, target, weight).

    With probability ``damping``, the random walk follows an edge chosen by weight. Otherwise, and always from a
    dangling node, it teleports to a random node. ``tolerance`` bounds the L1 error of the result.
    """
    endpoints = explode_rows(
        {"node": "source", "outgoing": "weight"}, {"node": "target", "outgoing": lit(0)}
    )
    nodes = checkpoint(
        edges.select(endpoints).groupBy("node").agg(*sum_columns("outgoing"))
    )
    node_count = max(nodes.count(), 1)
    transitions = materialize_for_join(
        _transition_probabilities(edges, nodes, node_count, damping)
    )

    state = nodes.select(col("node").cast("bigint"), lit(1 / node_count).alias("mass"))
    destination = col("target").alias("node")
    incoming_mass = F.sum(col("mass") * col("chance")).alias("mass")
    is_real_node = col("node") != _HUB_NODE
    contraction = damping**checkpoint_interval
    while True:
        previous_state = state.withColumnRenamed("mass", "earlier")
        for _ in range(checkpoint_interval):
            state = (
                state.join(transitions, "node").groupBy(destination).agg(incoming_mass)
            )
        state = checkpoint(state)
        comparison = (
            union_all([state, previous_state])
            .filter(is_real_node)
            .groupBy("node")
            .agg(*sum_columns("mass", "earlier"))
        )
        delta, total = comparison.selectExpr(
            "coalesce(sum(abs(mass - earlier)), 0)", "coalesce(sum(mass), 1)"
        ).first()
        if delta * contraction / (1 - contraction) <= tolerance * total:
            return state.filter(is_real_node).select(
                col("node").cast("int"), (col("mass") / total).alias("share")
            )


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``node`` to each ``target``.

    Teleports are routed through a virtual hub node. This preserves the rank ratios between real nodes, needs two rows
    per node instead of one per node pair, and makes each iteration a single join.
    """
    edge_transitions = (
        edges.withColumnRenamed("source", "node")
        .join(broadcast_if_small(nodes), "node")
        .select(
            "node",
            "target",
            (damping * col("weight") / col("outgoing")).alias("chance"),
        )
    )
    node = col("node").cast("bigint")
    hub = lit(_HUB_NODE)
    to_hub = {
        "node": node,
        "target": hub,
        "chance": when(col("outgoing") > 0, 1 - damping).otherwise(1.0),
    }
    from_hub = {
        "node": hub,
        "target": node,
        "chance": lit((1 - _HUB_SELF_LOOP_PROBABILITY) / node_count),
    }
    teleports = nodes.select(explode_rows(to_hub, from_hub))
    return union_all(
        [
            edge_transitions,
            teleports,
            create_literal_df(
                edges.sparkSession,
                [(_HUB_NODE, _HUB_NODE, _HUB_SELF_LOOP_PROBABILITY)],
                dict(teleports.dtypes),
            ),
        ]
    )


def shortest_paths(edges: DataFrame, checkpoint_interval: int = 4) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``node``, with ties broken by ``hops``.

    Edges are (source, target, weight) with positive integer weights. Runs Bellman-Ford from all origins at once,
    extending only the paths updated in the previous iteration. Paths stay partitioned by origin, so iterations need
    no shuffle as long as the edges can be broadcast.
    """
    encoded_edges = edges.select(
        "source",
        "target",
        (shiftleft(col("weight").cast("bigint"), _HOP_BITS) + 1).alias("step"),
    )
    self_loops = edges.select(
        "source", col("source").alias("target"), lit(0).alias("step")
    ).distinct()
    all_edges = broadcast_if_small(encoded_edges.unionByName(self_loops))

    paths = encoded_edges.toDF("origin", "node", "length").withColumn(
        "is_new", lit(True)
    )
    while not paths.filter("is_new").isEmpty():
        paths = paths.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "origin"
        )
        paths = checkpoint(_extend_paths(paths, all_edges, checkpoint_interval))
    return paths.filter("origin <> node").select(
        "origin",
        "node",
        shiftright("length", _HOP_BITS).alias("cost"),
        (col("length") % 2**_HOP_BITS).cast("int").alias("hops"),
    )


def _extend_paths(paths: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Extend each new path along all outgoing edges, including self-loops, and keep the shortest path to each node."""
    join_condition = when(col("is_new"), col("node")) == col("source")
    next_node = coalesce("target", "node").alias("node")
    min_length = F.min(col("length") + or_zero("step"))
    previous_length = F.min(when(or_zero("step") == 0, col("length")))
    aggregations = (
        min_length.alias("length"),
        (~min_length.eqNullSafe(previous_length)).alias("is_new"),
    )
    for _ in range(iterations):
        paths = (
            paths.join(edges, join_condition, "left")
            .groupBy("origin", next_node)
            .agg(*aggregations)
        )
    return paths


def pointer_components(pointers: DataFrame, checkpoint_interval: int = 3) -> DataFrame:
    """Return the connected ``component`` of each ``node``, given exactly one ``target`` per node (possibly itself).

    All nodes in a component lead to the same cycle, whose smallest node is the component ID. Pointer jumping doubles
    the distance covered in each iteration, so the number of iterations is logarithmic in the chain length.
    """
    state = pointers.selectExpr(
        "node", "target", "target AS ahead", "least(node, target) AS smallest"
    )
    while True:
        for _ in range(checkpoint_interval):
            successors = state.selectExpr(
                "node AS ahead", "ahead AS further", "smallest AS smallest_onward"
            )
            state = state.join(successors, "ahead").selectExpr(
                "node",
                "target",
                "further AS ahead",
                "least(smallest, smallest_onward) AS smallest",
                "smallest_onward AS component",
            )
        state = checkpoint(state)
        targets = state.selectExpr("node AS target", "component AS target_component")
        if (
            state.join(targets, "target")
            .filter("component <> target_component")
            .isEmpty()
        ):
            return state.select("node", "component")
