"""Test the iterative graph algorithms against exact reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.operators import graphs
from farelake.reports import queries
from tests.support import to_multiset, run_reference_sql, create_dataframe, to_records

EDGE_SCHEMA = {"source": "int", "target": "int", "weight": "bigint"}


def compute_exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def compute_exact_shortest_paths(edges):
    shortest = {(source, target): (weight, 1) for source, target, weight in edges}
    for via in {edge[0] for edge in edges}:
        incoming_paths = [
            (start, path) for (start, end), path in shortest.items() if end == via
        ]
        outgoing_paths = [
            (end, path) for (start, end), path in shortest.items() if start == via
        ]
        for start, prefix in incoming_paths:
            for end, suffix in outgoing_paths:
                candidate = (prefix[0] + suffix[0], prefix[1] + suffix[1])
                shortest[start, end] = min(
                    candidate, shortest.get((start, end), candidate)
                )
    return {pair: path for pair, path in shortest.items() if pair[0] != pair[1]}


def test_pagerank_with_dangling_nodes_and_self_loops(spark):
    rng = random.Random(1)
    edges = [
        (source, target, rng.randrange(1, 9))
        for source in range(12)
        for target in rng.sample(range(-3, 12), 5)
    ]
    scores = dict(
        graphs.pagerank(create_dataframe(spark, edges, EDGE_SCHEMA)).collect()
    )
    assert scores == pytest.approx(compute_exact_pagerank(edges), abs=1e-9)


def test_zone_flow_rank(spark, odd):
    route_counts = Counter(
        (row["PULocationID"], row["DOLocationID"])
        for row in to_records(run_reference_sql("silver_trips", odd))
    )
    ranked_zones = to_records(queries.zone_flow_rank(spark, odd))
    expected = compute_exact_pagerank(
        [(*route, trip_count) for route, trip_count in route_counts.items()]
    )
    assert {row["LocationID"]: row["score"] for row in ranked_zones} == pytest.approx(
        expected, abs=1e-9
    )
    for endpoint_index, column in enumerate(("departures", "arrivals")):
        assert {row["LocationID"]: row[column] for row in ranked_zones} == Counter(
            route[endpoint_index] for route in route_counts.elements()
        )


def test_shortest_paths_on_long_chain_with_ties(spark):
    chain = [(node, node + 1, 2) for node in range(14)]
    edges = [
        *chain,
        (0, 2, 4),
        (3, 9, 13),
        (14, 0, 2**31 - 1),
        (20, 21, 1),
        (21, 20, 1),
    ]
    paths_df = graphs.shortest_paths(create_dataframe(spark, edges, EDGE_SCHEMA))
    assert to_multiset(paths_df) == {
        (*pair, *path): 1 for pair, path in compute_exact_shortest_paths(edges).items()
    }


@pytest.mark.parametrize("dataset", ["odd", "tiny"])
def test_fastest_zone_paths(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    durations_by_route = defaultdict(list)
    for row in to_records(run_reference_sql("silver_trips", data_dir)):
        if (row["trip_time_seconds"] or 0) > 0 and row["PULocationID"] != row[
            "DOLocationID"
        ]:
            durations_by_route[row["PULocationID"], row["DOLocationID"]].append(
                row["trip_time_seconds"]
            )
    median_durations = {
        route: sorted(durations)[(len(durations) - 1) // 2]
        for route, durations in durations_by_route.items()
        if len(durations) >= 3
    }
    paths = compute_exact_shortest_paths(
        [(*route, seconds) for route, seconds in median_durations.items()]
    )
    expected = {
        (*pair, *path, median_durations.get(pair)): 1 for pair, path in paths.items()
    }
    assert (
        expected
        and to_multiset(queries.fastest_zone_paths(spark, data_dir)) == expected
    )


def test_connected_components_of_long_chains_and_cycles(spark):
    chain = [(node, min(node + 1, 299)) for node in range(300)]
    cycle = [(1000 + offset, 1000 + (offset + 7) % 100) for offset in range(100)]
    pointers_df = create_dataframe(
        spark, [*chain, *cycle, (-5, 1050), (-9, -9)], {"node": "int", "target": "int"}
    )
    assert to_multiset(graphs.pointer_components(pointers_df), "component") == {
        299: 300,
        1000: 101,
        -9: 1,
    }
