"""Tests for graph algorithms on topologies rare in ride data: long chains, large stars and no dangling nodes."""

import numpy as np
import pytest

from farelake.operators.graphs import (
    connected_components,
    page_rank,
    reach_by_hops,
    shortest_paths,
)
from tests.rows import values


def test_connected_components_handles_long_chain_star_and_duplicate_edge(spark):
    chain = [(node, node + 1) for node in range(1000)]
    star = [(9999, leaf) for leaf in range(2000, 2500)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (5001, 5000), (5000, 5001)], "source int, target int"
    )

    components_df = connected_components(edges_df)

    assert values(components_df.groupBy("component", "size").count()) == [
        (0, 1001, 1001),
        (2000, 501, 501),
        (5000, 2, 2),
    ]


@pytest.mark.parametrize("dead_ends", [[], [(0, 3, 2), (2, 4, 1)]])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    edges = [(0, 1, 3), (1, 2, 1), (2, 0, 5), (1, 0, 2), *dead_ends]
    num_nodes = 1 + max(target for _, target, _ in edges)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.2 / num_nodes + 0.8 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    scores_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight int"),
        7,
        damping=0.8,
    )

    assert [score for _, score in values(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_shortest_paths_minimizes_cost_not_hop_count(spark):
    edges = [(node, node + 1, 1) for node in range(12)] + [
        (0, 12, 50),
        (12, 13, 0),
        (5, 0, 1),
        (20, 0, 1),
    ]

    costs_df = shortest_paths(
        spark.createDataFrame(edges, "source int, target int, cost bigint"),
        spark.createDataFrame([(0,)], "node int"),
    )

    assert values(costs_df) == [(node, node) for node in range(13)] + [(13, 12)]


def test_reach_counts_each_node_at_minimum_hop_distance(spark):
    groups = {
        "wide": range(400),
        "branch": [399, 400],
        "twig": [400, 401, 402],
        "island": [900],
    }
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]

    reach_df = reach_by_hops(
        spark.createDataFrame(memberships, "node int, group string")
    )

    assert values(reach_df.filter("node IN (0, 400, 402, 900)")) == [
        *[(0, 1, 399), (0, 2, 1), (0, 3, 2)],
        *[(400, 1, 3), (400, 2, 399)],
        *[(402, 1, 2), (402, 2, 1), (402, 3, 399)],
    ]
