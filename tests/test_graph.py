"""Tests that compare graph algorithms with plain Python on skewed and edge-case topologies."""

import random

import numpy as np
import pytest

from footfall.operators import graph
from tests.compare import rows
from tests.sites import make_df


def make_edges_df(spark, edges):
    return make_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(a, b, 1 + a % 3) for a, b in edges],
    )


def test_page_rank_with_hub_and_dangling_nodes(spark, small_hot_keys):
    edges = [(0, leaf) for leaf in range(1, 30)] + [
        (leaf, leaf // 2) for leaf in range(1, 20)
    ]
    transition_matrix = np.zeros((30, 30))
    for source, target in edges:
        transition_matrix[source, target] = 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(30, 1 / 30)
    for _ in range(6):
        expected = 0.15 / 30 + 0.85 * expected @ transition_matrix
    scores = [
        score
        for _, score in rows(
            graph.page_rank(make_edges_df(spark, edges), unused_id=-1, iterations=6)
        )
    ]
    assert scores == pytest.approx(expected, rel=1e-12)


def test_hop_distances_on_chain_with_shortcut_hub_and_unreachable_nodes(
    spark, small_hot_keys
):
    chain = [(node, node + 1) for node in range(25)]
    edges = [
        *chain,
        (25, 0),
        (2, 6),
        *[(3, leaf) for leaf in range(100, 120)],
        (200, 201),
        (201, 0),
    ]
    expected = {node: node if node < 6 else node - 3 for node in range(26)}
    expected |= dict.fromkeys(range(100, 120), 4) | {200: None, 201: None}
    assert dict(rows(graph.hop_distances(make_edges_df(spark, edges), 0))) == expected


def test_hop_distances_are_null_when_start_node_is_not_in_graph(spark):
    assert rows(graph.hop_distances(make_edges_df(spark, [(1, 2)]), 0)) == [
        (1, None),
        (2, None),
    ]


def test_connected_components_of_long_chain_star_and_cycles(spark, small_hot_keys):
    chain = random.Random(0).sample(range(5000), 5000)
    star = range(6000, 6051)
    edges = [
        *zip(chain, chain[1:]),
        *[(6050, leaf) for leaf in star],
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    expected = [(node, 0, 5000) for node in range(5000)] + [
        (node, 6000, 51) for node in star
    ]
    expected += [(7000, 7000, 1), (8000, 8000, 2), (8001, 8000, 2)]
    assert rows(graph.components(make_edges_df(spark, edges))) == expected


def test_hop_distances_joins_only_frontier_and_prunes_edges(spark, monkeypatch):
    join_sizes = []
    original_join = graph.measured_join

    def spy_join(remaining, frontier, keys):
        join_sizes.append((remaining.count(), frontier.count()))
        return original_join(remaining, frontier, keys)

    monkeypatch.setattr(graph, "measured_join", spy_join)
    chain_df = make_edges_df(spark, [(node, node + 1) for node in range(12)])
    assert rows(graph.hop_distances(chain_df, 0)) == [
        (node, node) for node in range(13)
    ]
    assert join_sizes == [(12, 1)] * 5 + [(7, 1)] * 5 + [(2, 1)] * 3
