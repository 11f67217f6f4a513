"""Test connected components and PageRank against brute-force implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from headwater.operators import centrality, components
from headwater.operators.graph import Graph
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.graphs import make_chain, compute_all_pairs_distances, make_random_graph
from tests.rows import edges


def collect_components(components_df) -> set[frozenset[str]]:
    grouped_df = components_df.groupBy("component").agg(collect_list("node"))
    return {
        frozenset(nodes)
        for _, nodes in collect_sorted_rows(grouped_df)
        if len(nodes) > 1
    }


def find_strongly_connected_components(edge_list) -> set[frozenset[str]]:
    distances = compute_all_pairs_distances(edge_list)
    sccs = (
        frozenset(other for other in distances[node] if node in distances[other])
        for node in distances
    )
    return {scc for scc in sccs if len(scc) > 1}


def test_connected_components_of_long_chain_and_sparse_graph(spark):
    edge_list = [*make_chain("c", 300), *make_random_graph(seed=1, nodes=200, edges=90)]
    components_df = components.connected_components(edges(edge_list))
    assert collect_components(components_df) == find_strongly_connected_components(
        edge_list + [edge[::-1] for edge in edge_list]
    )


def test_strongly_connected_components_of_linked_cycles(spark):
    cycle_edges = [
        edge
        for prefix in "abcdef"
        for edge in [*make_chain(prefix, 2), (f"{prefix}2", f"{prefix}0")]
    ]
    bridge_edges = [
        (f"{source}1", f"{target}0") for source, target in zip("abcde", "bcdef")
    ]
    edge_list = (
        cycle_edges + bridge_edges + make_random_graph(seed=2, nodes=25, edges=55)
    )
    components_df = components.strongly_connected_components(Graph.of(edges(edge_list)))
    assert collect_components(components_df) == find_strongly_connected_components(
        edge_list
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    edge_list = make_random_graph(seed=4, nodes=15, edges=40)
    nodes = sorted(compute_all_pairs_distances(edge_list))
    adjacency = np.array(
        [[(source, target) in edge_list for target in nodes] for source in nodes],
        dtype=float,
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.2 / len(nodes) + 0.8 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    assert_rows_equal(
        centrality.page_rank(edges(edge_list), iterations, 0.8),
        zip(nodes, scores.tolist()),
    )
