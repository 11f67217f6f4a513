"""Test graph traversals against brute force, using both broadcast and shuffle joins."""

from collections import Counter
from unittest.mock import patch

import pytest

from headwater.operators import iteration, traversal
from headwater.operators.graph import Graph
from tests.comparison import assert_rows_equal
from tests.graphs import (
    make_chain,
    compute_all_pairs_distances,
    make_random_graph,
    iter_walks,
)
from tests.rows import edges, names

DENSE_GRAPH = make_random_graph(seed=3, nodes=9, edges=26)
DEEP_GRAPH = [*DENSE_GRAPH, ("hub", "c0"), *make_chain("c", 12), ("c12", "c3")]
START_NODES = ["n0", "n4", "absent"]

pytestmark = pytest.mark.usefixtures("at_any_size")


def test_walks_are_counted_by_last_edge_and_by_end_node():
    graph = Graph.of(edges(DENSE_GRAPH))
    start_nodes = [*START_NODES, "n0"]
    paths = [
        path for start in start_nodes for path in iter_walks(DENSE_GRAPH, start, 7)
    ]
    for traverse, suffix_length in (
        (traversal.walk_edges, 2),
        (traversal.walk_ends, 1),
    ):
        counts = Counter(
            (path[0], *path[-suffix_length:], len(path) - 1) for path in paths
        )
        assert_rows_equal(
            traverse(graph, names(*start_nodes), 7),
            [(*key, counts[key]) for key in counts],
        )


def test_acyclic_paths():
    paths = [
        path for start in START_NODES for path in iter_walks(DENSE_GRAPH, start, 6)
    ]
    expected = [(p[0], p[-1], len(p) - 1, p) for p in paths if len(set(p)) == len(p)]
    assert_rows_equal(
        traversal.acyclic_paths(Graph.of(edges(DENSE_GRAPH)), names(*START_NODES), 6),
        expected,
    )


@pytest.mark.parametrize("depth", [0, 6, None])
def test_shortest_levels(depth):
    distances = compute_all_pairs_distances(DEEP_GRAPH) | {"absent": {"absent": 0}}
    expected = [
        (start, node, level)
        for start in START_NODES
        for node, level in distances[start].items()
        if depth is None or level <= depth
    ]
    start = traversal.initial_frontier(names(*START_NODES))
    assert_rows_equal(
        traversal.shortest_levels(Graph.of(edges(DEEP_GRAPH)), start, depth), expected
    )


def test_finished_traversals_keep_results_while_deeper_ones_continue():
    edge_list = [*make_chain("c", 17), *((f"leaf{i}", "hub") for i in range(40))]
    distances = compute_all_pairs_distances(edge_list)
    start_nodes = ["c0", "c9", *(node for node in distances if node.startswith("leaf"))]
    actual_df = traversal.shortest_levels(
        Graph.of(edges(edge_list)), traversal.initial_frontier(names(*start_nodes))
    )
    assert_rows_equal(
        actual_df,
        [
            (start, *node_level)
            for start in start_nodes
            for node_level in distances[start].items()
        ],
    )


def test_shortest_paths_break_ties_node_by_node():
    # Compared as concatenated strings, "s > a !" would sort before "s > a > z".
    edge_list = [
        ("s", "a"),
        ("s", "a !"),
        ("a", "z"),
        ("a !", "b"),
        ("z", "end"),
        ("b", "end"),
    ]
    actual_df = traversal.shortest_paths(Graph.of(edges(edge_list)), names("s")).filter(
        "node = 'end'"
    )
    assert_rows_equal(actual_df, [("s", "end", 3, ("s", "a", "z", "end"))])


def test_longest_path_lengths_ignore_shortcut_edges():
    graph = Graph.of(edges([*make_chain("c", 7), ("c0", "c7"), ("c1", "c4")]))
    assert_rows_equal(
        traversal.longest_path_lengths(graph), [(f"c{n}", n) for n in range(1, 8)]
    )


def test_alternative_path_excludes_direct_edge():
    edge_list = [
        *DEEP_GRAPH,
        ("c0", "c6"),
        ("c1", "c8"),
        ("x", "y"),
        ("y", "z"),
        ("z", "y"),
    ]
    lengths = {
        edge: compute_all_pairs_distances(set(edge_list) - {edge})
        .get(edge[0], {})
        .get(edge[1])
        for edge in edge_list
    }
    expected = [
        (*edge, length) for edge, length in lengths.items() if length and length <= 6
    ]
    assert_rows_equal(
        traversal.alternative_path_lengths(Graph.of(edges(edge_list)), 6), expected
    )


def test_alternative_paths_bound_intermediate_rows_with_hub_and_cycle():
    cycle_edges = [("hub", "c0"), *make_chain("c", 2), ("c2", "hub")]
    edge_list = [
        *cycle_edges,
        *((f"reader{n}", "hub") for n in range(100)),
        ("fork", "hub"),
        ("fork", "c1"),
    ]
    with patch.object(iteration, "_store", wraps=iteration._store) as store_spy:
        actual_df = traversal.alternative_path_lengths(Graph.of(edges(edge_list)), 10)
    assert_rows_equal(actual_df, [("fork", "hub", 3), ("fork", "c1", 3)])
    assert sum(call.args[0].count() for call in store_spy.call_args_list) <= 2 * len(
        cycle_edges
    )


def test_subgraph_keeps_only_edges_reaching_target_within_depth():
    edge_list = [
        *make_chain("c", 5),
        ("c5", "c4"),
        *((f"c{n}", "hub") for n in range(6)),
    ]
    subgraph = traversal.subgraph_reaching(Graph.of(edges(edge_list)), names("c4"), 2)
    assert_rows_equal(
        subgraph.edges, [("c2", "c3"), ("c3", "c4"), ("c4", "c5"), ("c5", "c4")]
    )
