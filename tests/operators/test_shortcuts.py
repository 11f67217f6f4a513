"""Test that shortcut edges reduce traversal iterations without changing the results."""

from functools import cache
from unittest.mock import patch

import pytest

from headwater.operators import iteration, shortcuts, traversal
from headwater.operators.graph import Graph
from tests.comparison import assert_rows_equal
from tests.graphs import make_chain, compute_all_pairs_distances, iter_walks
from tests.rows import edges, names

# A chain with two equal-length branches, some skip edges and a hub table read by many chain nodes.
DAG_EDGES = [
    *make_chain("c", 30),
    *[
        ("c3", "b4"),
        ("b4", "c5"),
        ("c8", "d9"),
        ("d9", "c10"),
        ("c12", "c15"),
        ("c14", "c16"),
    ],
    *((f"c{i}", "hub") for i in range(5, 30, 3)),
]


@pytest.fixture(autouse=True)
def from_the_first_step(spark, monkeypatch):
    monkeypatch.setattr(shortcuts, "PASSES_WITHOUT_SHORTCUTS", 0)


@pytest.mark.parametrize("depth", [9, None])
def test_shortest_levels_in_cyclic_graph(depth):
    edge_list = [*DAG_EDGES, ("c20", "c2"), ("c26", "c25")]
    distances = compute_all_pairs_distances(edge_list)
    distance_rows = [
        (start, *node_level)
        for start in distances
        for node_level in distances[start].items()
    ]
    start = traversal.initial_frontier(names(*distances))
    assert_rows_equal(
        traversal.shortest_levels(Graph.of(edges(edge_list)), start, depth),
        [row for row in distance_rows if depth is None or row[2] <= depth],
    )


def test_shortest_paths_break_ties_lexicographically(as_if_large):
    paths_descending = sorted(
        [("c0",), *iter_walks(DAG_EDGES, "c0", 31)], key=lambda p: (len(p), p)
    )[::-1]
    shortest_path_by_node = {path[-1]: path for path in paths_descending}
    assert_rows_equal(
        traversal.shortest_paths(Graph.of(edges(DAG_EDGES)), names("c0")),
        [
            ("c0", end, len(path) - 1, path)
            for end, path in shortest_path_by_node.items()
        ],
    )


def test_longest_path_lengths_converge_in_few_iterations():
    edge_list = sorted({*DAG_EDGES, *make_chain("c", 200)})

    @cache
    def get_longest_path_length(node: str) -> int:
        return max(
            (
                get_longest_path_length(source) + 1
                for source, target in edge_list
                if target == node
            ),
            default=0,
        )

    with patch.object(
        iteration, "checkpoint_with", wraps=iteration.checkpoint_with
    ) as checkpoint_spy:
        actual_df = traversal.longest_path_lengths(Graph.of(edges(edge_list)))
    assert_rows_equal(
        actual_df, {(node, get_longest_path_length(node)) for _, node in edge_list}
    )
    assert checkpoint_spy.call_count <= 8
