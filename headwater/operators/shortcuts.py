"""Shortcut edges that let a search traverse a long chain in a logarithmic number of steps.

Most lineage is shallow, but snapshots that each read their predecessor form arbitrarily long
chains. Once a search runs deep, low-degree nodes are repeatedly contracted, as in a contraction
hierarchy (Geisberger et al., 2008). Each shortcut represents a real path and all original edges are
retained, so a search returns the same results in fewer steps.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import count, repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from headwater.operators.checkpoints import measure, measure_as_table
from headwater.operators.graph import Graph
from headwater.operators.iteration import STEPS_PER_PASS, Step
from headwater.operators.rows import union_all

PASSES_WITHOUT_SHORTCUTS = 5
_CONTRACTIONS_PER_PASS = 3


class PathCost(NamedTuple):
    """A SQL edge cost, with functions to add costs along a path and to choose between paths."""

    of_edge: str = "1L"
    add: Callable[[Column, Column], Column] = operator.add
    pick: Callable[[str], Column] = F.min


def make_shortcut_step(graph: Graph, cost: PathCost = PathCost()) -> Step:
    """Return a single-search ``Graph.follow`` that includes each edge's or shortcut's ``cost``."""
    step_graphs = (
        pass_graph
        for pass_graph in _iter_pass_graphs(graph, cost)
        for _ in range(STEPS_PER_PASS)
    )
    return lambda frontier: next(step_graphs).follow(frontier)


def _iter_pass_graphs(graph: Graph, cost: PathCost) -> Iterator[Graph]:
    weighted_edges = graph.edges.selectExpr("node", "next", f"{cost.of_edge} AS cost")
    core_edges = replace(graph.stored, frame=weighted_edges)
    graph, seeds = Graph(core_edges), count()
    yield from repeat(graph, PASSES_WITHOUT_SHORTCUTS)
    while core_edges.rows:
        edge_dfs = [graph.edges]
        for _ in range(_CONTRACTIONS_PER_PASS):
            core_edges = measure_as_table(
                _contract_nodes(core_edges.frame, cost, next(seeds))
            )
            edge_dfs.append(core_edges.frame)
        graph = Graph.of(_merge_parallel_edges(edge_dfs, cost))
        yield graph
    yield from repeat(graph)


def _contract_nodes(edges: DataFrame, cost: PathCost, seed: int) -> DataFrame:
    """Replace an independent set of nodes with shortcuts, without increasing the edge count."""

    def random_rank(node_col: str) -> Column:
        return xxhash64(lit(str(seed)), node_col)

    incident_edges = edges.selectExpr(
        "stack(2, node, next, true, next, node, false) AS (via, other, leaves)"
    )
    out_degree = count_if("leaves")
    in_degree = count_if(~col("leaves"))
    should_contract = (random_rank("via") < F.min(random_rank("other"))) & (
        (in_degree - 1) * (out_degree - 1) <= 1
    )
    selected_nodes = (
        incident_edges.groupBy("via")
        .agg(should_contract.alias("chosen"))
        .filter("chosen")
        .select("via")
    )
    contracted_nodes = measure(selected_nodes).join_side

    incoming_edges = edges.toDF("node", "via", "first").join(
        contracted_nodes, "via", "semi"
    )
    outgoing_edges = edges.toDF("via", "next", "second").join(
        contracted_nodes, "via", "semi"
    )
    shortcuts = incoming_edges.join(outgoing_edges, "via").select(
        "node", "next", cost.add(col("first"), col("second")).alias("cost")
    )
    for endpoint_col in ("node", "next"):
        edges = edges.join(contracted_nodes.toDF(endpoint_col), endpoint_col, "anti")
    return _merge_parallel_edges([shortcuts, edges], cost).filter("node <> next")


def _merge_parallel_edges(edge_dfs: list[DataFrame], cost: PathCost) -> DataFrame:
    return (
        union_all(edge_dfs).groupBy("node", "next").agg(cost.pick("cost").alias("cost"))
    )
