"""Connected and strongly connected components, using space linear in the graph size."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from headwater.operators.checkpoints import (
    MeasuredFrame,
    checkpoint,
    measure,
    measure_as_table,
)
from headwater.operators.graph import Graph
from headwater.operators.iteration import propagate
from headwater.operators.rows import union_all
from headwater.operators.shortcuts import make_shortcut_step
from headwater.operators.skew import lookup_join

_CONTRACTION_RADIUS = 4
_TRIM_RATIO_THRESHOLD = 0.5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in a two-column undirected edge list.

    Each node is merged into the node with the lowest random rank within a few hops, and the graph
    is contracted accordingly. It shrinks by a constant factor each round, so even a very long
    chain needs only a logarithmic number of passes.
    """
    graph = _to_undirected_graph(edges.toDF("node", "next"))
    label_mappings = []
    while not label_mappings or graph.stored.rows:
        initial_labels = graph.edges.select(
            "node", _random_rank("node", len(label_mappings)).alias("label")
        ).distinct()
        labels = _propagate_min_labels(graph, initial_labels, _CONTRACTION_RADIUS)
        label_mappings.append(measure(labels.selectExpr("node", "label.name AS label")))
        graph = _to_undirected_graph(
            _label_edges(graph, label_mappings[-1])
            .filter("label <> next_label")
            .selectExpr("label AS node", "next_label AS next")
        )

    components = label_mappings.pop().frame
    for mapping in reversed(label_mappings):
        final_labels = components.toDF("label", "final")
        components = lookup_join(
            mapping.frame, final_labels, ["label"], "left"
        ).selectExpr("node", "coalesce(final, label) AS label")
    return checkpoint(components.toDF("node", "component"))


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return ``(node, component)`` for every node on a cycle, plus some singleton components.

    Each node is labelled with the minimum random rank among the nodes it reaches and among those
    that reach it. If the two match, it belongs to the component of the node with that rank. Nodes
    in one component share both labels, so edges between differently labelled nodes are dropped
    and the search repeats on the remaining graph.
    """
    component_dfs = []
    for iteration in count():
        graph = _trim_sources_and_sinks(graph)
        internal_nodes = graph.edges.select("node").intersect(
            graph.edges.select("next")
        )
        initial_labels = internal_nodes.selectExpr(
            "node AS name", "explode(array(true, false)) AS forward"
        ).select(
            struct("name", "forward").alias("node"),
            _random_rank("name", iteration).alias("label"),
        )
        labels = measure(
            _propagate_min_labels(graph.two_way(), initial_labels)
            .groupBy(col("node.name").alias("node"))
            .agg(
                struct(
                    expr("min(label.name) FILTER (WHERE node.forward) AS behind"),
                    expr("min(label.name) FILTER (WHERE NOT node.forward) AS ahead"),
                ).alias("label")
            )
            .filter("label.behind IS NOT NULL AND label.ahead IS NOT NULL")
        )
        resolved_nodes = labels.frame.filter("label.behind = label.ahead")
        component_dfs.append(
            resolved_nodes.selectExpr("node", "label.ahead AS component")
        )
        unresolved_edges = _label_edges(graph, labels).filter(
            "label = next_label AND label.behind <> label.ahead"
        )
        graph = Graph(measure_as_table(unresolved_edges.select("node", "next")))
        if not graph.stored.rows:
            return union_all(component_dfs)


def with_component_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add each component's ``name`` (its minimum node), its ``size`` and any extra aggregates."""
    summary = members.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("size"), *aggregates
    )
    return lookup_join(members, summary, ["component"])


def _trim_sources_and_sinks(graph: Graph) -> Graph:
    """Remove sources and sinks, which cannot be on a cycle, until a round drops too few edges."""
    while True:
        edges = graph.edges
        internal_nodes = measure(
            edges.select("node").intersect(edges.select("next"))
        ).join_side
        internal_edges = edges.join(internal_nodes, "node", "semi").join(
            internal_nodes.toDF("next"), "next", "semi"
        )
        previous_edge_count = graph.stored.rows
        graph = Graph(measure_as_table(internal_edges.select("node", "next")))
        if graph.stored.rows >= _TRIM_RATIO_THRESHOLD * previous_edge_count:
            return graph


def _random_rank(node_col: str, seed: int) -> Column:
    """Return a seeded pseudo-random rank for each node, with the node name as a tiebreaker."""
    node_hash = xxhash64(lit(str(seed)), node_col)
    return struct(node_hash.alias("rank"), col(node_col).alias("name"))


def _propagate_min_labels(
    graph: Graph, initial_labels: DataFrame, max_steps: int | None = None
) -> DataFrame:
    follow_edges = make_shortcut_step(graph)

    def step(frontier: DataFrame) -> DataFrame:
        return follow_edges(frontier).selectExpr("next AS node", "label")

    return propagate(initial_labels, step, "label", max_steps=max_steps)


def _label_edges(graph: Graph, labels: MeasuredFrame) -> DataFrame:
    lookup = labels.join_side
    return graph.edges.join(lookup, "node").join(
        lookup.toDF("next", "next_label"), "next"
    )


def _to_undirected_graph(edges: DataFrame) -> Graph:
    bidirectional_expr = (
        "inline(array(struct(node, next), struct(next AS node, node AS next)))"
    )
    return Graph(measure_as_table(edges.selectExpr(bidirectional_expr).distinct()))
