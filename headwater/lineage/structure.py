"""Analyze lineage graph structure: cycles, components, build order, centrality and similarity.

``edges`` are always distinct ``(table_name, upstream_table_name)`` pairs with no self-loops.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from headwater.lineage.edges import EDGE_COLUMNS
from headwater.lineage.reach import deduplicate_start_tables
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.operators import centrality, components, traversal
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.graph import Graph
from headwater.operators.similarity import find_similar_sets
from headwater.operators.skew import lookup_join


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return tables in cycles, with the name and size of their strongly connected component."""
    return _find_cycle_members(Graph.of(edges)).toDF(
        "table_name", "cycle_name", "cycle_size"
    )


def find_connected_components(edges: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Assign each table to its weakly connected component."""
    start_flags = deduplicate_start_tables(start_tables).selectExpr(
        "table_name AS node", "true AS listed"
    )
    members = components.connected_components(edges).join(start_flags, "node", "left")
    totals = components.with_component_totals(
        members, count("listed").alias("start_count")
    )
    return totals.selectExpr(
        "node AS table_name",
        "name AS component_name",
        "size AS component_size",
        "start_count",
    )


def plan_rebuild_waves(edges: DataFrame) -> DataFrame:
    """Assign each table the earliest ``wave`` after its upstreams; a cycle rebuilds as a group."""
    graph = Graph.of(edges)
    cycle_members = measure(_find_cycle_members(graph).select("node", "name")).join_side
    condensed_edges = (
        graph.edges.join(cycle_members, "node", "left")
        .join(cycle_members.toDF("next", "next_name"), "next", "left")
        .selectExpr(
            "coalesce(next_name, next) AS upstream", "coalesce(name, node) AS reader"
        )
        .filter("upstream <> reader")
    )
    waves = traversal.longest_path_lengths(Graph.of(condensed_edges)).toDF(
        "group_name", "wave"
    )
    return (
        graph.nodes()
        .join(cycle_members, "node", "left")
        .selectExpr("node AS table_name", "coalesce(name, node) AS group_name")
        .join(waves, "group_name", "left")
        .selectExpr("table_name", "group_name", "coalesce(wave, 0) AS wave")
    )


def score_criticality(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each table's criticality with PageRank, propagating rank from readers to upstreams."""
    return centrality.page_rank(edges, iterations, damping).toDF("table_name", "score")


def estimate_reachable_counts(edges: DataFrame) -> DataFrame:
    """Estimate the number of other tables upstream and downstream of each table, at any depth."""
    reachable_counts = centrality.reach_sizes(Graph.of(edges))
    return reachable_counts.toDF("table_name", "upstream_size", "downstream_size")


def find_redundant_edges(
    edges: DataFrame, max_length: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return transitively redundant edges with the length of their shortest alternative path."""
    return traversal.alternative_path_lengths(Graph.of(edges), max_length).toDF(
        *EDGE_COLUMNS, "other_length"
    )


def profile_degrees(edges: DataFrame) -> DataFrame:
    """Count each table's upstreams and readers, classify its role and rank it by reader count."""
    endpoints = edges.select(
        posexplode(array(*EDGE_COLUMNS)).alias("end", "table_name")
    )
    degrees = checkpoint(
        endpoints.groupBy("table_name").agg(
            count_if(col("end") == 0).alias("upstreams"),
            count_if(col("end") == 1).alias("readers"),
        )
    )
    # The unpartitioned window ranks only distinct reader counts. Their sum cannot exceed the edge
    # count, so even a billion edges produce fewer than 45,000 rows.
    higher_counts_window = Window.orderBy(desc("readers")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = 1 + coalesce(F.sum("count").over(higher_counts_window), lit(0))
    ranks = (
        degrees.groupBy("readers").count().select("readers", rank.alias("reader_rank"))
    )
    role = (
        when(col("upstreams") == 0, "SOURCE")
        .when(col("readers") == 0, "END_PRODUCT")
        .otherwise("INTERMEDIATE")
    )
    return lookup_join(degrees, ranks, ["readers"]).select(
        "table_name", "upstreams", "readers", role.alias("role"), "reader_rank"
    )


def find_similar_tables(
    edges: DataFrame, threshold: float = 0.7, min_upstreams: int = 3
) -> DataFrame:
    """Return table pairs whose upstream sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(edges, threshold, min_upstreams)
    return pairs.toDF("table_a", "table_b", "shared_upstreams", "similarity")


def _find_cycle_members(graph: Graph) -> DataFrame:
    members = components.with_component_totals(
        components.strongly_connected_components(graph)
    )
    return members.filter("size > 1").select("node", "name", "size")
