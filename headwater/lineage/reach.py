"""Find upstream and downstream tables and the paths that lead to them.

``edges`` are always distinct ``(table_name, upstream_table_name)`` pairs, from any source.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_if, expr, lower

from headwater.functions.names import TEMPORARY_DATABASES, in_databases
from headwater.lineage.edges import EDGE_COLUMNS
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.operators import traversal
from headwater.operators.graph import Graph
from headwater.operators.skew import lookup_join

PATH_SEPARATOR = " > "


def deduplicate_start_tables(start_tables: DataFrame) -> DataFrame:
    """Return the distinct, non-null start table names."""
    return start_tables.select("table_name").filter("table_name IS NOT NULL").distinct()


def compute_min_levels(
    graph: Graph, start_tables: DataFrame, depth: int | None
) -> DataFrame:
    """Return the minimum ``level`` of each ``node`` from each ``origin``, which is at level 0."""
    return traversal.shortest_levels(
        graph, traversal.initial_frontier(deduplicate_start_tables(start_tables)), depth
    )


def profile_levels(
    edges: DataFrame, start_tables: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Count walks, reached tables and newly reached tables per start table and level."""
    endpoints = traversal.walk_ends(
        Graph.of(edges), deduplicate_start_tables(start_tables), depth
    )
    # Each table pair has at most one row per level, so window partitions stay small.
    first_level = F.min("level").over(Window.partitionBy("origin", "node"))
    return (
        endpoints.withColumn(
            "is_new", (col("level") == first_level) & expr("node <> origin")
        )
        .groupBy(col("origin").alias("start_table"), "level")
        .agg(
            F.sum("walks").alias("walks"),
            count("*").alias("reached_tables"),
            count_if("is_new").alias("new_tables"),
        )
    )


def find_acyclic_paths(
    edges: DataFrame, start_tables: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """List all acyclic upstream paths of up to ``depth`` edges from each start table."""
    paths = traversal.acyclic_paths(
        Graph.of(edges), deduplicate_start_tables(start_tables), depth
    )
    return _format_paths(paths, "upstream")


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each table with every other table it transitively reads, at the minimum ``level``."""
    graph = Graph.of(edges)
    direct_upstreams = graph.edges.selectExpr(
        "node AS origin", "next AS node", "1L AS level"
    )
    levels = traversal.shortest_levels(graph, direct_upstreams)
    return levels.filter("origin <> node").toDF("table_name", "upstream", "level")


def find_upstream_tables(
    edges: DataFrame, start_tables: DataFrame, depth: int | None = DEFAULT_DEPTH
) -> DataFrame:
    """Pair every start table with the other tables within ``depth`` edges upstream."""
    levels = compute_min_levels(Graph.of(edges), start_tables, depth)
    return levels.filter("level > 0").toDF("start_table", "upstream", "level")


def normalize_case(df: DataFrame) -> DataFrame:
    """Lowercase every column of an edge or start table DataFrame and deduplicate the rows."""
    return df.select(*(lower(name).alias(name) for name in df.columns)).distinct()


def find_downstream_tables(
    edges: DataFrame, start_tables: DataFrame, depth: int | None = DEFAULT_DEPTH
) -> DataFrame:
    """Pair every start table with the other tables within ``depth`` edges downstream."""
    levels = compute_min_levels(Graph.of(edges).reversed(), start_tables, depth).filter(
        "level > 0"
    )
    start_flags = deduplicate_start_tables(start_tables).selectExpr(
        "table_name AS node", "true AS listed"
    )
    return lookup_join(levels, start_flags, ["node"], "left").selectExpr(
        "origin AS start_table",
        "node AS affected_table",
        "level",
        "listed IS NOT NULL AS is_start",
    )


def find_root_sources(edges: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Return a shortest path from each start table to each upstream table that has no inputs."""
    graph = Graph.of(edges)
    paths = traversal.shortest_paths(
        graph, deduplicate_start_tables(start_tables)
    ).filter("level > 0")
    non_root_nodes = graph.edges.select("node").distinct()
    return _format_paths(
        lookup_join(paths, non_root_nodes, ["node"], "anti"), "root_source"
    )


def collapse_temporary_tables(
    edges: DataFrame, temporary_databases: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Collapse paths through temporary tables; ``hidden_tables`` is the minimum number skipped."""
    is_temporary = in_databases("node", temporary_databases)
    graph_edges = Graph.of(edges).edges
    frontier = graph_edges.filter(~is_temporary).selectExpr(
        "node AS origin", "next AS node", "0L AS level"
    )
    levels = traversal.shortest_levels(
        Graph.of(graph_edges.filter(is_temporary)), frontier
    )
    return (
        levels.filter("origin <> node")
        .filter(~is_temporary)
        .toDF(*EDGE_COLUMNS, "hidden_tables")
    )


def _format_paths(paths: DataFrame, endpoint_column: str) -> DataFrame:
    formatted_path = array_join("path", PATH_SEPARATOR)
    return paths.select("origin", "node", "level", formatted_path).toDF(
        "start_table", endpoint_column, "level", "path"
    )
