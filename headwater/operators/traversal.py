"""Multi-source graph traversals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    sort_array,
    struct,
    transform,
)

from headwater.operators.checkpoints import measure
from headwater.operators.graph import Graph
from headwater.operators.iteration import propagate, unroll
from headwater.operators.shortcuts import PathCost, make_shortcut_step
from headwater.operators.skew import lookup_join


def initial_frontier(names: DataFrame) -> DataFrame:
    """Return ``(origin, node, level)`` rows with each of ``names`` as its own origin at level 0."""
    # Freshly aggregated input would confine a whole pass to its few partitions, however large the
    # frontier grows. Rebalancing ensures that rows are shuffled and redistributed at every step.
    return (
        names.toDF("origin")
        .hint("rebalance")
        .selectExpr("*", "origin AS node", "0L AS level")
    )


def walk_ends(graph: Graph, names: DataFrame, max_level: int) -> DataFrame:
    """Count the ``walks`` of 1 to ``max_level`` edges by ``origin``, last ``node`` and ``level``.

    Each occurrence in ``names`` starts its own walks, and an optional ``copies`` column gives an
    edge's multiplicity. Converging walks are aggregated into one row, so the work is bounded by the
    number of origin-node pairs even though the number of walks grows exponentially.
    """

    def step(frontier: DataFrame) -> DataFrame:
        return _sum_walk_counts(_extend_walks(graph.follow(frontier)))

    return unroll(
        initial_frontier(names).selectExpr("*", "1L AS walks"), step, max_level
    )


def walk_edges(graph: Graph, names: DataFrame, max_level: int) -> DataFrame:
    """Count walks like ``walk_ends``, but by their last edge ``(via, node)``.

    An edge with a null target is included and terminates its walk.
    """

    def step(frontier: DataFrame) -> DataFrame:
        return _extend_walks(
            _sum_walk_counts(frontier).join(graph.stored.join_side, "node")
        )

    return unroll(
        initial_frontier(names).selectExpr("*", "1L AS walks"), step, max_level
    )


def acyclic_paths(graph: Graph, names: DataFrame, max_level: int) -> DataFrame:
    """List every ``path`` of 1 to ``max_level`` edges from ``names`` that visits no node twice."""

    def step(frontier: DataFrame) -> DataFrame:
        # Paths fan out within their current partitions, so rebalance after every step.
        return (
            graph.follow(frontier)
            .filter("NOT array_contains(path, next)")
            .selectExpr(
                "origin",
                "next AS node",
                "level + 1 AS level",
                "concat(path, array(next)) AS path",
            )
            .hint("rebalance")
        )

    return unroll(
        initial_frontier(names).withColumn("path", array("node")), step, max_level
    )


def shortest_levels(
    graph: Graph, start: DataFrame, max_level: int | None = None
) -> DataFrame:
    """Expand ``(origin, node, level)`` rows to all reachable nodes, each at its minimum level."""
    follow_edges = make_shortcut_step(graph)

    def step(frontier: DataFrame) -> DataFrame:
        next_frontier = follow_edges(frontier).selectExpr(
            "origin", "next AS node", "level + cost AS level"
        )
        return (
            next_frontier
            if max_level is None
            else next_frontier.filter(col("level") <= max_level)
        )

    return propagate(start, step, "level", max_steps=max_level, search="origin")


def reachable_nodes(graph: Graph, names: DataFrame) -> DataFrame:
    """Return each ``node`` that is in ``names`` or reachable from any of them."""
    start = names.toDF("node").selectExpr("true AS origin", "node", "0L AS level")
    return shortest_levels(graph, start).select("node")


def shortest_paths(graph: Graph, names: DataFrame) -> DataFrame:
    """Find one shortest ``path`` from each node in ``names`` to every node it can reach.

    Ties are broken by taking the lexicographically smallest path. Every prefix of that path is
    itself optimal, so only one path per origin and node needs to be tracked.
    """

    def concat_routes(prefix: Column, suffix: Column) -> Column:
        level = prefix["level"] + suffix["level"]
        path = concat(prefix["path"], suffix["path"])
        return struct(level.alias("level"), path.alias("path"))

    follow_edges = make_shortcut_step(
        graph, PathCost("struct(1L AS level, array(next) AS path)", concat_routes)
    )
    next_hop_cols = col("next").alias("node"), concat_routes(
        col("route"), col("cost")
    ).alias("route")

    def step(frontier: DataFrame) -> DataFrame:
        return follow_edges(frontier).select("origin", *next_hop_cols)

    start = initial_frontier(names).selectExpr(
        "origin", "node", "struct(level, array(node) AS path) route"
    )
    return propagate(start, step, "route", search="origin").select(
        "origin", "node", "route.*"
    )


def longest_path_lengths(graph: Graph) -> DataFrame:
    """Return the ``length`` of the longest path into each non-source node of a DAG."""
    follow_edges = make_shortcut_step(graph, PathCost(pick=F.max))

    def step(frontier: DataFrame) -> DataFrame:
        return follow_edges(frontier).selectExpr(
            "next AS node", "length + cost AS length"
        )

    return propagate(
        graph.edges.selectExpr("next AS node", "1L AS length"), step, "length", F.max
    )


def alternative_path_lengths(graph: Graph, max_length: int) -> DataFrame:
    """For each edge, find the ``length`` of the shortest alternative route between its endpoints.

    Such a route never revisits its origin, so it avoids the edge if and only if its first hop is to
    another node. Only edges with source out-degree and target in-degree above 1 can have one.
    """
    candidates = graph.edges
    for endpoint_col in ("node", "next"):
        branching_nodes = (
            graph.edges.groupBy(endpoint_col)
            .count()
            .filter("count > 1")
            .select(endpoint_col)
        )
        candidates = lookup_join(candidates, branching_nodes, [endpoint_col], "semi")
    candidate_pairs = measure(candidates.selectExpr("node AS origin", "next AS node"))
    indirect_routes = F.filter("routes", lambda route: route["first"] != col("node"))
    return (
        two_shortest_routes(
            graph, candidate_pairs.frame.select("origin").distinct(), max_length
        )
        .join(candidate_pairs.join_side, ["origin", "node"], "semi")
        .select("origin", "node", get(indirect_routes, 0)["length"])
        .toDF("node", "next", "length")
        .filter("length IS NOT NULL")
    )


def two_shortest_routes(graph: Graph, names: DataFrame, max_length: int) -> DataFrame:
    """Return the two shortest ``routes`` with distinct first hops per ``origin`` and ``node``.

    Each route has a ``length`` and a ``first`` hop. Only newly discovered routes are expanded.
    """

    def step(frontier: DataFrame) -> DataFrame:
        new_first_hops_sql = "filter(routes, route -> route.length = element_at(routes, -1).length).first"
        distinct_first_hops_sql = f"array_distinct(array(min(array_min({new_first_hops_sql})), max(array_max({new_first_hops_sql}))))"
        return (
            graph.follow(frontier)
            .filter("next <> origin")
            .groupBy("origin", col("next").alias("node"))
            .agg(
                expr("max(array_max(routes.length)) + 1 length"),
                expr(f"{distinct_first_hops_sql} firsts"),
            )
            .selectExpr(
                "origin",
                "node",
                "transform(firsts, f -> struct(length, f first)) routes",
            )
        )

    def select_top_two(sorted_routes: Column) -> Column:
        alternatives = F.filter(
            sorted_routes, lambda route: route["first"] != sorted_routes[0]["first"]
        )
        return concat(F.slice(sorted_routes, 1, 1), F.slice(alternatives, 1, 1))

    def merge_routes(routes: Column) -> Column:
        # Each step emits one row per origin-node pair, so the collected list stays small.
        return transform(
            array(sort_array(flatten(collect_list(routes)))), select_top_two
        )[0]

    start = graph.follow(initial_frontier(names)).selectExpr(
        "origin", "next AS node", "array(struct(1L AS length, next AS first)) AS routes"
    )
    return propagate(
        start, step, "routes", merge_routes, max_steps=max_length - 1, search="origin"
    )


def subgraph_reaching(graph: Graph, names: DataFrame, max_level: int) -> Graph:
    """Return the subgraph that can reach any node in ``names`` within ``max_level`` hops."""
    start = names.toDF("node").selectExpr("true AS origin", "node", "0L AS level")
    upstream_nodes = shortest_levels(graph.reversed(), start, max_level - 1).selectExpr(
        "node AS next"
    )
    return Graph.of(
        graph.edges.join(upstream_nodes, "next", "semi").select(graph.edges.columns)
    )


def _extend_walks(walks_with_edges: DataFrame) -> DataFrame:
    walk_count_expr = (
        "walks * copies AS walks" if "copies" in walks_with_edges.columns else "walks"
    )
    return walks_with_edges.selectExpr(
        "origin", "node AS via", "next AS node", "level + 1 AS level", walk_count_expr
    )


def _sum_walk_counts(walks: DataFrame) -> DataFrame:
    return walks.groupBy("origin", "node", "level").agg(F.sum("walks").alias("walks"))
