"""Graph centrality metrics: PageRank and approximate reachability counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from headwater.operators.checkpoints import checkpoint
from headwater.operators.graph import Graph
from headwater.operators.iteration import propagate, unroll
from headwater.operators.shortcuts import make_shortcut_step
from headwater.operators.skew import lookup_join

# 2^12 registers give a 1.6% standard error and near-exact counts up to a few hundred nodes.
_SKETCH_BITS = 12


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` after exactly ``iterations`` updates.

    ``edges`` must be distinct pairs. Dangling nodes distribute their score evenly over all nodes.

    Each iteration adds a uniform teleport score to every node and propagates the rest along edges.
    It is therefore enough to propagate a unit mass from each node and weight the steps afterwards.
    This avoids a global aggregation per iteration, and nodes that no longer receive any mass drop
    out of the frontier.
    """
    edges = edges.toDF("node", "next")
    edge_weights = edges.groupBy("node").agg((damping / count("*")).alias("share"))
    graph = Graph.of(lookup_join(edges, edge_weights, ["node"]))
    total_mass = F.sum("amount").alias("amount")

    def step(frontier: DataFrame) -> DataFrame:
        contributions = graph.follow(frontier).selectExpr(
            "next AS node", "age + 1 AS age", "amount * share AS amount"
        )
        return contributions.groupBy("node", "age").agg(total_mass)

    initial_mass = checkpoint(
        graph.nodes().selectExpr("node", "0 AS age", "1D AS amount")
    )
    mass_history = initial_mass.unionByName(unroll(initial_mass, step, iterations))
    mass_by_age = dict(mass_history.groupBy("age").agg(total_mass).collect())
    node_count = mass_by_age.get(0, 1.0)

    # weights[age] is the per-node teleport score from `age` iterations ago, set so scores sum to 1.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * mass_by_age.get(age, 0.0) for age, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated) / node_count)
    score = F.sum(col("amount") * get(lit(weights), "age"))
    return mass_history.groupBy("node").agg(score.alias("score"))


def reach_sizes(graph: Graph) -> DataFrame:
    """Estimate how many other nodes each ``node`` ``reaches`` and is ``reached_by``.

    HyperLogLog sketches are propagated until convergence (HyperANF; Boldi, Rosa and Vigna, 2011).
    The state is one bounded-size sketch per node and direction; pairs are never materialised.
    """
    bidirectional = graph.two_way()
    follow_edges = make_shortcut_step(bidirectional)

    def step(frontier: DataFrame) -> DataFrame:
        return follow_edges(frontier).selectExpr("next AS node", "sketch")

    # Seed each sketch with its own node, so the node is counted whether or not it is on a cycle.
    initial_sketches = (
        bidirectional.edges.selectExpr(
            "next AS node", "explode(array(node.name, next.name)) AS name"
        )
        .groupBy("node")
        .agg(hll_sketch_agg(xxhash64("name"), _SKETCH_BITS).alias("sketch"))
    )
    sketches = propagate(
        initial_sketches, step, "sketch", hll_union_agg, gauge=hll_sketch_estimate
    )
    reachable_count = greatest(hll_sketch_estimate("sketch") - 1, lit(1))
    is_forward = col("node.forward")
    return sketches.groupBy(col("node.name").alias("node")).agg(
        F.sum(when(is_forward, 0).otherwise(reachable_count)).alias("reaches"),
        F.sum(when(is_forward, reachable_count).otherwise(0)).alias("reached_by"),
    )
