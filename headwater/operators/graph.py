"""A directed graph backed by a materialized edge list."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from headwater.operators.checkpoints import MeasuredFrame, measure


@dataclass(frozen=True)
class Graph:
    """Edges from ``node`` to ``next``, materialized once and joined at every step of a search.

    A graph whose measured size is small is broadcast. A large one is shuffled together with the
    frontier, so adaptive query execution can split a high-degree node's partition across tasks.
    """

    stored: MeasuredFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Materialize a graph from ``(source, target, ...)`` edges, keeping any extra columns."""
        return cls(measure(edges.toDF("node", "next", *edges.columns[2:])))

    @property
    def edges(self) -> DataFrame:
        """The materialized edges."""
        return self.stored.frame

    def nodes(self) -> DataFrame:
        """Return each distinct ``node`` that occurs in an edge."""
        return self.edges.selectExpr("explode(array(node, next)) AS node").distinct()

    def reversed(self) -> Self:
        """Return the graph with every edge reversed."""
        reversed_edges = self.edges.toDF(
            "next", "node", *self.edges.columns[2:]
        ).select(self.edges.columns)
        return type(self)(replace(self.stored, frame=reversed_edges))

    def two_way(self) -> Self:
        """Return the disjoint union of the graph and its reverse, so one search covers both.

        Each node is a struct of its ``name`` and a ``forward`` flag that identifies the direction.
        """

        def orient_edges(
            forward_sql: str, source_col: str, target_col: str
        ) -> DataFrame:
            return self.edges.selectExpr(
                f"struct({source_col} AS name, {forward_sql} AS forward) AS node",
                f"struct({target_col} AS name, {forward_sql} AS forward) AS next",
            )

        combined_edges = orient_edges("true", "node", "next").unionByName(
            orient_edges("false", "next", "node")
        )
        return type(self).of(combined_edges)

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Join each row of ``frontier`` with the outgoing edges of its ``node``."""
        return frontier.join(self._onward, "node")

    @cached_property
    def _onward(self) -> DataFrame:
        # Filter explicitly: Catalyst would infer this in only some copies of a step's subplan,
        # then execute each copy instead of reusing one.
        return self.stored.join_side.filter("node IS NOT NULL AND next IS NOT NULL")
