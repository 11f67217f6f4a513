"""Streaming jobs that consume run metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from headwater.functions.names import TEMPORARY_DATABASES, database_of
from headwater.functions.times import MICROS_PER_HOUR, micros_between, utc_hour
from headwater.lineage.edges import (
    EDGE_COLUMNS,
    extract_metadata_edges,
    filter_to_start_tables,
    explode_input_edges,
)
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.lineage.runs import (
    OBSERVED_INPUTS,
    first_output_name,
    parse_runs,
    extract_distinct_tables,
)
from headwater.operators.checkpoints import MeasuredFrame, broadcast_limit, measure
from headwater.operators.graph import Graph
from headwater.operators.rows import union_all
from headwater.operators.traversal import initial_frontier, shortest_levels
from headwater.sources.batch_tables import LogTable
from headwater.streaming.job import StreamJob


class EdgeTable(StreamJob):
    """Track the run count and the earliest and latest run start time for each lineage edge."""

    inputs = ("run_metadata",)
    schema = """
        table_name string, upstream_table_name string,
        runs bigint, first_seen timestamp, last_seen timestamp"""
    keys = EDGE_COLUMNS
    excluded = TEMPORARY_DATABASES

    def transform(self, runs: DataFrame) -> DataFrame:
        """Deduplicate runs and emit updated aggregates for the edges in each micro-batch."""
        run_columns = ("run_id", "started_at")
        parsed_runs = parse_runs(
            runs,
            *run_columns,
            table_name=first_output_name(),
            inputs=extract_distinct_tables(OBSERVED_INPUTS),
        )
        return (
            explode_input_edges(parsed_runs.dropDuplicates(["run_id"]), self.excluded)
            .groupBy(*EDGE_COLUMNS)
            .agg(
                count("*").alias("runs"),
                F.min("started_at").alias("first_seen"),
                F.max("started_at").alias("last_seen"),
            )
        )


class HourlyWrites(StreamJob):
    """Count write runs and distinct output tables per database and hour, with late runs counted separately."""

    inputs = ("run_metadata",)
    schema = """
        database_name string, hour_start timestamp,
        runs bigint, written_tables bigint, late_runs bigint"""
    keys = ("database_name", "hour_start")
    late_after_micros = 6 * MICROS_PER_HOUR

    def transform(self, runs: DataFrame) -> DataFrame:
        """Explode runs into ``(counter, identity)`` rows so one deduplication covers all counters."""

        def build_counter_entry(counter: str, id_column: str) -> Column:
            identity = col(id_column).cast("string")
            return struct(lit(counter).alias("counter"), identity.alias("identity"))

        is_late = micros_between("started_at", "landed_at") > self.late_after_micros
        counter_entries = when(
            is_late, array(build_counter_entry("late_runs", "run_id"))
        ).otherwise(
            array(
                build_counter_entry("runs", "run_id"),
                build_counter_entry("written_tables", "table_name"),
            )
        )
        writes = parse_runs(
            runs, "run_id", "started_at", "landed_at", table_name=first_output_name()
        )
        counter_rows = writes.dropna().select(
            database_of("table_name").alias("database_name"),
            utc_hour("started_at").alias("hour_start"),
            inline(counter_entries),
        )
        counters = ("runs", "written_tables", "late_runs")
        return (
            counter_rows.dropDuplicates([*self.keys, "counter", "identity"])
            .groupBy(*self.keys)
            .agg(*(count_if(col("counter") == name).alias(name) for name in counters))
        )


class UpstreamTables(StreamJob):
    """Track the tables up to ``depth`` hops upstream of each start table, with their minimum level.

    Edges are append-only, so levels can only decrease. Any new or shorter path must include a new
    edge, so each micro-batch traverses from the new edges instead of from every start table. Reads
    of stored pairs and edges are limited to the tables that the traversal visits.
    """

    inputs = ("run_metadata",)
    schema = "start_table string, upstream string, level bigint"
    keys = ("upstream", "start_table")
    excluded = TEMPORARY_DATABASES

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        start_tables: DataFrame,
        depth: int = DEFAULT_DEPTH,
    ) -> None:
        super().__init__(spark, base_dir)
        self._start_tables = start_tables
        self._depth = depth
        self._edges = LogTable(
            spark, f"{base_dir}/edges", "node string, next string", "node"
        )

    def transform(self, runs: DataFrame) -> DataFrame:
        """Return the runs unchanged; state is kept in the stored edge table."""
        return runs

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's new edges and upsert the pairs that gain a new or shorter path."""
        edges = filter_to_start_tables(
            extract_metadata_edges(batch_df, self.excluded), self._start_tables
        )
        batch_edges = measure(edges.toDF("node", "next"))
        stored_edges = self._edges.read(near=batch_edges.frame, before=batch_id)
        duplicate_edges = stored_edges.join(
            batch_edges.join_side, ["node", "next"], "semi"
        )
        new_edges = measure(
            batch_edges.frame.join(duplicate_edges, ["node", "next"], "anti")
        )
        self._edges.add(new_edges.frame, batch_id)

        frontier = measure(
            self._known_at(new_edges)
            .unionByName(initial_frontier(self._start_tables.select("table_name")))
            .filter(col("level") < self._depth)
            .join(new_edges.join_side, "node")
            .selectExpr("origin", "next AS node", "level + 1 AS level")
        )
        reachable_pairs = frontier
        if frontier.rows:
            graph = Graph.of(self._edges_beyond(frontier.frame))
            reachable_pairs = measure(
                shortest_levels(graph, frontier.frame, self._depth)
            )
        stored_pairs = self._known_at(reachable_pairs).withColumnRenamed(
            "level", "known"
        )
        updates = (
            reachable_pairs.frame.join(stored_pairs, ["origin", "node"], "left")
            .filter("origin <> node AND (known IS NULL OR level < known)")
            .selectExpr("origin AS start_table", "node AS upstream", "level")
        )
        self.table.upsert(updates, batch_id)

    def _known_at(self, nodes: MeasuredFrame) -> DataFrame:
        """Return the stored ``(origin, node, level)`` rows whose ``node`` appears in ``nodes``."""
        upstream_keys = nodes.join_side.selectExpr("node AS upstream")
        stored_pairs = self.table.read(near=nodes.frame.selectExpr("node AS upstream"))
        return stored_pairs.join(upstream_keys, "upstream", "semi").selectExpr(
            "start_table AS origin", "upstream AS node", "level"
        )

    def _edges_beyond(self, start_nodes: DataFrame) -> DataFrame:
        """Return the edges reachable from ``start_nodes``, or all edges if small enough to broadcast."""
        if self._edges.size_bytes() <= broadcast_limit(self.spark):
            return self._edges.read()
        edges_by_level = []
        visited = []
        nodes = start_nodes.select("node")
        for _ in range(self._depth):
            frontier = measure(nodes.distinct())
            if not frontier.rows:
                break
            outgoing_edges = self._edges.read(near=frontier.frame).join(
                frontier.join_side, "node", "semi"
            )
            edges_by_level.append(measure(outgoing_edges).frame)
            visited.append(frontier.frame)
            nodes = (
                edges_by_level[-1]
                .selectExpr("next AS node")
                .join(union_all(visited), "node", "anti")
            )
        return union_all(edges_by_level)
