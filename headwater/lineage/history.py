"""Analyze lineage over time: run provenance, stale reads, rerun plans and input drift."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    exists,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from headwater.functions.names import TEMPORARY_DATABASES, database_of, lowercase_names
from headwater.functions.times import MICROS_PER_SECOND, micros_between
from headwater.lineage.edges import EDGE_COLUMNS, explode_input_edges
from headwater.lineage.reach import deduplicate_start_tables
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.lineage.runs import (
    OBSERVED_INPUTS,
    OBSERVED_OUTPUTS,
    parse_distinct_runs,
    first_output_name,
    is_complete,
    extract_names,
    parse_runs,
    extract_distinct_tables,
    tag_table_names,
)
from headwater.operators.checkpoints import checkpoint
from headwater.operators.graph import Graph
from headwater.operators.latest import get_latest_records
from headwater.operators.sequences import as_of_join, with_previous
from headwater.operators.traversal import (
    longest_path_lengths,
    initial_frontier,
    reachable_nodes,
    shortest_levels,
)

_RUN_ORDER = ("started_at", "run_id")


def trace_provenance(
    runs: DataFrame, start_tables: DataFrame, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Trace the runs that produced the current data in each start table.

    Level 0 is the table's latest write. For each table that a run reads but does not write, its
    upstream run is the latest run that wrote the table and started earlier.
    """
    timestamped_runs = _get_timestamped_runs(runs)
    run_dependencies = _join_reads_to_last_write(timestamped_runs).select(
        "run_id", "match.run_id"
    )
    last_writes = get_latest_records(
        _explode_writes(timestamped_runs), ["table_name"], _RUN_ORDER
    )
    frontier = last_writes.join(start_tables, "table_name", "semi").selectExpr(
        "table_name AS origin", "run_id AS node", "0L AS level"
    )
    levels = shortest_levels(Graph.of(run_dependencies), checkpoint(frontier), depth)
    return (
        levels.toDF("start_table", "run_id", "level")
        .join(timestamped_runs, "run_id")
        .select("start_table", "run_id", "level", "pipeline_name", "started_at")
    )


def find_stale_reads(
    runs: DataFrame, max_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find reads that occurred more than ``max_age`` after the table's latest preceding write."""
    age_micros = micros_between("match.started_at", "started_at")
    reads = _join_reads_to_last_write(_get_timestamped_runs(runs))
    return reads.filter(age_micros > max_age // timedelta.resolution).select(
        "run_id",
        "table_name",
        col("match.started_at").alias("last_written"),
        floor(age_micros / MICROS_PER_SECOND).alias("age_seconds"),
    )


def build_rerun_plan(
    runs: DataFrame, database: str, start: datetime, end: datetime
) -> DataFrame:
    """Find the runs affected by an incident in ``database`` during ``[start, end)``.

    A run is ``direct`` if it read the database in that interval. Its downstream runs are also
    affected (see ``trace_provenance``). A run's ``wave`` follows those of all its affected upstream
    runs. ``tables_still_wrong`` counts its output tables that no later run has written.
    """
    # Upstream runs start before their readers, so runs before the incident can be skipped.
    timestamped_runs = _get_timestamped_runs(runs.filter(col("started_at") >= start))
    reads_database = exists("reads", lambda name: database_of(name) == database.lower())
    flagged_runs = timestamped_runs.withColumn(
        "direct", reads_database & (col("started_at") < end)
    )
    downstream_graph = Graph.of(
        _join_reads_to_last_write(timestamped_runs).select("match.run_id", "run_id")
    )
    affected_runs = reachable_nodes(
        downstream_graph, flagged_runs.filter("direct").select("run_id")
    )
    waves = longest_path_lengths(
        Graph.of(downstream_graph.edges.join(affected_runs, "node", "semi").distinct())
    )
    last_write_counts = (
        get_latest_records(
            _explode_writes(timestamped_runs), ["table_name"], _RUN_ORDER
        )
        .groupBy("run_id")
        .count()
    )
    return (
        flagged_runs.select("run_id", "pipeline_name", "started_at", "direct")
        .join(affected_runs.toDF("run_id"), "run_id", "semi")
        .join(waves.toDF("run_id", "wave"), "run_id", "left")
        .join(last_write_counts.toDF("run_id", "tables_still_wrong"), "run_id", "left")
        .fillna(0, ["wave", "tables_still_wrong"])
    )


def detect_input_changes(runs: DataFrame) -> DataFrame:
    """List the input tables added or removed between consecutive runs of a pipeline.

    Runs with missing or partly unparseable inputs are skipped to avoid false positives.
    """
    valid_runs = runs.dropna(subset=["pipeline_name", "started_at"])
    complete_runs = (
        parse_distinct_runs(
            valid_runs,
            "pipeline_name",
            "started_at",
            names=extract_names(OBSERVED_INPUTS),
        )
        .filter(is_complete("names"))
        .select("pipeline_name", *_RUN_ORDER, lowercase_names("names").alias("inputs"))
    )
    changes = concat(
        tag_table_names(array_except("inputs", "previous.inputs"), change=lit("ADDED")),
        tag_table_names(
            array_except("previous.inputs", "inputs"), change=lit("REMOVED")
        ),
    )
    return (
        with_previous(complete_runs, "pipeline_name", _RUN_ORDER, ["inputs"])
        .select("*", col("previous.run_id").alias("previous_run_id"), inline(changes))
        .select("run_id", "table_name", "pipeline_name", "previous_run_id", "change")
    )


def upstream_drift(
    runs: DataFrame,
    start_tables: DataFrame,
    cutoff: datetime,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Compare each start table's upstreams in runs started before and at or after ``cutoff``.

    ``change`` is GAINED, LOST or MOVED (to another level). Runs without a start time are excluded.
    """
    runs_with_period = runs.withColumn("is_later", col("started_at") >= cutoff).dropna(
        subset="is_later"
    )
    parsed_runs = parse_runs(
        runs_with_period,
        "is_later",
        table_name=first_output_name(),
        inputs=extract_names(OBSERVED_INPUTS),
    )
    edges = explode_input_edges(parsed_runs, TEMPORARY_DATABASES).distinct()

    # Include the period in the node key so that one traversal covers both periods.
    def build_node_key(column_name: str) -> Column:
        return struct(col(column_name).alias("name"), "is_later")

    start_nodes = deduplicate_start_tables(start_tables).withColumn(
        "is_later", explode(lit([False, True]))
    )
    graph = Graph.of(edges.select(*map(build_node_key, EDGE_COLUMNS)))
    levels = shortest_levels(
        graph, initial_frontier(start_nodes.select(build_node_key("table_name"))), depth
    )
    is_later = col("node.is_later")
    level = col("level")
    old_level = F.min(when(~is_later, level))
    new_level = F.min(when(is_later, level))
    change = (
        when(old_level.isNull(), "GAINED")
        .when(new_level.isNull(), "LOST")
        .when(old_level != new_level, "MOVED")
    )
    return (
        levels.withColumns(
            {"start_table": col("origin.name"), "upstream": col("node.name")}
        )
        .groupBy("start_table", "upstream")
        .agg(
            change.alias("change"),
            old_level.alias("old_level"),
            new_level.alias("new_level"),
        )
        .filter("change IS NOT NULL")
    )


def _get_timestamped_runs(runs: DataFrame) -> DataFrame:
    timestamped_runs = runs.filter("started_at IS NOT NULL")
    return checkpoint(
        parse_distinct_runs(
            timestamped_runs,
            "pipeline_name",
            "started_at",
            reads=extract_distinct_tables(OBSERVED_INPUTS),
            writes=extract_distinct_tables(OBSERVED_OUTPUTS),
        )
    )


def _explode_writes(timestamped_runs: DataFrame) -> DataFrame:
    return timestamped_runs.select(explode("writes").alias("table_name"), *_RUN_ORDER)


def _join_reads_to_last_write(timestamped_runs: DataFrame) -> DataFrame:
    read_only_table = explode(array_except("reads", "writes")).alias("table_name")
    reads = timestamped_runs.select(read_only_table, *_RUN_ORDER)
    joined_reads = as_of_join(
        reads,
        _explode_writes(timestamped_runs),
        "table_name",
        "started_at",
        "started_at",
        inclusive=False,
    )
    return joined_reads.filter("match IS NOT NULL")
