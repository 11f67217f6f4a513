"""Compliance checks and impact analysis for pipelines upstream of the audited start tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from headwater.configs.changes import count_changes
from headwater.configs.documents import get_latest_settings
from headwater.configs.responses import DEFAULT_ENVIRONMENT
from headwater.lineage.reach import compute_min_levels
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.lineage.runs import get_pipeline_accesses, get_table_writers
from headwater.operators.checkpoints import checkpoint
from headwater.operators.graph import Graph
from headwater.operators.skew import lookup_join, salted_join
from headwater.operators.traversal import subgraph_reaching, shortest_levels


def find_sox_gaps(
    edges: DataFrame,
    start_tables: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Find pipelines that write start tables or their upstream tables but are not flagged as SOX.

    Unflagged writers are identified first, so only edges leading to their tables are traversed.
    """
    reason = when(isnull("fetch_id"), "NO_DOCUMENT").otherwise("NOT_FLAGGED")
    sox_flags = get_latest_settings(fetches, "sox")
    unflagged_writers = checkpoint(
        lookup_join(get_table_writers(runs), sox_flags, ["pipeline_name"], "left")
        .filter("sox IS NOT TRUE")
        .select("table_name", "pipeline_name", reason.alias("reason"))
    )
    graph = subgraph_reaching(
        Graph.of(edges), unflagged_writers.select("table_name"), depth
    )
    in_scope_tables = (
        compute_min_levels(graph, start_tables, depth)
        .groupBy(col("node").alias("table_name"))
        .agg(count("*").alias("start_count"), F.min("level").alias("level"))
    )
    return lookup_join(unflagged_writers, in_scope_tables, ["table_name"])


def assess_unhealthy_impact(
    edges: DataFrame,
    start_tables: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """List the start tables downstream of each unhealthy pipeline, with its contact email."""
    email_columns = ("error_email", "email", "owner_email")
    contact = coalesce(*(nullif(name, lit("")) for name in email_columns)).alias(
        "contact"
    )
    unhealthy_pipelines = get_latest_settings(fetches, "health", *email_columns).filter(
        "health = 'UNHEALTHY'"
    )
    contacts = unhealthy_pipelines.select("pipeline_name", contact)
    return _join_downstream_start_tables(contacts, edges, start_tables, runs, depth)


def assess_change_impact(
    edges: DataFrame,
    start_tables: DataFrame,
    runs: DataFrame,
    fetches: DataFrame,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """List the start tables downstream of each reconfigured pipeline, with its change count."""
    changed_pipelines = count_changes(fetches).filter("changes > 0")
    return _join_downstream_start_tables(
        changed_pipelines, edges, start_tables, runs, depth
    )


def environment_leaks(
    runs: DataFrame, fetches: DataFrame, production_env: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Find tables read by production pipelines and written by non-production pipelines.

    Pipelines with an unknown environment are ignored.
    """
    environments = get_latest_settings(fetches, "environment").filter(
        "environment IS NOT NULL"
    )
    is_production = col("environment") == production_env
    is_write = col("writes")
    return (
        lookup_join(get_pipeline_accesses(runs), environments, ["pipeline_name"])
        .groupBy("table_name")
        .agg(
            count_if(is_production & ~is_write).alias("production_readers"),
            count_if(is_production & is_write).alias("production_writers"),
            count_if(~is_production & is_write).alias("outside_writers"),
            F.min(when(~is_production & is_write, col("pipeline_name"))).alias(
                "first_outside_writer"
            ),
        )
        .filter("production_readers > 0 AND outside_writers > 0")
    )


def get_project_dependencies(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return cross-project dependencies, where one project reads tables written by another."""
    projects = get_latest_settings(fetches, "project_asset_id").filter(
        "project_asset_id IS NOT NULL"
    )
    accesses = checkpoint(
        lookup_join(get_pipeline_accesses(runs), projects, ["pipeline_name"])
    )
    readers = accesses.filter("NOT writes").selectExpr(
        "table_name", "project_asset_id AS reader_project", "pipeline_name"
    )
    writers = accesses.filter("writes").selectExpr(
        "table_name", "project_asset_id AS writer_project"
    )
    return (
        salted_join(readers, writers.distinct(), ["table_name"])
        .filter("reader_project <> writer_project")
        .groupBy("reader_project", "writer_project")
        .agg(
            count_distinct("table_name").alias("shared_tables"),
            count_distinct("pipeline_name").alias("readers"),
        )
    )


def _join_downstream_start_tables(
    pipelines: DataFrame,
    edges: DataFrame,
    start_tables: DataFrame,
    runs: DataFrame,
    depth: int,
) -> DataFrame:
    """Join each pipeline to every ``start_table`` among or downstream of its outputs."""
    # Only a few pipelines are involved, so traverse from them rather than from the start tables.
    detail_columns = [name for name in pipelines.columns if name != "pipeline_name"]
    seed_nodes = lookup_join(
        get_table_writers(runs), pipelines, ["pipeline_name"]
    ).select(
        struct(pipelines.columns).alias("origin"),
        col("table_name").alias("node"),
        lit(0).cast("bigint").alias("level"),
    )
    return (
        shortest_levels(Graph.of(edges).reversed(), checkpoint(seed_nodes), depth)
        .join(start_tables.selectExpr("table_name AS node"), "node", "semi")
        .selectExpr("origin.*", "node AS start_table", "level")
        .select("pipeline_name", "start_table", "level", *detail_columns)
    )
