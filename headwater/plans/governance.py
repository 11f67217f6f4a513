"""Governance plans that combine lineage with pipeline configs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headwater.governance import controls, evidence, operations
from headwater.lineage.edges import export_edges
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.plans.configs import WEEK_END, WEEK_START
from headwater.sources.tables import Tables
from headwater.workspace import new_scratch_path


def sox_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pipelines that feed audited tables but are not flagged as SOX-controlled."""
    tables = Tables(spark, data_dir)
    edges = export_edges(tables["edge_export"])
    start_tables = tables["start_tables"]
    return controls.find_sox_gaps(
        edges, start_tables, tables["run_metadata"], tables["config_fetches"]
    )


def lineage_evidence_pack(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Write an evidence pack with the runs and configs supporting each lineage report edge."""
    tables = Tables(spark, data_dir)
    runs = tables["run_metadata"]
    start_tables = tables["start_tables"]
    fetches = tables["config_fetches"]
    output = output or new_scratch_path(spark, "evidence")
    return evidence.build_evidence_pack(runs, start_tables, fetches, output, depth)


def start_table_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the cores requested by runs to the start tables they feed."""
    tables = Tables(spark, data_dir)
    edges = export_edges(tables["edge_export"])
    start_tables = tables["start_tables"]
    return operations.compute_chargeback(
        edges, start_tables, tables["run_metadata"], tables["config_fetches"]
    )


def unhealthy_impact_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the start tables at risk from each unhealthy pipeline, with contacts."""
    tables = Tables(spark, data_dir)
    edges = export_edges(tables["edge_export"])
    start_tables = tables["start_tables"]
    runs = tables["run_metadata"]
    fetches = tables["config_fetches"]
    return controls.assess_unhealthy_impact(edges, start_tables, runs, fetches)


def config_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the start tables downstream of each reconfigured pipeline, for change control."""
    tables = Tables(spark, data_dir)
    edges = export_edges(tables["edge_export"])
    start_tables = tables["start_tables"]
    return controls.assess_change_impact(
        edges, start_tables, tables["run_metadata"], tables["config_fetches"]
    )


def environment_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables through which non-production data flows into production."""
    tables = Tables(spark, data_dir)
    return controls.environment_leaks(tables["run_metadata"], tables["config_fetches"])


def cross_project_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which projects consume tables that other projects produce."""
    tables = Tables(spark, data_dir)
    return controls.get_project_dependencies(
        tables["run_metadata"], tables["config_fetches"]
    )


def runs_with_config_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the owner, cluster and SOX flag known as of its start time."""
    tables = Tables(spark, data_dir)
    runs = tables["run_metadata"]
    fetches = tables["config_fetches"]
    return operations.join_settings_as_of_run(
        runs, fetches, "owner", "cluster_name", "sox"
    )


def config_run_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pipelines that run without a config, never run, or run while disabled."""
    tables = Tables(spark, data_dir)
    return operations.find_run_mismatches(
        tables["run_metadata"], tables["config_fetches"]
    )


def abandoned_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are still read by active pipelines but have no enabled writer."""
    tables = Tables(spark, data_dir)
    return operations.abandoned_inputs(tables["run_metadata"], tables["config_fetches"])


def missed_firings(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Find scheduled trigger times in a period with no run in the following 30 minutes."""
    tables = Tables(spark, data_dir)
    return operations.missed_firings(
        tables["run_metadata"], tables["config_fetches"], start, end
    )
