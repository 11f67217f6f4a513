"""Plans that extract, report and validate lineage from run metadata."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from headwater.lineage import (
    audits,
    datasets,
    edges,
    history,
    report,
    suggestions,
    usage,
)
from headwater.sources.csv_files import read_edge_csv, write_edge_csv
from headwater.sources.report_folder import ReportFolder
from headwater.sources.tables import Tables, write_table
from headwater.workspace import new_scratch_path

DEFAULT_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)
INCIDENT_START = datetime(2025, 3, 14, tzinfo=UTC)
INCIDENT_END = datetime(2025, 3, 15, tzinfo=UTC)


def lineage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Traverse ten levels upstream from each start table and append the report as a CSV file."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "lineage-report")
    return report.run_lineage_job(
        tables["run_metadata"], tables["start_tables"], output
    )


def lineage_report_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the lineage report from an unfiltered CSV copy of the edge export."""
    tables = Tables(spark, data_dir)
    edge_csv_path = new_scratch_path(spark, "edge-list")
    write_edge_csv(tables["edge_export"], edge_csv_path)
    output = output or new_scratch_path(spark, "lineage-report")
    return report.write_lineage_report(
        read_edge_csv(spark, edge_csv_path), tables["start_tables"], output
    )


def lineage_report_appended(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append a pre-cutoff and a full report to one folder, and count each row's occurrences.

    This also exercises restart recovery: the second run is staged without publishing, then rerun.
    """
    tables = Tables(spark, data_dir)
    runs = tables["run_metadata"]
    start_tables = tables["start_tables"]
    folder = ReportFolder(spark, output or new_scratch_path(spark, "lineage-reports"))
    runs_before_cutoff = runs.filter(col("landed_at") < cutoff)
    report.run_lineage_job(
        runs_before_cutoff, start_tables, folder.path, run_id="early"
    )
    folder.stage(
        "full",
        report.LineageReport.of(
            edges.extract_start_table_edges(runs, start_tables), start_tables
        ).ordered_rows(),
    )
    report.run_lineage_job(runs, start_tables, folder.path, run_id="full")
    report_df = folder.read()
    return report_df.groupBy(report_df.columns).agg(count("*").alias("copies"))


def edges_scoped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the start tables' direct edges and register them as the ``final_lineage`` temp view."""
    tables = Tables(spark, data_dir)
    scoped_edges = edges.extract_start_table_edges(
        tables["run_metadata"], tables["start_tables"]
    )
    stored_edges = write_table(scoped_edges, output or new_scratch_path(spark, "edges"))
    stored_edges.createOrReplaceTempView(edges.EDGE_VIEW)
    return stored_edges


def edges_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct edges of all tables, with run and pipeline counts for each edge."""
    return edges.extract_edges_with_counts(Tables(spark, data_dir)["run_metadata"])


def edges_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List edges for all outputs of each run, including those the first-output rule drops."""
    return edges.extract_all_output_edges(Tables(spark, data_dir)["run_metadata"])


def direct_upstreams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each start table's direct upstreams in the edge export."""
    tables = Tables(spark, data_dir)
    return edges.get_direct_upstreams(tables["edge_export"], tables["start_tables"])


def reference_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine dataset references skipped by extraction so they can be fixed at the source."""
    invalid_refs = audits.find_invalid_references(
        Tables(spark, data_dir)["run_metadata"]
    )
    return write_table(
        invalid_refs, output or new_scratch_path(spark, "unusable-references")
    )


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all run metadata rows by day and extraction outcome, including skip reasons."""
    tables = Tables(spark, data_dir)
    return audits.count_extraction_outcomes(
        tables["run_metadata"], tables["start_tables"]
    )


def start_table_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lineage report covers each start table, with the reason if not."""
    tables = Tables(spark, data_dir)
    return audits.check_start_table_coverage(
        tables["run_metadata"], tables["start_tables"]
    )


def report_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables where the report's lineage is truncated because they are not start tables."""
    tables = Tables(spark, data_dir)
    return audits.find_truncated_lineage(
        edges.extract_metadata_edges(tables["run_metadata"]), tables["start_tables"]
    )


def declared_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and observed outputs to find stale declarations."""
    return audits.compare_declared_and_observed(Tables(spark, data_dir)["run_metadata"])


def edge_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the edges from run metadata with the edge export."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_sources(tables["run_metadata"], tables["edge_export"])


def missing_edge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely upstreams for runs with missing or unparseable inputs."""
    tables = Tables(spark, data_dir)
    return suggestions.suggest_upstreams(tables["run_metadata"], tables["edge_export"])


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every dataset referenced in run metadata, with its database, type and usage."""
    return datasets.build_dataset_catalog(Tables(spark, data_dir)["run_metadata"])


def dataset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aliases of the same dataset across renames and case differences."""
    return datasets.group_dataset_aliases(Tables(spark, data_dir)["run_metadata"])


def run_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each start table's current data back through the runs that produced it."""
    tables = Tables(spark, data_dir)
    return history.trace_provenance(tables["run_metadata"], tables["start_tables"])


def incident_rerun_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "core_raw",
    start: datetime = INCIDENT_START,
    end: datetime = INCIDENT_END,
) -> DataFrame:
    """Write a rerun plan, ordered in waves, for a period in which a database held bad data."""
    plan = history.build_rerun_plan(
        Tables(spark, data_dir)["run_metadata"], database, start, end
    )
    return write_table(plan, output or new_scratch_path(spark, "rerun-plan"))


def stale_input_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that read a table last refreshed more than a day earlier."""
    return history.find_stale_reads(Tables(spark, data_dir)["run_metadata"])


def input_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect input tables added or removed between two runs of a pipeline."""
    return history.detect_input_changes(Tables(spark, data_dir)["run_metadata"])


def upstream_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Detect each start table's added and removed upstreams from one period to the next."""
    tables = Tables(spark, data_dir)
    return history.upstream_drift(
        tables["run_metadata"], tables["start_tables"], cutoff
    )


def unneeded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are still written although no start table depends on them."""
    tables = Tables(spark, data_dir)
    return usage.unneeded_tables(tables["run_metadata"], tables["start_tables"])


def database_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lineage to the database level, including reads from staging and sandboxes."""
    return usage.aggregate_database_flows(Tables(spark, data_dir)["run_metadata"])


def multi_writer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose lineage is ambiguous because multiple pipelines write to them."""
    return usage.multi_writer_tables(Tables(spark, data_dir)["run_metadata"])


def writer_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pipeline dependencies, with the number of tables linking each producer and consumer."""
    return usage.get_pipeline_dependencies(Tables(spark, data_dir)["run_metadata"])


def heavy_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that account for at least 0.5% of all reads."""
    return usage.find_heavily_read_tables(Tables(spark, data_dir)["run_metadata"])


def approx_database_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches and estimate distinct tables read and readers per database."""
    sketches = usage.build_usage_sketches(Tables(spark, data_dir)["run_metadata"])
    return usage.estimate_usage(
        write_table(sketches, output or new_scratch_path(spark, "usage"))
    )


def approx_refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case table refresh intervals per database."""
    return usage.estimate_refresh_intervals(Tables(spark, data_dir)["run_metadata"])
