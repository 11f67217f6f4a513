"""Plans that traverse the lineage graph or analyze its structure."""

from pyspark.sql import DataFrame, SparkSession

from headwater.lineage import reach, structure
from headwater.lineage.edges import (
    export_edges,
    extract_metadata_edges,
    extract_run_edges,
    extract_start_table_edges,
)
from headwater.lineage.report import count_upstream_walks
from headwater.operators.graph import Graph
from headwater.sources.tables import Tables, write_table
from headwater.workspace import new_scratch_path


def walk_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse the full graph ten levels upstream, counting the paths for each report row."""
    tables = Tables(spark, data_dir)
    return count_upstream_walks(
        Graph.of(extract_metadata_edges(tables["run_metadata"])), tables["start_tables"]
    )


def walk_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each start table's report size by depth, showing where it finds no new lineage."""
    tables = Tables(spark, data_dir)
    return reach.profile_levels(
        export_edges(tables["edge_export"]), tables["start_tables"]
    )


def walk_acyclic_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate all acyclic paths in the lineage report as audit evidence."""
    tables = Tables(spark, data_dir)
    start_tables = tables["start_tables"]
    return reach.find_acyclic_paths(
        extract_start_table_edges(tables["run_metadata"], start_tables), start_tables
    )


def upstream_closure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the transitive closure: each table's upstreams at any depth, with their distance."""
    closure = reach.compute_transitive_closure(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )
    return write_table(closure, output or new_scratch_path(spark, "closure"))


def upstream_closure_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each start table's upstreams within ten levels, matching names case-insensitively."""
    tables = Tables(spark, data_dir)
    edges = reach.normalize_case(extract_run_edges(tables["run_metadata"]))
    return reach.find_upstream_tables(
        edges, reach.normalize_case(tables["start_tables"])
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables up to ten levels downstream that a change to a start table would affect."""
    tables = Tables(spark, data_dir)
    return reach.find_downstream_tables(
        extract_metadata_edges(tables["run_metadata"]), tables["start_tables"]
    )


def root_source_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each start table's root sources, with a shortest path to each source."""
    tables = Tables(spark, data_dir)
    return reach.find_root_sources(
        export_edges(tables["edge_export"]), tables["start_tables"]
    )


def staging_bridged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse staging and sandbox tables while preserving the lineage through them."""
    return reach.collapse_temporary_tables(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular dependencies that cause repeated edges in the lineage report."""
    return structure.find_cycles(export_edges(Tables(spark, data_dir)["edge_export"]))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into connected components that can be migrated or audited separately."""
    tables = Tables(spark, data_dir)
    return structure.find_connected_components(
        export_edges(tables["edge_export"]), tables["start_tables"]
    )


def rebuild_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tables into topologically ordered waves for a full rebuild."""
    return structure.plan_rebuild_waves(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def table_criticality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table's criticality based on its direct and transitive dependents."""
    return structure.score_criticality(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def approx_reach_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's upstream and downstream counts without materializing the closure."""
    return structure.estimate_reachable_counts(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges implied by a longer path, which can be omitted from diagrams."""
    return structure.find_redundant_edges(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def table_fan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's in- and out-degree and classify it as source, intermediate or sink."""
    return structure.profile_degrees(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )


def similar_upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table pairs with nearly identical inputs as candidates for consolidation."""
    return structure.find_similar_tables(
        export_edges(Tables(spark, data_dir)["edge_export"])
    )
