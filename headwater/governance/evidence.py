"""Audit job that links each lineage report edge to a supporting run and configuration."""

from pyspark.sql import DataFrame

from headwater.configs.documents import usable_fetches, with_bodies
from headwater.configs.export import save_documents
from headwater.configs.responses import FETCH_ORDER
from headwater.functions.names import TEMPORARY_DATABASES
from headwater.lineage.edges import (
    EDGE_COLUMNS,
    filter_to_start_tables,
    explode_input_edges,
)
from headwater.lineage.reach import compute_min_levels
from headwater.lineage.report import DEFAULT_DEPTH
from headwater.lineage.runs import (
    OBSERVED_INPUTS,
    first_output_name,
    parse_runs,
    extract_distinct_tables,
)
from headwater.operators.checkpoints import checkpoint
from headwater.operators.graph import Graph
from headwater.operators.latest import get_latest_records
from headwater.operators.sequences import as_of_join
from headwater.operators.skew import salted_join
from headwater.sources.csv_files import CSV_DIALECT

_RUN_ORDER = ("started_at", "run_id")


def build_evidence_pack(
    runs: DataFrame,
    start_tables: DataFrame,
    fetches: DataFrame,
    output_folder: str,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Export the latest run per report edge and pipeline, with the config document as of that run.

    Each referenced document is saved as ``documents/<fetch_id>.json``. The rows are then written as
    CSV to a new ``index`` folder, so the index never references a missing file.
    """
    latest_edge_runs = checkpoint(_get_latest_edge_runs(runs, start_tables, fetches))
    graph = Graph.of(latest_edge_runs.select(*EDGE_COLUMNS).distinct())
    reachable_tables = compute_min_levels(
        graph, start_tables, max(depth - 1, 0)
    ).selectExpr("origin AS start_table", "node AS table_name", "level + 1 AS level")
    evidence = checkpoint(
        salted_join(reachable_tables, latest_edge_runs, ["table_name"]).selectExpr(
            "start_table",
            "table_name",
            "upstream_table_name AS upstream",
            "pipeline_name",
            "level",
            "run_id",
            "started_at",
            "fetch_id",
        )
    )
    referenced_fetches = with_bodies(evidence.select("fetch_id").distinct(), fetches)
    documents = referenced_fetches.selectExpr("string(fetch_id) AS name", "body")
    checkpoint(
        save_documents(documents, f"{output_folder}/documents", "name").select("file")
    )
    evidence.write.options(timeZone="UTC", **CSV_DIALECT).csv(f"{output_folder}/index")
    return evidence


def _get_latest_edge_runs(
    runs: DataFrame, start_tables: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the latest run per edge and pipeline, with the ``fetch_id`` as of its start time."""
    parsed_runs = parse_runs(
        runs,
        "pipeline_name",
        *_RUN_ORDER,
        table_name=first_output_name(),
        inputs=extract_distinct_tables(OBSERVED_INPUTS),
    )
    run_edges = explode_input_edges(parsed_runs, TEMPORARY_DATABASES)
    latest_runs = filter_to_start_tables(
        get_latest_records(run_edges, [*EDGE_COLUMNS, "pipeline_name"], _RUN_ORDER),
        start_tables,
    )
    documents = usable_fetches(fetches).select("pipeline_name", *FETCH_ORDER).distinct()
    matched = as_of_join(
        latest_runs,
        documents,
        "pipeline_name",
        "started_at",
        "fetched_at",
        inclusive=True,
    )
    return matched.select(*latest_runs.columns, "match.fetch_id")
