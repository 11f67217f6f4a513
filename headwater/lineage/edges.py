"""Extract lineage edges ``(table_name, upstream_table_name)`` from runs and the edge export.

A run produces an edge from its first observed output to each observed input. Names are not
normalized. Self-references and reads from excluded databases are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    size,
    when,
)

from headwater.functions.names import TEMPORARY_DATABASES, distinct_names, in_databases
from headwater.lineage.runs import (
    DECLARED,
    OBSERVED_INPUTS,
    OBSERVED_OUTPUTS,
    parse_distinct_runs,
    first_output_name,
    extract_names,
    parse_runs,
    extract_distinct_tables,
    tag_table_names,
)
from headwater.operators.checkpoints import measure
from headwater.operators.rows import with_columns_evaluated_once

EDGE_COLUMNS = ("table_name", "upstream_table_name")
# Name of the temporary view that exposes a lineage job's edges to SQL queries.
EDGE_VIEW = "final_lineage"

_EVIDENCE_TYPES = ("FIRST_OUTPUT", "OTHER_OUTPUT", "DECLARED")


def is_edge(table: Column, upstream: Column, excluded: Sequence[str]) -> Column:
    """Check that the names are non-null and differ, and the upstream database is not excluded."""
    return (table != upstream) & ~in_databases(upstream, excluded)


def explode_input_edges(parsed_runs: DataFrame, excluded: Sequence[str]) -> DataFrame:
    """Explode rows with a ``table_name`` and an ``inputs`` array into one row per edge."""
    pairs = parsed_runs.withColumn("upstream_table_name", explode("inputs")).drop(
        "inputs"
    )
    return pairs.filter(is_edge(*map(col, EDGE_COLUMNS), excluded))


def extract_run_edges(
    runs: DataFrame, excluded: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Return the edges of every row in ``runs``, including duplicates."""
    parsed_runs = parse_runs(
        runs, table_name=first_output_name(), inputs=extract_names(OBSERVED_INPUTS)
    )
    return explode_input_edges(parsed_runs, excluded)


def extract_metadata_edges(
    runs: DataFrame, excluded: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Return the distinct edges of all tables."""
    return extract_run_edges(runs, excluded).distinct()


def filter_to_start_tables(df: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Keep rows whose lowercased ``table_name`` exactly matches an entry in ``start_tables``."""
    start_names = start_tables.select(col("table_name").alias("entry"))
    return df.join(start_names, lower("table_name") == col("entry"), "semi")


def extract_start_table_edges(
    runs: DataFrame,
    start_tables: DataFrame,
    excluded: Sequence[str] = TEMPORARY_DATABASES,
) -> DataFrame:
    """Return the distinct edges of the start tables.

    If ``start_tables`` is small enough to broadcast, filter first to avoid parsing the inputs of
    unrelated runs. Otherwise, filter last so that the join shuffles only distinct edges.
    """
    measured_starts = measure(start_tables)
    if not measured_starts.is_small:
        return filter_to_start_tables(
            extract_metadata_edges(runs, excluded), measured_starts.frame
        )
    filtered_runs = filter_to_start_tables(
        with_columns_evaluated_once(runs, table_name=first_output_name()),
        measured_starts.join_side,
    )
    parsed_runs = parse_runs(
        filtered_runs, "table_name", inputs=extract_names(OBSERVED_INPUTS)
    )
    return explode_input_edges(parsed_runs, excluded).distinct()


def extract_edges_with_counts(
    runs: DataFrame, excluded: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Return every edge with the number of distinct ``runs`` and ``writers`` that report it."""
    parsed_runs = parse_distinct_runs(
        runs,
        "pipeline_name",
        table_name=first_output_name(),
        inputs=extract_distinct_tables(OBSERVED_INPUTS),
    )
    return (
        explode_input_edges(parsed_runs, excluded)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("runs"), count_distinct("pipeline_name").alias("writers"))
    )


def extract_all_output_edges(
    runs: DataFrame, excluded: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Return edges from all observed outputs, falling back to declared outputs if a run has none.

    ``evidence`` is the strongest evidence type for the edge across all runs.
    """
    observed_outputs = concat(
        tag_table_names(distinct_names(F.slice("outputs", 1, 1)), ground=lit(0)),
        tag_table_names(
            distinct_names(F.slice("outputs", 2, size("outputs"))), ground=lit(1)
        ),
    )
    declared_outputs = tag_table_names(extract_distinct_tables(DECLARED), ground=lit(2))
    targets = when(exists("outputs", isnotnull), observed_outputs).otherwise(
        declared_outputs
    )
    parsed_runs = with_columns_evaluated_once(
        runs,
        outputs=extract_names(OBSERVED_OUTPUTS),
        inputs=extract_names(OBSERVED_INPUTS),
    )
    return (
        explode_input_edges(parsed_runs.select(inline(targets), "inputs"), excluded)
        .groupBy(*EDGE_COLUMNS)
        .agg(get(lit(list(_EVIDENCE_TYPES)), F.min("ground")).alias("evidence"))
    )


def export_edges(edge_export: DataFrame) -> DataFrame:
    """Deduplicate exported edges, dropping self-loops and edges with a null or empty name."""
    valid_edges = edge_export.filter("tgt <> '' AND src <> '' AND tgt <> src")
    return valid_edges.select("tgt", "src").toDF(*EDGE_COLUMNS).distinct()


def get_direct_upstreams(edge_export: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each table's direct upstreams and export row counts, keeping unmatched tables."""
    requested_tables = tables.select("table_name").distinct()
    edges = edge_export.filter("src <> ''").select("tgt", "src").toDF(*EDGE_COLUMNS)
    edge_counts = edges.groupBy(*EDGE_COLUMNS).agg(count("*").alias("export_rows"))
    # Avoid a single outer join: its inner side cannot be split if edges are skewed to one table.
    matched_edges = edge_counts.join(requested_tables, "table_name", "semi")
    unmatched_tables = requested_tables.join(
        edges.select("table_name").distinct(), "table_name", "anti"
    )
    return matched_edges.unionByName(unmatched_tables, allowMissingColumns=True).fillna(
        0, ["export_rows"]
    )
