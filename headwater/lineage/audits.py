"""Data quality checks for extracted lineage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    trim,
    when,
)

from headwater.functions import json_values
from headwater.functions.names import (
    DATASET_REFERENCE_SCHEMA,
    TEMPORARY_DATABASES,
    dataset_name,
    lowercase_names,
)
from headwater.functions.times import utc_date
from headwater.lineage.edges import (
    EDGE_COLUMNS,
    is_edge,
    filter_to_start_tables,
    extract_run_edges,
)
from headwater.lineage.reach import deduplicate_start_tables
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
from headwater.operators.checkpoints import checkpoint
from headwater.operators.rows import with_columns_evaluated_once
from headwater.operators.skew import lookup_join

_REFERENCE_ROLES = {
    OBSERVED_OUTPUTS: "OBSERVED_OUTPUT",
    OBSERVED_INPUTS: "OBSERVED_INPUT",
    DECLARED: "DECLARED_OUTPUT",
}


def find_invalid_references(runs: DataFrame) -> DataFrame:
    """Return each dataset reference with no parsable name, with its role, index and reason."""

    def filter_invalid(column_name: str) -> Column:
        role = lit(_REFERENCE_ROLES[column_name]).alias("role")
        indexed = transform(
            column_name,
            lambda raw, index: struct(
                role, index.alias("element_index"), raw.alias("raw")
            ),
        )
        invalid = F.filter(
            indexed, lambda element: dataset_name(element["raw"]).isNull()
        )
        return coalesce(invalid, array())

    raw = col("raw")
    reason = (
        when(raw.isNull(), "NULL_ELEMENT")
        .when(
            json_values.parse(raw, DATASET_REFERENCE_SCHEMA).isNull(), "NOT_JSON_OBJECT"
        )
        .otherwise("NO_NAME")
    )
    invalid_references = runs.select(
        "run_id", inline(concat(*map(filter_invalid, _REFERENCE_ROLES)))
    ).distinct()
    return invalid_references.select(
        "run_id", "role", "element_index", reason.alias("reason"), "raw"
    )


def count_extraction_outcomes(
    runs: DataFrame,
    start_tables: DataFrame,
    excluded_databases: Sequence[str] = TEMPORARY_DATABASES,
) -> DataFrame:
    """Count runs by landing date and outcome: produced a lineage edge, or the reason for none."""
    output = col("output")
    outcome_if_listed = (
        when(isnull(OBSERVED_OUTPUTS) & isnull(DECLARED), "NO_OUTPUTS")
        .when(isnull(OBSERVED_OUTPUTS), "DECLARED_ONLY")
        .when(output.isNull(), "NO_OUTPUT_NAME")
        .when(size("inputs") == 0, "NO_INPUT_NAME")
        .when(
            exists("inputs", lambda name: is_edge(output, name, excluded_databases)),
            "USED",
        )
        .otherwise("ALL_EXCLUDED")
    )
    counts_by_table = (
        with_columns_evaluated_once(
            runs,
            output=first_output_name(),
            inputs=extract_distinct_tables(OBSERVED_INPUTS),
        )
        .groupBy(
            utc_date("landed_at").alias("landed_date"),
            lower(output).alias("table_name"),
            outcome_if_listed.alias("outcome"),
        )
        .agg(count_distinct("run_id").alias("runs"), count("*").alias("source_rows"))
    )
    listed_tables = deduplicate_start_tables(start_tables).withColumn(
        "listed", lit(True)
    )
    is_out_of_scope = isnotnull("table_name") & isnull("listed")
    return (
        lookup_join(counts_by_table, listed_tables, ["table_name"], "left")
        .withColumn(
            "outcome", when(is_out_of_scope, "OUT_OF_SCOPE").otherwise(col("outcome"))
        )
        .groupBy("landed_date", "outcome")
        .agg(F.sum("runs").alias("runs"), F.sum("source_rows").alias("source_rows"))
    )


def check_start_table_coverage(
    runs: DataFrame,
    start_tables: DataFrame,
    excluded_databases: Sequence[str] = TEMPORARY_DATABASES,
) -> DataFrame:
    """Return whether the report covers each start table, with the reason if it does not."""
    output = col("output")
    upstream = col("upstream")
    is_lowercase = output == lower(output)
    is_reported_edge = is_lowercase & is_edge(output, upstream, excluded_databases)
    written_tables = (
        parse_runs(
            runs, output=first_output_name(), inputs=extract_names(OBSERVED_INPUTS)
        )
        .select(output, explode_outer("inputs").alias("upstream"))
        .distinct()
        .groupBy(lower(output).alias("table_name"))
        .agg(
            bool_or(is_lowercase).alias("exactly"),
            count_if(is_reported_edge).alias("upstreams"),
        )
    )
    status = (
        when(lower("table_name") != col("table_name"), "NOT_LOWER_CASE")
        .when(isnull("exactly"), "NEVER_WRITTEN")
        .when(~col("exactly"), "CASE_MISMATCH")
        .when(col("upstreams") == 0, "NO_EDGES")
        .otherwise("COVERED")
    )
    start_table_counts = start_tables.groupBy("table_name").agg(
        count("*").alias("times_listed")
    )
    return (
        start_table_counts.join(written_tables, "table_name", "left")
        .select("table_name", "times_listed", status.alias("status"), "upstreams")
        .fillna(0, ["upstreams"])
    )


def find_truncated_lineage(edges: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Find tables where the report's lineage is truncated only because they are not start tables.

    ``edges`` must cover all tables. ``listed_readers`` counts the start tables that read each such
    table, and ``hidden_upstreams`` counts its direct upstream tables.
    """
    edges = checkpoint(edges)
    reader_counts = (
        filter_to_start_tables(edges, start_tables)
        .groupBy("upstream_table_name")
        .count()
    )
    upstream_counts = edges.groupBy("table_name").agg(
        count("*").alias("hidden_upstreams")
    )
    listed_tables = start_tables.selectExpr("table_name AS entry")
    unlisted_tables = upstream_counts.join(
        listed_tables, lower("table_name") == col("entry"), "anti"
    )
    return reader_counts.toDF("table_name", "listed_readers").join(
        unlisted_tables, "table_name"
    )


def compare_declared_and_observed(runs: DataFrame) -> DataFrame:
    """Compare each pipeline's declared outputs with its observed outputs."""
    outputs = concat(
        tag_table_names(lowercase_names(extract_names(DECLARED)), declared=lit(True)),
        tag_table_names(
            lowercase_names(extract_names(OBSERVED_OUTPUTS)), declared=lit(False)
        ),
    )
    run_counts = checkpoint(
        parse_distinct_runs(
            runs.filter("pipeline_name IS NOT NULL"), "pipeline_name", outputs=outputs
        )
        .select("pipeline_name", inline("outputs"))
        .groupBy("pipeline_name", "table_name")
        .agg(
            count_if("declared").alias("declared_runs"),
            count_if(~col("declared")).alias("observed_runs"),
        )
    )
    declaring_pipelines = (
        run_counts.filter("declared_runs > 0").select("pipeline_name").distinct()
    )
    status = (
        when(col("observed_runs") == 0, "DECLARED_ONLY")
        .when(col("declared_runs") == 0, "OBSERVED_ONLY")
        .otherwise("BOTH")
    )
    return lookup_join(
        run_counts, declaring_pipelines, ["pipeline_name"], "semi"
    ).withColumn("status", status)


def reconcile_sources(
    runs: DataFrame,
    edge_export: DataFrame,
    excluded_databases: Sequence[str] = TEMPORARY_DATABASES,
) -> DataFrame:
    """Classify each edge as found in run metadata, the export or both, ignoring case and padding."""
    metadata_edges = extract_run_edges(runs, excluded=()).withColumn(
        "exported", lit(False)
    )
    export_edges = edge_export.select("tgt", "src", lit(True)).toDF(
        *EDGE_COLUMNS, "exported"
    )
    table, upstream = map(col, EDGE_COLUMNS)
    found_in = (
        when(bool_and("exported"), "EXPORT_ONLY")
        .when(bool_or("exported"), "BOTH")
        .otherwise("METADATA_ONLY")
    )
    return (
        metadata_edges.unionByName(export_edges)
        .withColumns({name: trim(lower(name)) for name in EDGE_COLUMNS})
        .filter(
            (table != "")
            & (upstream != "")
            & is_edge(table, upstream, excluded_databases)
        )
        .groupBy(*EDGE_COLUMNS)
        .agg(found_in.alias("found_in"))
    )
