"""Infer upstream tables for runs with missing or unparseable inputs.

Candidates come from three sources of evidence: the table's other runs, the edge export, and
upstreams common in the same database. The hit rate of each combination of evidence is estimated
by leave-one-out validation on runs with complete inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from headwater.functions.names import database_of, lowercase_names
from headwater.lineage.edges import EDGE_COLUMNS, export_edges
from headwater.lineage.runs import (
    OBSERVED_INPUTS,
    parse_distinct_runs,
    first_output_name,
    is_complete,
    extract_names,
)
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.skew import lookup_join, salted_join

_NUM_RATIO_BUCKETS = 4
_EVIDENCE_COLUMNS = ["history", "exported", "custom"]


def suggest_upstreams(
    runs: DataFrame,
    edge_export: DataFrame,
    min_probability: float = 0.5,
    min_reader_ratio: float = 0.25,
) -> DataFrame:
    """Suggest lowercased upstreams that a table's incomplete runs likely read but did not report.

    ``affected_runs`` counts the incomplete runs missing the upstream, ``probability`` is the
    chance that such a run read it, and ``is_new_edge`` is true if no run reports the edge.
    An upstream is common in a database if at least ``min_reader_ratio`` of its tables read it.
    """
    candidates = checkpoint(_candidates(runs, edge_export, min_reader_ratio))
    hit_rates = measure(_estimate_hit_rates(candidates))
    # Incomplete runs missing the upstream are the prediction targets, so exclude them as evidence.
    sample_size = expr("complete_runs + reads - complete_reads")
    evidence = concat_ws(
        ",",
        when(col("reads") > 0, "OTHER_RUNS"),
        when(col("exported") > 0, "EDGE_EXPORT"),
        when(col("custom") > 0, "SAME_DATABASE"),
    )
    return (
        candidates.withColumns(
            {
                "affected_runs": col("runs") - sample_size,
                "history": _bucketize_ratio(col("reads"), sample_size),
                "evidence": evidence,
                "is_new_edge": col("reads") == 0,
            }
        )
        .filter("affected_runs > 0")
        .join(hit_rates.join_side, _EVIDENCE_COLUMNS)
        .filter(col("probability") >= min_probability)
        .select(
            *EDGE_COLUMNS, "probability", "affected_runs", "evidence", "is_new_edge"
        )
    )


def _bucketize_ratio(numerator: Column, denominator: Column) -> Column:
    """Map a ratio to a bucket from 0 to ``_NUM_RATIO_BUCKETS``, or -1 if it is undefined."""
    return coalesce(
        ceil(try_divide(numerator * _NUM_RATIO_BUCKETS, denominator)), lit(-1)
    )


def _candidates(
    runs: DataFrame, edge_export: DataFrame, min_reader_ratio: float
) -> DataFrame:
    """Return every candidate edge with its evidence and its table's run counts."""
    parsed_runs = checkpoint(
        parse_distinct_runs(
            runs,
            table_name=lower(first_output_name()),
            names=extract_names(OBSERVED_INPUTS),
        )
        .filter("table_name IS NOT NULL")
        .withColumn("complete", is_complete("names"))
    )
    table_stats = checkpoint(
        parsed_runs.groupBy("table_name").agg(
            database_of("table_name").alias("database"),
            count("*").alias("runs"),
            count_if("complete").alias("complete_runs"),
        )
    )
    observed_edges = checkpoint(
        parsed_runs.withColumn("upstream_table_name", explode(lowercase_names("names")))
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("reads"), count_if("complete").alias("complete_reads"))
    )
    normalized_export = edge_export.withColumns(
        {name: trim(lower(name)) for name in ("tgt", "src")}
    )
    candidates = observed_edges.unionByName(
        export_edges(normalized_export).withColumn("exported", lit(1)),
        allowMissingColumns=True,
    ).unionByName(
        _get_common_upstream_edges(observed_edges, table_stats, min_reader_ratio),
        allowMissingColumns=True,
    )
    metric_columns = [name for name in candidates.columns if name not in EDGE_COLUMNS]
    merged_candidates = (
        candidates.filter("table_name <> upstream_table_name")
        .groupBy(*EDGE_COLUMNS)
        .agg(*(coalesce(F.max(name), lit(0)).alias(name) for name in metric_columns))
    )
    # Exclude the table itself when measuring how common the upstream is in its database.
    other_readers = col("readers") - (col("reads") > 0).cast("int")
    reader_ratio_bucket = when(
        col("readers") > 0, _bucketize_ratio(other_readers, col("tables") - 1)
    ).otherwise(0)
    return merged_candidates.join(table_stats, "table_name").withColumn(
        "custom", reader_ratio_bucket
    )


def _get_common_upstream_edges(
    observed_edges: DataFrame, table_stats: DataFrame, min_reader_ratio: float
) -> DataFrame:
    reader_counts = observed_edges.groupBy(
        database_of("table_name").alias("database"), "upstream_table_name"
    ).agg(count("*").alias("readers"))
    table_counts = table_stats.groupBy("database").agg(count("*").alias("tables"))
    common_upstreams = lookup_join(reader_counts, table_counts, ["database"]).filter(
        (col("readers") > 1) & (col("readers") >= col("tables") * min_reader_ratio)
    )
    return salted_join(table_stats, common_upstreams, ["database"]).select(
        *EDGE_COLUMNS, "readers", "tables"
    )


def _estimate_hit_rates(candidates: DataFrame) -> DataFrame:
    """Estimate how often a held-out run read a candidate, for each combination of evidence."""

    def build_trial(history_bucket: Column, hits: Column, tries: Column) -> Column:
        return struct(
            history_bucket.alias("history"), hits.alias("hits"), tries.alias("tries")
        )

    reads = col("reads")
    hits = col("complete_reads")
    misses = col("complete_runs") - hits
    remaining_sample_size = misses + reads - 1
    trials = array(
        # Hold out in turn: a run that read the candidate, one that did not, and all the table's runs.
        build_trial(_bucketize_ratio(reads - 1, remaining_sample_size), hits, hits),
        build_trial(_bucketize_ratio(reads, remaining_sample_size), lit(0), misses),
        build_trial(lit(-1), hits / col("complete_runs"), lit(1)),
    )
    return (
        candidates.filter("complete_runs > 0")
        .select("exported", "custom", inline(trials))
        .filter("tries > 0 AND (history > 0 OR exported > 0 OR custom > 0)")
        .groupBy(_EVIDENCE_COLUMNS)
        .agg(F.round(F.sum("hits") / (F.sum("tries") + 1), 6).alias("probability"))
    )
