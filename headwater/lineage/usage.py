"""Compute read and write usage metrics for tables, databases and pipelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_sort,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    lower,
    min_by,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from headwater.functions.names import (
    TEMPORARY_DATABASES,
    database_of,
    in_databases,
    lowercase_names,
)
from headwater.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from headwater.lineage.edges import explode_input_edges
from headwater.lineage.runs import (
    OBSERVED_INPUTS,
    OBSERVED_OUTPUTS,
    parse_distinct_runs,
    first_output_name,
    extract_names,
    get_pipeline_accesses,
    explode_table_references,
    extract_distinct_tables,
)
from headwater.operators.checkpoints import checkpoint, checkpoint_with
from headwater.operators.graph import Graph
from headwater.operators.sequences import with_previous
from headwater.operators.skew import salted_join
from headwater.operators.traversal import reachable_nodes

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def unneeded_tables(runs: DataFrame, start_tables: DataFrame) -> DataFrame:
    """Find the tables that are still written although no start table depends on them.

    The check is conservative: matching is case-insensitive, no database is excluded, and every
    output of a run is assumed to depend on every input.
    """
    outputs, inputs = (
        array_sort(lowercase_names(extract_names(column)))
        for column in (OBSERVED_OUTPUTS, OBSERVED_INPUTS)
    )
    # Link multiple outputs to their inputs through a synthetic node to avoid a Cartesian product.
    # Its uppercase prefix prevents collisions with the lowercased table names.
    junction_node = expr(
        "if(size(outputs) = 1, outputs[0], concat('RUN ', min(run_id))) AS junction"
    )
    run_groups = checkpoint(
        parse_distinct_runs(runs, "started_at", outputs=outputs, inputs=inputs)
        .groupBy("outputs", "inputs")
        .agg(
            junction_node,
            count("*").alias("runs"),
            F.max("started_at").alias("last_start"),
        )
    )
    output_edges = run_groups.filter("size(outputs) > 1").select(
        explode("outputs"), "junction"
    )
    edges = output_edges.union(
        run_groups.select("junction", explode("inputs"))
    ).distinct()
    required_nodes = reachable_nodes(
        Graph.of(edges), start_tables.select(lower("table_name"))
    )
    return (
        run_groups.select(explode("outputs").alias("table_name"), "runs", "last_start")
        .groupBy("table_name")
        .agg(
            F.sum("runs").alias("write_runs"), F.max("last_start").alias("last_written")
        )
        .join(required_nodes.toDF("table_name"), "table_name", "anti")
    )


def aggregate_database_flows(
    runs: DataFrame, excluded: Sequence[str] = TEMPORARY_DATABASES
) -> DataFrame:
    """Aggregate edges by database pair, flagging excluded upstreams instead of dropping them."""
    # Pre-aggregate runs with the same tables so that the explode produces few duplicate edges.
    run_groups = checkpoint(
        parse_distinct_runs(
            runs,
            table_name=first_output_name(),
            inputs=sort_array(extract_distinct_tables(OBSERVED_INPUTS)),
        )
        .filter("table_name IS NOT NULL")
        .groupBy(
            "table_name", array_remove("inputs", col("table_name")).alias("inputs")
        )
        .agg(count("*").alias("runs"))
    )
    database = database_of("table_name").alias("database_name")
    join_keys = ["database_name", "upstream_database"]
    edge_counts = (
        explode_input_edges(run_groups.drop("runs"), excluded=())
        .distinct()
        .groupBy(
            "table_name", database_of("upstream_table_name").alias("upstream_database")
        )
        .count()
        .groupBy(database, "upstream_database")
        .agg(F.sum("count").alias("edges"), count("*").alias("target_tables"))
    )
    upstream_databases = array_distinct(
        transform("inputs", lambda name: database_of(name))
    )
    reads = run_groups.select(
        database, explode(upstream_databases).alias("upstream_database"), "runs"
    )
    flows = edge_counts.join(
        reads.groupBy(join_keys).agg(F.sum("runs").alias("runs")), join_keys
    )
    return flows.withColumn("excluded", in_databases("upstream_database", excluded))


def multi_writer_tables(runs: DataFrame) -> DataFrame:
    """Find tables written by multiple pipelines, along with each table's most frequent writer."""
    pipeline_runs = runs.filter("pipeline_name IS NOT NULL")
    writer_sort_key = struct(-col("count"), "pipeline_name")
    return (
        parse_distinct_runs(
            pipeline_runs,
            "pipeline_name",
            outputs=extract_distinct_tables(OBSERVED_OUTPUTS),
        )
        .select("pipeline_name", explode("outputs").alias("table_name"))
        .groupBy("table_name", "pipeline_name")
        .count()
        .groupBy("table_name")
        .agg(
            count("*").alias("writers"),
            F.sum("count").alias("runs"),
            min_by("pipeline_name", writer_sort_key).alias("main_writer"),
            F.max("count").alias("main_runs"),
        )
        .filter("writers > 1")
    )


def get_pipeline_dependencies(runs: DataFrame) -> DataFrame:
    """Pair each pipeline with the other pipelines that write its input tables."""
    accesses = checkpoint(get_pipeline_accesses(runs))
    readers = accesses.filter("NOT writes").selectExpr(
        "table_name", "pipeline_name AS reader"
    )
    writers = accesses.filter("writes").selectExpr(
        "table_name", "pipeline_name AS writer"
    )
    return (
        salted_join(readers, writers, ["table_name"])
        .filter("reader <> writer")
        .groupBy("reader", "writer")
        .agg(
            count("*").alias("shared_tables"), F.min("table_name").alias("first_table")
        )
    )


def find_heavily_read_tables(
    runs: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return exact read counts for tables with at least ``1 / share_denominator`` of all reads."""
    read_counts, metrics = checkpoint_with(
        parse_distinct_runs(runs, inputs=extract_distinct_tables(OBSERVED_INPUTS))
        .select(explode("inputs").alias("table_name"))
        .groupBy("table_name")
        .agg(count("*").alias("read_count")),
        reads=F.sum("read_count"),
    )
    total_reads = lit(metrics["reads"]).cast("bigint")
    return read_counts.filter(
        col("read_count") * share_denominator >= total_reads
    ).withColumn("total_reads", total_reads)


def build_usage_sketches(runs: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the tables read and their readers per database and day."""
    # Hash names first because the sketch ignores empty strings.
    reader_hash = when(isnotnull("pipeline_name"), xxhash64("pipeline_name"))
    day = utc_date("landed_at").alias("day")
    return (
        explode_table_references(runs, OBSERVED_INPUTS, "pipeline_name", "landed_at")
        .groupBy(database_of("table_name").alias("database_name"), day)
        .agg(
            hll_sketch_agg(xxhash64("table_name"), _SKETCH_BITS).alias("tables_read"),
            hll_sketch_agg(reader_hash, _SKETCH_BITS).alias("readers"),
        )
    )


def estimate_usage(sketches: DataFrame) -> DataFrame:
    """Merge ``build_usage_sketches`` batches into distinct count estimates per day and ``ALL``."""
    periods = explode(array(col("day").cast("string"), lit("ALL"))).alias("period")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("tables_read", "readers")
    ]
    return (
        sketches.select("*", periods).groupBy("database_name", "period").agg(*estimates)
    )


def estimate_refresh_intervals(runs: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds between consecutive writes to a table, per database."""
    writes = explode_table_references(
        runs.filter("started_at IS NOT NULL"), OBSERVED_OUTPUTS, "started_at"
    ).distinct()
    interval_seconds = (
        micros_between("previous.started_at", "started_at") / MICROS_PER_SECOND
    )
    quantiles = percentile_approx(interval_seconds, list(_QUANTILES.values()))
    return (
        with_previous(writes, "table_name", ["started_at"])
        .filter("previous IS NOT NULL")
        .groupBy(database_of("table_name").alias("database_name"))
        .agg(
            count("*").alias("gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
