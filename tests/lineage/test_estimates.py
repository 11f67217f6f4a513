"""Tests comparing estimates with exact results, and suggestions with held-out ground truth."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, lower, pmod, when, xxhash64

from headwater.lineage import runs, suggestions, usage
from headwater.plans import graph, lineage
from headwater.plans.specifications import load_plan_sql
from headwater.sources.tables import Tables
from tests.comparison import assert_rows_equal, collect_sorted_rows, run_sql
from tests.graphs import compute_all_pairs_distances
from tests.rows import frame, run


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_database_usage_is_within_three_percent(spark, data_dir):
    query = f"""
        SELECT lower(split_part(table_name, '.', 1)) AS database_name, period,
               count(DISTINCT table_name), count(DISTINCT pipeline_name)
        FROM ({load_plan_sql("table_reads")}), unnest([landed_at::DATE::TEXT, 'ALL']) AS p(period)
        GROUP BY 1, 2"""
    exact_counts = collect_sorted_rows(run_sql(query, data_dir))
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1) for row in exact_counts
    }
    estimates = collect_sorted_rows(lineage.approx_database_usage(spark, data_dir))
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_sketches_from_separate_batches_merge_without_double_counting(spark):
    batches = [run(1, [], ["wh.a", "wh.b"])], [
        run(2, [], ["wh.b", "wh.c"], pipeline_name=None)
    ]
    first_df, second_df = (
        usage.build_usage_sketches(frame("run_metadata", batch)) for batch in batches
    )
    merged_df = usage.estimate_usage(first_df.unionByName(second_df))
    assert_rows_equal(merged_df, [("wh", "2025-03-03", 3, 1), ("wh", "ALL", 3, 1)])


def test_reach_sizes_are_within_five_percent(spark, data_dir):
    distances = compute_all_pairs_distances(
        collect_sorted_rows(run_sql(load_plan_sql("export_edges"), data_dir))
    )
    downstream_counts = Counter(
        table for upstreams in distances.values() for table in upstreams
    )
    exact_sizes = {
        name: (len(distances[name]) - 1, downstream_counts[name] - 1)
        for name in distances
    }
    expected = {
        name: pytest.approx(pair, rel=0.05) for name, pair in exact_sizes.items()
    }
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(graph.approx_reach_sizes(spark, data_dir))
    } == expected


def test_refresh_quantiles_are_observed_gaps_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT lower(split_part(table_name, '.', 1)), list(gap ORDER BY gap)
        FROM (
            SELECT table_name, epoch(started_at - lag(started_at) OVER in_order) AS gap
            FROM ({load_plan_sql("table_writes")})
            WINDOW in_order AS (PARTITION BY table_name ORDER BY started_at))
        WHERE gap > 0
        GROUP BY 1"""
    gaps = dict(collect_sorted_rows(run_sql(query, data_dir)))
    estimates = collect_sorted_rows(lineage.approx_refresh_gaps(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        name: len(gaps[name]) for name in gaps
    }
    for database, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(gaps[database], value)
            max_rank = bisect_right(gaps[database], value)
            assert min_rank < max_rank
            assert (
                min_rank - 0.001 * count
                <= probability * count
                <= max_rank + 0.001 * count
            )


def test_suggestions_recover_held_out_inputs(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    metadata_df = tables["run_metadata"]
    output_table = lower(runs.first_output_name())
    is_held_out = pmod(xxhash64(output_table), lit(5)) == 0
    reads = collect_sorted_rows(
        metadata_df.filter(is_held_out).select(
            output_table, explode(runs.extract_distinct_tables(runs.OBSERVED_INPUTS))
        )
    )
    true_edges = {
        (name, upstream.lower())
        for name, upstream in reads
        if name not in (None, upstream.lower())
    }

    masked_df = metadata_df.withColumn(
        runs.OBSERVED_INPUTS, when(~is_held_out, col(runs.OBSERVED_INPUTS))
    )
    suggestion_rows = collect_sorted_rows(
        suggestions.suggest_upstreams(masked_df, tables["edge_export"])
    )
    suggested_edges = {row[:2] for row in suggestion_rows if row[0] in dict(true_edges)}
    assert len(suggested_edges & true_edges) >= 0.85 * len(suggested_edges)
    assert len(suggested_edges & true_edges) >= 0.8 * len(true_edges)


def test_no_suggestions_for_tables_with_complete_run_metadata(spark):
    rows = [run(n, "a", "xy") for n in range(6)] + [
        run(n, "b", "x") for n in range(6, 12)
    ]
    rows.append(run(12, "a", ["x", None]))
    export_df = frame("edge_export", [("b", "z")])
    suggestions_df = suggestions.suggest_upstreams(
        frame("run_metadata", rows), export_df
    )
    assert_rows_equal(
        suggestions_df.drop("probability"), [("a", "y", 1, "OTHER_RUNS", False)]
    )
