"""Tests for data mixing against reference quota redistribution and sort-based sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import count

from headwater.llm.mixing import (
    cyclic_weights,
    named_weights,
    plan_mix,
    tempered_weights,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, collect_doc_ids, make_edge_case_rows

WEIGHTS = cyclic_weights([5, 2, 1])


def make_documents_by_source(sizes: dict[str | None, int]):
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    return documents(
        (doc_id, "w " * 10, None, source) for doc_id, source in enumerate(sources)
    )


def reference_quotas(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(0, 60_000, 1, 4).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 23)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
    )


def test_redistributes_quota_above_three_copy_cap(spark):
    sizes = {"B": 10, "Z": 300, "a": 3000, "é": 900, "￿": 1000, "😀": 20, None: 500}
    weights = dict(zip(sizes, [5, 2, 1] * 3))
    targets_df = (
        plan_mix(make_documents_by_source(sizes), WEIGHTS)
        .decisions()
        .select("source", "target")
        .distinct()
    )
    assert_rows_equal(
        targets_df, reference_quotas(sizes, weights, sum(sizes.values())).items()
    )


def test_threshold_sampling_matches_sort_based_sampling(many, at_any_size):
    mix = plan_mix(many, WEIGHTS)
    draws = dict(collect_sorted_rows(mix.sizes.select("doc_id", "draw")))
    cumulative_size = Counter()
    for row in sorted(mix.decisions().collect(), key=lambda row: draws[row.doc_id]):
        epochs, remainder = divmod(row.target, row.source_size)
        if row.size:
            assert row.copies == epochs + (
                cumulative_size[row.source] + row.size / 2 <= remainder
            )
        assert row.copies <= 3
        cumulative_size[row.source] += row.size


def test_smaller_mix_is_subset_of_larger_regardless_of_partitioning(many):
    smaller_df, larger_df = (
        plan_mix(df, WEIGHTS, budget).rows()
        for df, budget in ((many, 0.3), (many.repartition(7), 0.31))
    )
    assert (
        smaller_df.exceptAll(larger_df).isEmpty()
        and smaller_df.count() < larger_df.count()
    )


def test_named_weights_with_budget_exceeding_available_data(spark):
    docs_df = make_documents_by_source({"web": 100, "spam": 100, None: 50})
    mixed_df = plan_mix(
        docs_df, named_weights({"web": 1, None: 0.5}), budget=10, max_copies=2
    ).rows()
    assert_rows_equal(
        mixed_df.groupBy("source").agg(count("*")), [("web", 20), (None, 10)]
    )


def test_targets_match_reference_when_sources_exceed_single_task_limit(
    spark, as_if_large
):
    sizes = {f"host{i:03}": 10 * (1 + i % 7) ** 2 for i in range(150)} | {None: 40}
    weights = dict(zip(sizes, [5, 2, 1] * 51))
    targets_df = (
        plan_mix(make_documents_by_source(sizes), WEIGHTS)
        .decisions()
        .select("source", "target")
        .distinct()
    )
    assert_rows_equal(
        targets_df, reference_quotas(sizes, weights, sum(sizes.values())).items()
    )


def test_tempered_weights_upsample_small_sources(spark):
    mixed_df = plan_mix(
        make_documents_by_source({"a": 100, "b": 900}), tempered_weights(0.5)
    ).rows()
    assert_rows_equal(
        mixed_df.groupBy("source").agg(count("*")), [("a", 25), ("b", 75)]
    )


def test_meets_target_when_source_is_one_duplicated_document(spark, at_any_size):
    duplicate_rows = [(1, "w " * 10, f"l{i % 2}", "web") for i in range(200)]
    unique_rows = [(doc_id, "w " * 10, None, "books") for doc_id in range(2, 102)]
    docs_df = documents(duplicate_rows + unique_rows)
    weights = named_weights({"web": 43, "books": 57})
    mix = plan_mix(docs_df, weights)
    expected = [("web", 129), ("books", 171)]
    assert_rows_equal(mix.decisions().groupBy("source").sum("copies"), expected)
    assert_rows_equal(mix.rows().groupBy("source").agg(count("*")), expected)
    assert_rows_equal(plan_mix(docs_df.repartition(5), weights).rows(), mix.rows())


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = documents(make_edge_case_rows())
    mix = plan_mix(docs_df, WEIGHTS)
    decisions = mix.decisions().collect()
    assert collect_doc_ids(decisions) == collect_doc_ids(make_edge_case_rows())
    assert mix.rows().columns == docs_df.columns
    assert collect_doc_ids(mix.rows()) == collect_doc_ids(
        row for row in decisions for _ in range(row.copies)
    )
    assert plan_mix(documents([]), WEIGHTS).rows().isEmpty()
    assert_rows_equal(
        plan_mix(documents([(1,)]), WEIGHTS).decisions(), [(1, None, 0, 0, 0.0, 0)]
    )
