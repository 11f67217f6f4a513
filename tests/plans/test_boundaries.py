"""Test plan boundary conditions on small inputs with hand-computed expected results."""

import json

import pytest

from headwater.plans.catalog import PLANS
from tests.comparison import assert_rows_equal
from tests.graphs import make_chain
from tests.rows import (
    RawElement,
    at,
    crawl,
    fetch,
    page,
    make_project_listing,
    make_response,
    run,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
# t10 is ten hops upstream of t0; t11 is one hop beyond the depth limit.
CHAIN_TABLES = {"edge_export": make_chain("t", 11), "start_tables": [("t0",), ("t0",)]}


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(name: str, options: dict | None = None, **tables):
        return PLANS[name](
            spark, write_tables(tmp_path / name, **tables), **options or {}
        )

    return run_plan


def make_pipeline_run(pipeline: str | None, run_id: int, outputs, inputs=(), **columns):
    return run(run_id, outputs, inputs, pipeline_name=pipeline, **columns)


def make_environment_config(environment: str) -> dict:
    return {"runtimeConfiguration": {"environment": environment}}


def test_provenance_stops_at_level_ten_and_requires_strictly_earlier_write(result):
    runs = [run(20 - n, [f"t{n}"], [f"t{n + 1}"]) for n in range(12)]
    tied_runs = [
        run(30, ["t1"], [], started_at=at(20)),
        run(1, ["t1"], [], started_at=at(19)),
    ]
    null_start_run = run(40, ["t0"], [], started_at=None)
    actual_df = result(
        "run_provenance",
        run_metadata=[*runs, *tied_runs, null_start_run],
        start_tables=[("t0",)],
    )
    assert_rows_equal(
        actual_df, [("t0", 20 - n, n, "loader", at(20 - n)) for n in range(11)]
    )


def test_read_is_stale_only_after_more_than_one_day(result):
    reads = [
        run(2, "x", "a", started_at=at(1 + MINUTES_PER_DAY)),
        run(3, "x", "ab", started_at=at(1.01 + MINUTES_PER_DAY)),
    ]
    rewrite = run(4, "a", "a", started_at=at(3 * MINUTES_PER_DAY))
    actual_df = result(
        "stale_input_reads", run_metadata=[run(1, "a", ""), *reads * 2, rewrite]
    )
    assert_rows_equal(actual_df, [(3, "a", at(1), 86_400)])


def test_input_changes_skip_malformed_runs_and_null_pipeline_names(result):
    runs = [
        run(1, "x", "ab"),
        run(2, "x", ["a", None]),
        run(3, "x", "BA"),
        make_pipeline_run(None, 4, "x", "z"),
    ]
    actual_df = result(
        "input_set_changes", run_metadata=[*runs, run(5, "x", "ac", started_at=at(3))]
    )
    assert_rows_equal(
        actual_df, [(5, "c", "loader", 3, "ADDED"), (5, "b", "loader", 3, "REMOVED")]
    )


def test_unneeded_tables_evaluates_each_run_output_independently(result):
    runs = [
        run(1, "ax", "B"),
        run(2, "b", "c"),
        run(3, "X", ""),
        run(4, "y", "a", started_at=None),
    ]
    actual_df = result(
        "unneeded_tables", run_metadata=runs * 2, start_tables=[("A",), ("y ",)]
    )
    assert_rows_equal(actual_df, [("x", 2, at(3)), ("y", 1, None)])


def test_identity_groups_transitively_link_case_variants_and_non_empty_guids(result):
    datasets = [
        ("a", "1"),
        ("b", "1"),
        ("B", "2"),
        ("c", "2"),
        ("x", ""),
        ("y", ""),
        (None, "2"),
    ]
    inputs = [
        RawElement(json.dumps({"qualifiedName": name, "guid": guid}))
        for name, guid in datasets
    ]
    actual_df = result("dataset_identity_groups", run_metadata=[run(1, [], inputs)])
    assert_rows_equal(actual_df, [(name, "B", 4) for name in "abBc"])


def test_run_thirty_minutes_after_scheduled_time_counts_as_missed(result):
    calendar = {
        "minute": "0",
        "hour": "*",
        "dayOfMonth": "*",
        "month": "*",
        "dayOfWeek": "*",
    }
    config = {
        "live": True,
        "lastUpdatedDatetime": "2025-03-03T01:00:00Z",
        "executionContext": {
            "schedulerInfo": {"timezone": "UTC", "calendar": calendar}
        },
    }
    runs = [
        make_pipeline_run("p", n, "", started_at=at(minute))
        for n, minute in enumerate([120, 209.99, 270])
    ]
    actual_df = result(
        "missed_firings",
        {"start": at(0), "end": at(360)},
        config_fetches=[fetch(1, "p", config)],
        run_metadata=[*runs, make_pipeline_run(None, 300, "")],
    )
    assert_rows_equal(
        actual_df,
        [("p", at(60), at(120)), ("p", at(240), at(270)), ("p", at(300), None)],
    )


def test_control_checks_stop_at_ten_hops(result):
    writer_runs = [
        make_pipeline_run("top", 1, ["t0"]),
        make_pipeline_run("tenth", 2, ["t10"]),
        make_pipeline_run("far", 3, ["t11"]),
    ]
    runs = [
        *writer_runs,
        make_pipeline_run("unknown", 4, ["t1"]),
        make_pipeline_run(None, 5, ["t2"]),
    ]
    unhealthy_config = {
        "health": "UNHEALTHY",
        "pipelineNotificationInfo": {"errorEmail": "", "email": "desk"},
    }
    fetches = [
        fetch(1, "top", {"soxPipeline": True}),
        fetch(2, "tenth"),
        fetch(3, "far"),
    ]
    fetches += [fetch(4, "tenth", unhealthy_config), fetch(5, "far", unhealthy_config)]
    tables = CHAIN_TABLES | {"run_metadata": runs, "config_fetches": fetches}
    assert_rows_equal(
        result("sox_coverage_gaps", **tables),
        [
            ("t10", "tenth", "NOT_FLAGGED", 1, 10),
            ("t1", "unknown", "NO_DOCUMENT", 1, 1),
        ],
    )
    assert_rows_equal(
        result("unhealthy_impact_contacts", **tables), [("tenth", "t0", 10, "desk")]
    )
    assert_rows_equal(
        result("config_change_impact", **tables), [("tenth", "t0", 10, 1, at(4))]
    )


def test_listings_and_fetches_are_reconciled_per_crawl(result):
    pages = [page(1, "7", ["fine", "skipped", "failing", "moved"])]
    fetches = [
        fetch(1, "fine", make_environment_config("PRD")),
        fetch(2, "failing", http_status=400),
        fetch(3, "moved", make_environment_config("PRD")),
        fetch(4, "moved", fetched_at=at(3)),
        fetch(5, "skipped", crawl_id=2),
    ]
    assert_rows_equal(
        result(
            "listing_fetch_reconciliation", listing_pages=pages, config_fetches=fetches
        ),
        [
            (1, "skipped", "NOT_FETCHED"),
            (1, "failing", "FETCH_FAILED"),
            (1, "moved", "ENVIRONMENT_DIFFERS"),
            (2, "skipped", "NOT_LISTED"),
        ],
    )


def test_crawl_audit_counts_each_request_once_by_outcome(result):
    responses = [
        (None, None),
        (400, "[]"),
        (399, "[]"),
        (200, "{}"),
        (200, '[]],"x":[1'),
    ]
    listings = [
        make_response(n, body, http_status=status)
        for n, (status, body) in enumerate(responses)
    ]
    actual_df = result(
        "crawl_audit", crawls=[crawl(1, 0)], project_listings=listings * 2
    )
    counts = dict.fromkeys(["PAGES", "CONFIGS", "COLLECTIONS"], (0,) * 5)
    counts["PROJECTS"] = (5, 1, 1, 2, 1)
    assert_rows_equal(
        actual_df, [(1, name, "2025_03_03_05_30_00", *counts[name]) for name in counts]
    )


def test_drift_assigns_run_at_cutoff_to_later_period(result):
    runs = [run(1, "a", "bx"), run(2, "b", "c"), run(7 * MINUTES_PER_DAY, "a", "bcy")]
    actual_df = result("upstream_drift", run_metadata=runs, start_tables=[("a",)])
    changes = [("x", "LOST", 1, None), ("y", "GAINED", None, 1), ("c", "MOVED", 2, 1)]
    assert_rows_equal(actual_df, [("a", *change) for change in changes])


def test_dead_ends_are_non_start_tables_with_upstreams(result):
    runs = [run(1, "a", "bxy"), run(2, "b", "x"), run(3, "x", "pq"), run(4, "p", "q")]
    actual_df = result(
        "report_dead_ends", run_metadata=runs, start_tables=[("a",), ("b",)]
    )
    assert_rows_equal(actual_df, [("x", 2, 2)])


def test_stale_exports_are_classified_by_latest_crawl_listing(result):
    pipelines = ["kept", "failing", "moved", "gone"]
    latest_pages = [
        page(2, "7", pipelines[:2], crawl_id=2),
        page(3, "8", ["moved"], crawl_id=2),
    ]
    actual_df = result(
        "export_leftovers",
        crawls=[crawl(1, 0), crawl(2, 1)],
        project_listings=[
            make_project_listing(n, {"7": "old", "8": "new"}, crawl_id=n)
            for n in (1, 2)
        ],
        listing_pages=[page(1, "7", pipelines), *latest_pages],
        config_fetches=[*map(fetch, range(4), pipelines), fetch(5, "kept", crawl_id=2)],
    )
    reasons = zip(pipelines[1:], ["NO_DOCUMENT", "MOVED", "UNLISTED"])
    assert_rows_equal(actual_df, [("old", name, 1, reason) for name, reason in reasons])


def test_writer_without_config_causes_no_environment_leak_or_orphaned_input(result):
    runs = [
        make_pipeline_run("live", 1, "", "abc"),
        make_pipeline_run("trial", 2, "ab"),
        make_pipeline_run("unknown", 3, "bc"),
    ]
    fetches = [
        fetch(1, "live", make_environment_config("PRD") | {"live": True}),
        fetch(2, "trial", make_environment_config("DEV") | {"archived": True}),
    ]
    tables = {"run_metadata": runs, "config_fetches": fetches}
    assert_rows_equal(
        result("environment_leaks", **tables),
        [(name, 1, 0, 1, "trial") for name in "ab"],
    )
    assert_rows_equal(result("abandoned_inputs", **tables), [("a", 1, 1, "trial")])


def test_job_catalog_is_refreshed_from_fetched_configs(spark, result, tmp_path):
    def make_fetch_with_collection(fetch_id: int, pipeline: str, collection: str):
        return fetch(
            fetch_id,
            pipeline,
            {"collectionConfiguration": {"collectionName": collection}},
        )

    entities = [
        {"entity": "e", "pipelines": ["stays", "moves", "unseen"]},
        {"entity": "f"},
    ]
    fetches = list(
        map(make_fetch_with_collection, range(3), ["stays", "moves", "other"], "efE")
    )
    options = {"output": f"{tmp_path}/out"}
    actual_df = result(
        "job_catalog_refresh",
        options,
        job_catalog=[("j", entities)],
        config_fetches=fetches,
    )
    expected = [
        ("j", "e", "stays", "KEPT", "e"),
        ("j", "e", "unseen", "UNVERIFIED", None),
        ("j", "f", "moves", "ADDED", "f"),
        ("j", "e", "moves", "REMOVED", "f"),
    ]
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/members"), expected[:3])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/changes"), expected[2:])


def test_evidence_pack_uses_config_as_of_latest_run_start(spark, result, tmp_path):
    runs = [
        make_pipeline_run("p", 1, "a", "b"),
        make_pipeline_run("p", 5, "a", "b"),
        make_pipeline_run("p", 9, "a", "b", started_at=None),
    ]
    actual_df = result(
        "lineage_evidence_pack",
        {"output": f"{tmp_path}/out", "depth": 2},
        run_metadata=[
            *runs,
            make_pipeline_run(None, 7, "b", "ac"),
            make_pipeline_run("p", 8, "c", "d"),
        ],
        start_tables=[("a",), ("b",)],
        config_fetches=[fetch(n, "p", {"note": None}) for n in (4, 5, 6)],
    )
    expected_a = [
        (start, "a", "b", "p", level, 5, at(5), 5)
        for start, level in (("a", 1), ("b", 2))
    ]
    expected_b = [
        (start, "b", upstream, None, level, 7, at(7), None)
        for start, level in (("a", 2), ("b", 1))
        for upstream in "ac"
    ]
    assert_rows_equal(actual_df, expected_a + expected_b)
    saved_configs = {
        file.name: file.read_text() for file in tmp_path.glob("out/documents/*")
    }
    assert saved_configs == {
        "5.json": json.dumps({"pipelineName": "p", "note": None}, indent=4)
    }
    index_df = spark.read.csv(f"{tmp_path}/out/index", header=True)
    assert (index_df.columns, index_df.count()) == (actual_df.columns, 6)


def test_crawl_requests_exclude_other_organisations(spark, result, tmp_path):
    pages = [
        page(1, "7", "abc", page_number=1),
        page(2, "7", "d", page_number=2, body="{}"),
    ]
    actual_df = result(
        "organisation_crawl_requests",
        {"output": f"{tmp_path}/out"},
        project_listings=[
            make_project_listing(1, {"7": "ours"}),
            make_project_listing(2, {"8": "theirs"}, "hr"),
        ],
        listing_pages=[*pages, page(3, "8", "x"), page(4, "7", "y", environment="DEV")],
        config_fetches=[
            fetch(1, "a"),
            fetch(2, "a", http_status=500),
            fetch(3, "b", body=""),
        ]
        * 2,
    )
    completed_requests = [
        (1, "PAGES", "7", 1, 1, 1, "DONE"),
        (1, "CONFIGS", "a", None, 2, 1, "DONE"),
    ]
    pending_requests = [
        (1, "PAGES", "7", 0, 0, None, "UNSENT"),
        (1, "PAGES", "7", 2, 1, None, "FAILED"),
        (1, "CONFIGS", "b", None, 1, None, "FAILED"),
        (1, "CONFIGS", "c", None, 0, None, "UNSENT"),
    ]
    assert_rows_equal(actual_df, completed_requests + pending_requests)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), pending_requests)


def test_reruns_follow_longest_path_and_stop_at_clean_write(result):
    incident_start = 11 * MINUTES_PER_DAY
    source_tables = ["Core_Raw.t"]
    run_args_by_offset = {
        -1: ("early", source_tables),
        0: ("a", source_tables),
        1: ("b", ["a", *source_tables]),
        2: ("cd", "ab"),
        MINUTES_PER_DAY: ("a", source_tables),
        MINUTES_PER_DAY + 1: ("x", "a"),
        MINUTES_PER_DAY + 2: ("z", "c"),
    }
    actual_df = result(
        "incident_rerun_plan",
        run_metadata=[
            run(incident_start + n, *run_args_by_offset[n]) for n in run_args_by_offset
        ],
    )
    expected = {
        0: (True, 0, 0),
        1: (True, 1, 1),
        2: (False, 2, 2),
        MINUTES_PER_DAY + 2: (False, 3, 1),
    }
    assert_rows_equal(
        actual_df,
        [
            (incident_start + n, "loader", at(incident_start + n), *expected[n])
            for n in expected
        ],
    )


def test_chargeback_splits_costs_equally_and_preserves_total(result):
    def make_fetch_with_cores(fetch_id: int, pipeline: str, *core_requests):
        processors = [
            {"podContext": {"requestCores": cores}} for cores in core_requests
        ]
        return fetch(fetch_id, pipeline, {"processorsList": processors})

    runs = [
        make_pipeline_run("shared", 1, ["t10", "s"]),
        make_pipeline_run("shared", 2, ["t3"]),
        make_pipeline_run("far", 3, ["t11"]),
    ]
    actual_df = result(
        "start_table_chargeback",
        edge_export=CHAIN_TABLES["edge_export"],
        start_tables=[("t0",), ("s",)],
        run_metadata=[
            *runs * 2,
            make_pipeline_run("free", 4, ["s"]),
            make_pipeline_run("unknown", 5, ["s"]),
        ],
        config_fetches=[
            make_fetch_with_cores(1, "shared", 1, "8", None, 0.5),
            make_fetch_with_cores(2, "far", 4),
            make_fetch_with_cores(3, "free"),
            make_fetch_with_cores(4, "idle", 16),
        ],
    )
    assert_rows_equal(actual_df, [("t0", 1, 1.5), ("s", 2, 1.5), (None, 1, 4.0)])
