"""Tests that streaming job output is independent of batch boundaries and failure points."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from headwater.configs.versions import VersionHistory
from headwater.plans.specifications import load_plan_sql
from headwater.session import temporary_settings
from headwater.sources import batch_tables
from headwater.sources.batch_tables import BUCKETS_SETTING, UpsertTable
from headwater.streaming import fetches, runs
from headwater.streaming.backfill import backfill
from headwater.streaming.job import StreamJob, read_landing_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_rows_equal, run_sql
from tests.rows import (
    at,
    fetch,
    frame,
    append_table_file,
    names,
    page,
    run,
    write_tables,
)

JOBS = {
    "stream_edge_upsert": runs.EdgeTable,
    "stream_hourly_writes": runs.HourlyWrites,
    "stream_lineage_closure": runs.UpstreamTables,
    "stream_config_latest": fetches.LatestDocuments,
    "stream_config_changes": fetches.ChangeAlerts,
    "stream_fetch_error_rates": fetches.FetchErrorRates,
    "stream_overdue_fetches": fetches.OverdueFetches,
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends any given rows to a job's inputs and runs it to completion."""

    def append_and_run(job: StreamJob, *input_batches: list) -> None:
        for table, rows in zip(job.inputs, input_batches):
            append_table_file(tmp_path, table, rows)
        streams = [
            read_landing_stream(spark, f"{tmp_path}/{name}.parquet", name)
            for name in job.inputs
        ]
        job.start(*streams, partitions=2).awaitTermination()

    return append_and_run


def inject_upsert_failure(after_the_write: bool):
    def failing_upsert(*args, original_upsert=UpsertTable.upsert):
        if after_the_write:
            original_upsert(*args)
        raise OSError("the machine went down")

    return patch.object(UpsertTable, "upsert", failing_upsert)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_batch_failure_without_data_loss_or_duplicates(
    spark, feed, tmp_path, name
):
    tables = generate_edge_case_tables(seed=2)
    job_class = JOBS[name]
    static_inputs = (
        [frame("start_tables", tables["start_tables"])]
        if job_class is runs.UpstreamTables
        else []
    )
    job = job_class(spark, f"{tmp_path}/job", *static_inputs)
    sorted_inputs = [
        sorted(
            tables[table],
            key=lambda row: (row.get("landed_at", 0), row.get("fetch_id", 0)),
        )
        for table in job.inputs
    ]

    feed(job, *(rows[: len(rows) // 2] for rows in sorted_inputs))
    with inject_upsert_failure(after_the_write=False), pytest.raises(
        StreamingQueryException, match="went down"
    ):
        feed(job, *(rows[len(rows) // 3 :] for rows in sorted_inputs))
    with inject_upsert_failure(after_the_write=True), pytest.raises(
        StreamingQueryException, match="went down"
    ):
        feed(job)
    feed(job, *(rows[::2] for rows in sorted_inputs))

    assert_rows_equal(
        job.read(),
        run_sql(load_plan_sql(name), write_tables(tmp_path / "all", **tables)),
    )


def test_new_edges_connect_existing_paths_and_reduce_lineage_levels(
    spark, feed, tmp_path, at_any_size
):
    job = runs.UpstreamTables(spark, f"{tmp_path}/job", names(*"abcd"), depth=3)
    feed(job, [run(1, "a", "b"), run(2, "c", "d"), run(3, "d", "e")])
    feed(job, [run(4, "b", "c")])
    assert_rows_equal(
        job.read().filter("start_table = 'a'"), zip("aaa", "bcd", (1, 2, 3))
    )
    feed(job, [run(5, "a", "c")])
    assert_rows_equal(
        job.read().filter("start_table = 'a'"), zip("aaaa", "bcde", (1, 1, 2, 3))
    )


def test_late_arriving_document_fetched_within_window_clears_overdue_entry(
    spark, feed, tmp_path
):
    job = fetches.OverdueFetches(spark, f"{tmp_path}/job")
    fetch_minutes = {"early": 19.9, "at once": 20, "just in time": 50, "too slow": 50.1}
    feed(job, [page(20, "7", list(fetch_minutes))], [])
    assert job.read().count() == 4
    feed(
        job,
        [],
        [
            fetch(n, name, fetched_at=at(fetch_minutes[name]))
            for n, name in enumerate(fetch_minutes)
        ],
    )
    assert_rows_equal(job.read().select("pipeline_name"), [("early",), ("too slow",)])


def test_late_rows_are_counted_and_deduplicated_regardless_of_delay(
    spark, feed, tmp_path
):
    job = runs.EdgeTable(spark, f"{tmp_path}/job")
    future_run_id = 2_000_000
    feed(job, [run(1, "a", "b"), run(future_run_id, "a", "b")])
    feed(job, [run(1, "a", "b"), run(2, "a", "c")])
    assert_rows_equal(
        job.read(),
        [("a", "b", 2, at(1), at(future_run_id)), ("a", "c", 1, at(2), at(2))],
    )


def test_stateful_job_writes_one_file_per_bucket_per_batch(
    spark, feed, tmp_path, configure
):
    configure({BUCKETS_SETTING: "4"})
    job = runs.EdgeTable(spark, f"{tmp_path}/job")
    for run_ids in (range(100), range(100, 200)):
        feed(job, [run(n, [f"t{n % 100}"], ["u"]) for n in run_ids])
    assert_rows_equal(
        job.read(), [(f"t{n}", "u", 2, at(n), at(n + 100)) for n in range(100)]
    )
    assert len(job.read().inputFiles()) == 2 * 4


def test_terminating_job_checkpoints_state_as_snapshot_instead_of_changelog(
    spark, feed, tmp_path
):
    job = runs.EdgeTable(spark, f"{tmp_path}/job")
    changelog_settings = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
    }
    with temporary_settings(spark, changelog_settings):
        feed(job, [run(1, "a", "b")])
    feed(job, [run(1, "a", "b"), run(2, "a", "b")])
    assert_rows_equal(job.read(), [("a", "b", 2, at(1), at(2))])
    state_files = {file.name for file in tmp_path.glob("job/progress/state/*/*/[0-9]*")}
    assert {"1.changelog", "2.zip"} <= state_files and "2.changelog" not in state_files


def test_backfill_limits_batch_size_and_uses_shuffle_partition_count_for_state(
    spark, tmp_path
):
    job = fetches.FetchErrorRates(spark, str(tmp_path))
    fetches_df = frame("config_fetches", [fetch(n, "p") for n in range(3)]).repartition(
        3
    )
    assert (
        backfill(job, fetches_df, periods=1, max_bytes_per_batch=1).first().calls == 3
    )
    assert job.table.next_batch_id() > 1
    state_partitions = list(tmp_path.glob("progress/state/0/[0-9]*"))
    assert len(state_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "name", ["latest", "alerts", "overdue", "upstreams", "history"]
)
def test_small_batch_reads_only_affected_buckets(spark, tmp_path, configure, name):
    configure({BUCKETS_SETTING: "12", "spark.sql.autoBroadcastJoinThreshold": "1k"})
    folder = str(tmp_path)
    start_tables_df = names(*(f"t{n}" for n in range(99)))

    def apply_batch(row_ids: range, batch_id: int) -> None:
        documents_df = frame(
            "config_fetches", [fetch(n, f"p{n}", crawl_id=n) for n in row_ids]
        )
        pages_df = frame(
            "listing_pages", [page(n, "7", ["q"], crawl_id=n) for n in row_ids]
        )
        runs_df = frame(
            "run_metadata", [run(n, [f"t{n}"], [f"u{n + batch_id}"]) for n in row_ids]
        )
        if name == "history":
            return VersionHistory(spark, folder).merge(documents_df, batch_id)
        job, *input_dfs = {
            "latest": (fetches.LatestDocuments(spark, folder), documents_df),
            "alerts": (fetches.ChangeAlerts(spark, folder), documents_df),
            "overdue": (fetches.OverdueFetches(spark, folder), pages_df, documents_df),
            "upstreams": (runs.UpstreamTables(spark, folder, start_tables_df), runs_df),
        }[name]
        return job.apply(job.transform(*input_dfs), batch_id)

    apply_batch(range(99), 0)
    with patch.object(
        batch_tables, "_read_folders", wraps=batch_tables._read_folders
    ) as read_spy:
        apply_batch(range(1), 1)
    assert sum(len(call.args[1]) for call in read_spy.call_args_list) <= 4
