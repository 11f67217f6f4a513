"""Tests that batch tables write each batch exactly once and ignore uncommitted writes."""

from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from headwater.sources import batch_tables, filesystem
from headwater.sources.batch_tables import (
    BUCKETS_SETTING,
    SEGMENTS_PER_BUCKET,
    BatchFolders,
    LogTable,
    UpsertTable,
)
from tests.comparison import assert_rows_equal
from tests.rows import frame

SCHEMA = "key string, version int, value string"


def make_batch(*rows):
    return frame(SCHEMA, rows)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    log = BatchFolders(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for batch_id, value in ((1, "x"), (1, "again"), (10, "y")):
        log.append(make_batch(("a", 1, value)), batch_id)
    assert_rows_equal(log.read(), [("a", 1, "x"), ("a", 1, "y")])
    assert_rows_equal(log.read([2, 10]), [("a", 1, "y")])


def test_failed_batch_commits_no_rows_and_can_be_retried(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), SCHEMA, "key")
    rows = [("a", 1, "x"), ("b", 1, "y")]
    failing_expr = when(col("key") == "b", raise_error(lit("disk full"))).otherwise("x")
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        log.add(make_batch(*rows).repartition(2).withColumn("value", failing_expr), 0)
    assert log.read().isEmpty()
    log.add(make_batch(*rows), 0)
    assert_rows_equal(log.read(), rows)


@patch.object(batch_tables, "SEGMENTS_PER_BUCKET", 1)
def test_precedence_overrides_arrival_order_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    batches = [
        [("a", 5, "newest"), ("b", 1, "first")],
        [("c", 1, "untouched")],
        [("a", 4, "late")],
        [],
        [("b", 1, "replaced")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(make_batch(*rows), batch_id)
    assert_rows_equal(
        table.read(), [("a", 5, "newest"), ("b", 1, "replaced"), ("c", 1, "untouched")]
    )


def test_upsert_io_stays_bounded_as_batches_accumulate(spark, tmp_path, configure):
    configure({BUCKETS_SETTING: "16"})
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.upsert(
        spark.range(50_000).selectExpr("string(id) key", "0 version", "uuid() value"), 0
    )
    initial_files = set(table.read().inputFiles())
    listings = []

    def record_listing(*args, list_files=filesystem.file_sizes):
        listings.append(list_files(*args))
        return listings[-1]

    with patch.object(filesystem, "file_sizes", record_listing):
        for batch_id in range(1, 41):
            batch_df = make_batch(("7", batch_id, "x"))
            table.upsert(batch_df, batch_id)
            assert len(table.read(near=batch_df).inputFiles()) <= SEGMENTS_PER_BUCKET
    assert len(listings) < 50 and max(map(len, listings)) == 1

    configure({BUCKETS_SETTING: "3"})
    reopened_table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    assert reopened_table.next_batch_id() == 41
    assert_rows_equal(
        reopened_table.read(near=batch_df).filter("key = '7'"), [("7", 40, "x")]
    )
    assert initial_files < set(reopened_table.read().inputFiles())
