"""Test that ordered scans return the same rows whether or not hot keys are split across partitions."""

from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from headwater.operators import sequences
from headwater.operators.skew import HOT_KEY_SETTING
from tests.comparison import assert_rows_equal
from tests.rows import at, frame

KEYS = ["hot"] * 10 + [None] * 8 + [f"key{i}" for i in range(12)]


def make_numbered_rows() -> list[tuple]:
    rng = Random(0)
    return [(rng.choice(KEYS), n, rng.choice([None, -3, 1, 5])) for n in range(240)]


def get_preceding_rows(rows: list[tuple], row: tuple) -> list[tuple]:
    return [other for other in rows[: row[1]] if other[0] == row[0]]


def test_previous_row(at_any_size):
    rows = make_numbered_rows()
    actual_df = sequences.with_previous(
        frame("key string, n int, value int", rows), "key", ["n"]
    )
    expected = [
        (row[1], max((n for _, n, _ in get_preceding_rows(rows, row)), default=None))
        for row in rows
    ]
    assert_rows_equal(actual_df.selectExpr("n", "previous.n AS previous"), expected)


def test_running_sum(at_any_size):
    rows = make_numbered_rows()
    actual_df = sequences.with_preceding_sum(
        frame("key string, n int, value int", rows), "key", ["n"], col("value"), "sum"
    )
    assert_rows_equal(
        actual_df,
        [
            (*row, sum(v or 0 for *_, v in get_preceding_rows(rows, row)))
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    "inclusive, forward", [(True, False), (False, False), (True, True)]
)
def test_as_of_join(at_any_size, inclusive, forward):
    rng = Random(1)
    times = [None, *map(at, range(12))]
    probes, events = (
        [(rng.choice(KEYS), rng.choice(times), n) for n in range(size)]
        for size in (200, 60)
    )

    def find_expected_match(key, time):
        def is_candidate(event_key, event_time):
            if None in (key, time, event_time) or event_key != key:
                return False
            return inclusive if event_time == time else (event_time > time) == forward

        candidates = [
            (-abs(event_time - time), n)
            for event_key, event_time, n in events
            if is_candidate(event_key, event_time)
        ]
        return max(candidates)[1] if candidates else None

    schema = "key string, time timestamp, n int"
    input_dfs = (frame(schema, probes), frame(schema, events))
    join_columns = ("key", "time", "time")
    actual_df = sequences.as_of_join(
        *input_dfs, *join_columns, inclusive=inclusive, forward=forward
    )
    assert_rows_equal(
        actual_df.selectExpr("n", "match.n AS event"),
        [(n, find_expected_match(k, t)) for k, t, n in probes],
    )


def test_hot_key_scan_is_split_across_partitions(spark, configure):
    configure(
        {
            HOT_KEY_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    hot_key_df = sequences.with_previous(skewed_df, "key", ["id"]).filter(
        "key = -1 AND previous.id = id - 3"
    )
    partition_counts = (
        hot_key_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 9_999
    assert max(row["count"] for row in partition_counts) < 5_000
