"""Test that skewed joins preserve all rows and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from headwater.operators import skew
from headwater.operators.graph import Graph
from headwater.operators.rows import distribute_copies, repeat_rows
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.rows import frame

# Lower the AQE thresholds so that a partition with a few thousand rows counts as skewed.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def make_skewed_df(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "md5(string(id)) v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = frame("key string, n int", [("a", 1), ("a", 1), ("b", 2), (None, 3)])
    lookup_df = frame("key string, value int", [("a", 7), ("c", 8), (None, 9)])
    assert_rows_equal(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(LOW_SKEW_THRESHOLD_SETTINGS)
    lookup_df = make_skewed_df(spark).groupBy("key").count()
    assert "skew=true" in get_executed_plan(
        skew.lookup_join(make_skewed_df(spark), lookup_df, ["key"], "left")
    )


def test_large_graph_with_hub_uses_skew_join(spark, configure):
    configure(LOW_SKEW_THRESHOLD_SETTINGS)
    frontier_df = (
        spark.range(3_000).selectExpr("id % 1000 AS node", "id AS origin").distinct()
    )
    plan = get_executed_plan(Graph.of(make_skewed_df(spark)).follow(frontier_df))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, configure):
    configure({skew.HOT_KEY_SETTING: "400"})
    left_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id AS a"
    )
    right_df = spark.range(200).selectExpr(
        "if(id < 120, id % 2, id % 50) AS key", "id AS b"
    )
    joined_df = skew.salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    partition_ids_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 2


def test_row_with_high_repeat_count_is_expanded_across_partitions(spark):
    counts_df = frame("name string, copies bigint", [("many", 300_000), ("one", 1)])
    distributed_df = distribute_copies(counts_df, "copies", 4)
    expanded_df = repeat_rows(distributed_df, "copies").withColumn(
        "task", spark_partition_id()
    )
    actual_df = expanded_df.groupBy("name").agg(count("*"), count_distinct("task"))
    assert_rows_equal(actual_df, [("many", 300_000, 4), ("one", 1, 1)])
