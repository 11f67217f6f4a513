"""Test that checkpoints go to the shared directory and that broadcasting depends on measured size."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from headwater import workspace
from headwater.operators.checkpoints import broadcast_limit, measure, measure_as_table
from headwater.sources import filesystem
from tests.comparison import get_executed_plan
from tests.rows import make_text_df

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("store", [measure, measure_as_table])
def test_results_are_written_to_checkpoint_dir(spark, store):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.glob("*/*/part-*"))
    checkpointed = store(make_text_df(["a", None, "b"]))
    assert checkpointed.rows == 3
    assert set(checkpoint_dir.glob("*/*/part-*")) - existing_files


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.configure_checkpoint_dir(cluster_session)


def test_local_dir_must_be_shared_with_executors(spark, tmp_path):
    workspace._validate_shared_dir(spark, f"{tmp_path}/mounted")
    # Mock out the writes so tasks cannot find the files, as if they ran on another machine.
    with patch.object(filesystem, "write_text"), pytest.raises(
        RuntimeError, match="share"
    ):
        workspace._validate_shared_dir(spark, f"file://{tmp_path}/local")


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (5_000, False)])
def test_broadcasting_depends_on_bytes_not_rows(spark, configure, length, is_broadcast):
    configure({BROADCAST_THRESHOLD_SETTING: "4k"})
    lookup_df = measure(make_text_df(["x" * length, "y" * length])).join_side
    large_df = spark.range(20_000).selectExpr("string(id) AS text")
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(large_df.join(lookup_df, "text", "left"))
    ) == is_broadcast


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("100b", 100), ("2MB", 2 << 20)]
)
def test_broadcast_limit_parses_size_units(spark, configure, setting, limit):
    configure({BROADCAST_THRESHOLD_SETTING: setting})
    assert broadcast_limit(spark) == limit
