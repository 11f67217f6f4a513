"""Manage the directory, shared by all executors, that holds checkpoints and intermediate tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from headwater.sources import filesystem
from headwater.sources.document_files import read_file_contents

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_validated_dirs: set[str] = set()


def configure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make checkpoints go there.

    Only a single-machine session may do without the setting. On a cluster, a local folder would
    lose data together with the executor that wrote it, so one is accepted only if the executors
    prove to share it, as they do a network mount.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    on_cluster = not sc.master.startswith("local")
    if not checkpoint_dir:
        if on_cluster:
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="headwater-")
    if on_cluster and checkpoint_dir not in _validated_dirs:
        _validate_shared_dir(spark, checkpoint_dir)
        _validated_dirs.add(checkpoint_dir)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{configure_checkpoint_dir(spark)}/headwater/{prefix}-{uuid.uuid4().hex}"


def _validate_shared_dir(spark: SparkSession, checkpoint_dir: str) -> None:
    if not filesystem.arrow_uri(spark, checkpoint_dir).startswith("file:"):
        return
    probe_dir = f"{checkpoint_dir}/headwater/probe-{uuid.uuid4().hex}"
    num_probes = spark.sparkContext.defaultParallelism
    for index in range(num_probes):
        filesystem.write_text(spark, f"{probe_dir}/{index}", "")
    probe_results = read_file_contents(
        spark.range(num_probes).selectExpr("string(id) AS file"), probe_dir
    )
    if not probe_results.filter("content IS NULL").isEmpty():
        raise RuntimeError(
            f"{CHECKPOINT_DIR_SETTING} is {checkpoint_dir}, which not all executors share"
        )
