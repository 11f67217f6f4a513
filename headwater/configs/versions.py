"""Incrementally maintained version history (SCD Type 2) of pipeline configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, sequence, when

from headwater.configs.changes import with_change_flag
from headwater.configs.documents import DIGEST_SCHEMA, compute_document_digests
from headwater.configs.responses import FETCH_ORDER
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.sequences import with_preceding_sum
from headwater.sources.batch_tables import LogTable, UpsertTable

_VERSION_SCHEMA = """
    pipeline_name string, version bigint, fetch_id bigint,
    valid_from timestamp, valid_to timestamp, fetches bigint"""


def build_versions(digests: DataFrame) -> DataFrame:
    """Group each pipeline's consecutive fetches with the same digest into numbered versions."""
    flagged = with_change_flag(digests).withColumn(
        "opens", expr("changed IS NOT FALSE")
    )
    starts_version = col("opens")
    with_counts = with_preceding_sum(
        flagged, "pipeline_name", FETCH_ORDER, starts_version.cast("int"), "before"
    )

    # A fetch that starts a version is also emitted for the previous version to set its valid_to.
    own_version = col("before") + starts_version.cast("int")
    is_own_version = col("version") == own_version
    is_first_fetch = is_own_version & starts_version
    return (
        with_counts.withColumn("version", explode(sequence("before", own_version)))
        .filter("version > 0")
        .groupBy("pipeline_name", "version")
        .agg(
            F.min(when(is_first_fetch, col("fetch_id"))).alias("fetch_id"),
            F.min(when(is_first_fetch, col("fetched_at"))).alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("fetches"),
        )
    )


class VersionHistory:
    """A persisted version history that supports late-arriving and out-of-order fetches.

    The digest of every usable fetch is stored, since a late fetch may split a version in two. Each
    batch rebuilds versions only for the pipelines it contains, without rereading old documents.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._digests = LogTable(
            spark, f"{base_path}/digests", DIGEST_SCHEMA, "pipeline_name"
        )
        self._versions = UpsertTable(
            spark,
            f"{base_path}/versions",
            _VERSION_SCHEMA,
            ["pipeline_name", "version"],
        )

    def next_batch_id(self) -> int:
        """Return a batch ID greater than any merged so far."""
        return self._versions.next_batch_id()

    def merge(self, fetches: DataFrame, batch_id: int) -> None:
        """Merge a batch. Batch IDs must increase; replaying a batch or a fetch is idempotent."""
        if batch_id in self._versions:
            return
        batch_digests = checkpoint(compute_document_digests(fetches))
        self._digests.add(batch_digests, batch_id)
        affected_pipelines = measure(batch_digests.select("pipeline_name").distinct())
        stored_digests = self._digests.read(near=affected_pipelines.frame)
        affected_digests = stored_digests.join(
            affected_pipelines.join_side, "pipeline_name", "semi"
        ).distinct()
        # Adding fetches never reduces the version count, so an upsert without deletes is enough.
        self._versions.upsert(build_versions(affected_digests), batch_id)

    def read(self) -> DataFrame:
        """Return the current version history."""
        return self._versions.read()
