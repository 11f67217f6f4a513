"""Base class for jobs that stream landing files into a keyed table with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from headwater.session import temporary_settings
from headwater.sources.batch_tables import UpsertTable
from headwater.sources.schemas import SCHEMAS

# Approximate input size of each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 16 << 30
# State retains every ID seen, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that maintains an output table and its checkpoint in ``folder``.

    Each micro-batch writes to the table last, and that write is idempotent per batch ID. A job can
    therefore be stopped or killed at any point and restarted on the same folder.

    Late data is always processed and deduplicated, so the state of an aggregation job grows with
    the number of IDs seen. The table is bucketed by the first column in ``keys``.
    """

    inputs: ClassVar[Sequence[str]]
    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    precedence: ClassVar[Sequence[str]] = ()
    # Whether the result depends on micro-batches being processed in arrival order.
    needs_order: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = UpsertTable(
            spark, f"{folder}/table", self.schema, self.keys, self.precedence
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the ``inputs`` into the stream whose micro-batches are passed to ``apply``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the job's result as of its last committed micro-batch."""
        return self.table.read()

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval such as ``every="1 minute"``.

        ``partitions`` overrides the session's shuffle partition count. It also sets the number of
        state store partitions, which is fixed on the first run.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._apply_once)
        )
        # Changelog checkpointing takes snapshots only periodically, in the background. availableNow
        # runs upload the new state files instead, so a restart has no changelog to replay.
        defaults = _STATE_STORE_DEFAULTS | {
            _CHANGELOG_SETTING: "true" if every else "false"
        }
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # A query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return writer.start()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table:
            # Written before a crash but not checkpointed: replay only to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.apply(batch_df, batch_id)
