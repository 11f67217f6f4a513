"""Parquet tables with idempotent writes, keyed by batch id.

Files are never modified in place, so a job that fails mid-write leaves the table unchanged and can
safely retry the batch.
"""

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from headwater.operators.latest import get_latest_records
from headwater.session import temporary_settings
from headwater.sources import filesystem
from headwater.sources.tables import empty_frame

# Session config key for a new table's bucket count. Defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.headwater.tableBuckets"
SEGMENTS_PER_BUCKET = 8
_BATCH, _BUCKET = "_batch", "bucket"


@dataclass(frozen=True)
class BatchFolders:
    """A table with one folder per batch, for a few batches (e.g. crawls) arriving in any order."""

    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> dict[int, str]:
        """Return the folder of each committed batch, keyed by batch id."""
        folders = filesystem.list_successful_attempts(
            self.spark, f"{self.path}/batch_*"
        )
        return {
            int(re.search(r"batch_(-?\d+)/[^/]+$", folder)[1]): folder
            for folder in folders
        }

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch, unless that batch is already committed."""
        batch_path = f"{self.path}/batch_{batch_id}"
        if not filesystem.list_successful_attempts(self.spark, batch_path):
            filesystem.with_success_marker(rows.write).parquet(
                filesystem.new_attempt_folder(batch_path)
            )

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_folders = self.batches()
        selected_ids = (
            batch_folders.keys()
            if batch_ids is None
            else batch_folders.keys() & batch_ids
        )
        return _read_folders(
            self.spark,
            [batch_folders[batch_id] for batch_id in selected_ids],
            self.schema,
        )


@dataclass
class _Manifest:
    """A table's last committed batch and each bucket's (folder, size) segments, oldest first."""

    buckets: int
    batch_id: int = -1
    segments: dict[str, list[tuple[str, int]]] = field(default_factory=dict)


class LogTable:
    """An append-only table for any number of batches with increasing ids.

    Rows are hash-bucketed on ``bucket_by``, and a manifest tracks each bucket's active segments.
    A batch therefore lists only its own output files and can read just the buckets it touches.
    When a bucket has too many segments, the newest are compacted; an older segment is rewritten
    only once the combined size of the newer ones reaches its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._bucket_by = bucket_by
        self._schema = f"{schema}, {_BATCH} bigint"
        self._versions = 0
        num_buckets = spark.conf.get(
            BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._known = _Manifest(int(num_buckets))

    def __contains__(self, batch_id: int) -> bool:
        return batch_id < self.next_batch_id()

    def next_batch_id(self) -> int:
        """Return the id following the last committed batch."""
        return self._manifest().batch_id + 1

    def size_bytes(self) -> int:
        """Return the total size of the active data files in bytes."""
        return sum(
            size
            for bucket_segments in self._manifest().segments.values()
            for _, size in bucket_segments
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``. Replaying a committed batch is a no-op."""
        if batch_id in self:
            return
        segments = {
            bucket: list(bucket_segments)
            for bucket, bucket_segments in self._known.segments.items()
        }
        self._write(rows.withColumn(_BATCH, lit(batch_id).cast("bigint")), segments)
        if to_compact := [
            folder
            for bucket_segments in segments.values()
            for folder in _pop_segments_to_compact(bucket_segments)
        ]:
            self._write(self._merged(to_compact), segments)
        manifest_json = json.dumps(
            asdict(_Manifest(self._known.buckets, batch_id, segments))
        )
        filesystem.write_text(
            self._spark, self._manifest_file(self._versions), manifest_json
        )

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the buckets of the ``bucket_by`` keys in ``near``.

        Whole buckets are read, so the result may include other keys. ``before`` excludes rows from
        that batch id onward.
        """
        segments = self._manifest().segments
        buckets = segments.keys()
        if segments and near is not None:
            buckets &= {
                str(row[0]) for row in near.select(self._bucket()).distinct().collect()
            }
        df = self._merged(
            [folder for bucket in sorted(buckets) for folder, _ in segments[bucket]]
        )
        return (df if before is None else df.filter(col(_BATCH) < before)).drop(_BATCH)

    def _merged(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._path}/data/{folder}" for folder in folders]
        return _read_folders(self._spark, paths, self._schema)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._bucket_by), lit(self._known.buckets))

    def _write(self, rows: DataFrame, segments: dict[str, list]) -> None:
        attempt_path = filesystem.new_attempt_folder(f"{self._path}/data")
        # Stateful streaming disables AQE, so Spark would ignore the rebalance hint and every task
        # would write a file to every bucket. Enabling it is safe: the stateful plan is already fixed.
        with temporary_settings(
            rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            bucketed_df = rows.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(attempt_path)
        segment_sizes = Counter()
        for file, size in filesystem.file_sizes(
            self._spark, f"{attempt_path}/*/part-*"
        ).items():
            segment_sizes["/".join(file.split("/")[-3:-1])] += size
        for folder, size in segment_sizes.items():
            segments.setdefault(folder.partition("=")[2], []).append((folder, size))

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, using exponential search since versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self._spark, self._manifest_file(version))

        next_version, offset = self._versions, 0
        while not is_missing(next_version + offset):
            offset = 2 * offset + 1
        if offset:
            self._versions = bisect_left(
                range(next_version + offset), True, next_version, key=is_missing
            )
            manifest_json = filesystem.read_text(
                self._spark, self._manifest_file(self._versions - 1)
            )
            self._known = _Manifest(**json.loads(manifest_json))
        return self._known

    def _manifest_file(self, version: int) -> str:
        return f"{self._path}/manifests/{version}.json"


class UpsertTable(LogTable):
    """A merge-on-read table that returns the row with the highest ``precedence`` for each key.

    Ties are resolved by the latest batch. Rows are bucketed by the first column in ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, keys[0])
        self._keys = keys
        self._order = [*precedence, _BATCH]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace ``rows``. Replaying a committed batch is a no-op."""
        self.add(rows, batch_id)

    def _merged(self, folders: list[str]) -> DataFrame:
        return get_latest_records(super()._merged(folders), self._keys, self._order)


def _pop_segments_to_compact(segments: list[tuple[str, int]]) -> list[str]:
    """If a bucket exceeds the segment limit, pop segments to compact and return their folders."""
    folders, total_size = [], 0
    if len(segments) > SEGMENTS_PER_BUCKET:
        while len(folders) < 2 or (segments and segments[-1][1] <= total_size):
            folder, size = segments.pop()
            folders.append(folder)
            total_size += size
    return folders


def _read_folders(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_frame(spark, schema)
    )
