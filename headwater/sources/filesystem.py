"""File utilities for writers, usable on any file system that Spark supports."""

import os
import posixpath
import shutil
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_COPY_BYTES = 8 << 20
_RANGES_PER_TASK = 8


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that tasks use to access ``path`` through PyArrow."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, without listing any folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching ``pattern`` to its size in bytes, sorted by path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return dict(
        sorted((status.getPath().toString(), status.getLen()) for status in statuses)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, sorted."""
    return list(file_sizes(spark, pattern))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, raising ``OSError`` if Hadoop's rename returns false."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def supports_native_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` can concatenate files without copying data."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concat_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate ``parts``, which must all be non-empty, into a new file.

    If ``supports_native_concat``, the parts must be in the target's folder and are consumed. On a
    mounted file system, tasks write byte ranges in parallel. Other file systems support only
    sequential writes, so a single executor streams the parts into the target.
    """
    if supports_native_concat(spark, target):
        fs, hadoop_path = _resolve_hadoop_path(spark, target)
        sources = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(parts)
        )
        sources[:] = [_resolve_hadoop_path(spark, part)[1] for part in parts]
        fs.create(hadoop_path).close()
        fs.concat(hadoop_path, sources)
    elif arrow_uri(spark, target).startswith("file:"):
        _copy_in_ranges(spark, parts, target)
    else:
        _copy_as_stream(spark, parts, target)


def _copy_in_ranges(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    uris = [arrow_uri(spark, part) for part in parts]
    resolved_parts = (_resolve_hadoop_path(spark, part) for part in parts)
    offsets = [
        0,
        *accumulate(fs.getFileStatus(part).getLen() for fs, part in resolved_parts),
    ]
    size = offsets[-1]
    temp_path = f"{target}.{uuid.uuid4().hex}.tmp"
    _, local_path = FileSystem.from_uri(arrow_uri(spark, temp_path))
    os.makedirs(posixpath.dirname(local_path), exist_ok=True)
    with open(local_path, "xb") as temp_file:
        temp_file.truncate(size)

    def read_range(start: int) -> Iterator[bytes]:
        end = min(start + _COPY_BYTES, size)
        for i in range(bisect_right(offsets, start) - 1, bisect_left(offsets, end)):
            chunk_start = max(start, offsets[i])
            chunk_end = min(end, offsets[i + 1])
            fs, source = FileSystem.from_uri(uris[i])
            with fs.open_input_file(source) as part:
                yield part.read_at(chunk_end - chunk_start, chunk_start - offsets[i])

    def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Task retries are idempotent: every attempt writes the same bytes at the same offsets.
        # Ranges are page-aligned, so clients of a network mount never write to the same page.
        bytes_written = 0
        with open(local_path, "r+b") as output:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                output.seek(start)
                bytes_written += sum(map(output.write, read_range(start)))
        yield pa.record_batch([[bytes_written]], ["written"])

    num_tasks = size // (_COPY_BYTES * _RANGES_PER_TASK) + 1
    results = (
        spark.range(0, size, _COPY_BYTES, num_tasks)
        .mapInArrow(copy_ranges, "written long")
        .collect()
    )
    if sum(result.written for result in results) != size:
        raise OSError(f"the parts of {target} changed while they were copied")
    rename(spark, temp_path, target)


def _copy_as_stream(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    uris = [arrow_uri(spark, part) for part in parts]
    target_uri = arrow_uri(spark, target)

    def copy_parts(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt writes its own temp file, so a zombie task cannot corrupt the output.
        suffix = f".{uuid.uuid4().hex}.tmp"
        fs, path = FileSystem.from_uri(target_uri + suffix)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path, compression=None) as output:
            for source_fs, source in map(FileSystem.from_uri, uris):
                with source_fs.open_input_stream(source, compression=None) as part:
                    shutil.copyfileobj(part, output, _COPY_BYTES)
        yield pa.record_batch([[suffix]], ["ending"])

    (result,) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(copy_parts, "ending string")
        .collect()
    )
    rename(spark, target + result.ending, target)


def new_attempt_folder(parent: str) -> str:
    """Return a unique folder path for a write attempt, so retries need no cleanup."""
    return f"{parent}/attempt-{uuid.uuid4().hex}"


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to emit the ``_SUCCESS`` marker used by ``list_successful_attempts``."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_success_marker(spark: SparkSession, attempt: str) -> None:
    """Write the ``_SUCCESS`` marker used by ``list_successful_attempts``."""
    write_text(spark, f"{attempt}/{_SUCCESS_MARKER}", "")


def list_successful_attempts(spark: SparkSession, parent: str) -> list[str]:
    """Return the attempt folders with a ``_SUCCESS`` marker. ``parent`` may contain wildcards."""
    markers = glob(spark, f"{parent}/attempt-*/{_SUCCESS_MARKER}")
    return [posixpath.dirname(marker) for marker in markers]
