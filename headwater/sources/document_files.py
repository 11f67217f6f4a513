"""Read and write one file per row, named from row values, which Spark's writers cannot do."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from headwater.sources import filesystem

_MAX_SEGMENT_LENGTH = 200
_DIGEST_LENGTH = 64
# Marks a truncated name. This character is percent-encoded in all other names.
_TRUNCATION_MARKER = "~"
_NAMES_FOLDER = "_names"
# Remote storage has high per-request latency, so each task issues requests concurrently.
_MAX_CONCURRENT_REQUESTS = 16


def encode_path_segment(name: Column) -> Column:
    """Encode a string as a safe path segment, mapping distinct inputs to distinct outputs.

    The encoding prevents path traversal, glob wildcards, overlong names and hidden files.
    """
    escaped = url_encode(name)
    for pattern, code in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_|_$", "%5F"),
    ):
        escaped = regexp_replace(escaped, pattern, code)
    prefix = substring(escaped, 1, _MAX_SEGMENT_LENGTH - _DIGEST_LENGTH - 1)
    truncated = concat_ws(_TRUNCATION_MARKER, prefix, sha2(name, 256))
    return (
        when(name == "", "%")
        .when(length(escaped) > _MAX_SEGMENT_LENGTH, truncated)
        .otherwise(escaped)
    )


def json_path(*segments: Column | str) -> Column:
    """Join ``segments`` into a path such as ``a/b.json``, without encoding them."""
    return concat(concat_ws("/", *segments), lit(".json"))


def write_files(
    files_df: DataFrame, folder: str, render: Callable[[str], str] = str
) -> DataFrame:
    """Lazily render each ``content``, write it to ``folder/<file>`` and return the rendered rows.

    Checkpoint or write the result to trigger the writes. A row is emitted only after its file is
    written, and a failed write fails the job. Task retries are idempotent.
    """

    def write_file(fs: FileSystem, path: str, content: str) -> str:
        rendered = render(content)
        _replace_file(fs, path, rendered)
        return rendered

    return _map_files(files_df, folder, write_file)


def write_files_by_name(
    df: DataFrame,
    folder: str,
    name_cols: Sequence[str],
    render: Callable[[str], str] = str,
) -> DataFrame:
    """Add a ``file`` column derived from ``name_cols`` and write the rows with ``write_files``.

    If a name is truncated, a sidecar file in ``_names`` records the original names.
    """
    path = json_path(*(encode_path_segment(col(name)) for name in name_cols))
    sidecar_flags = array_distinct(
        array(col("file").contains(_TRUNCATION_MARKER), lit(False))
    )
    is_sidecar = col("is_note")
    sidecar_cols = {
        "file": format_string(f"{_NAMES_FOLDER}/%s.txt", sha2("file", 256)),
        "content": to_json(struct("file", array(*name_cols).alias("names"))),
    }
    files_df = df.withColumn("file", path).withColumn("is_note", explode(sidecar_flags))
    output_cols = {
        name: when(is_sidecar, value).otherwise(col(name))
        for name, value in sidecar_cols.items()
    }
    return (
        write_files(files_df.withColumns(output_cols), folder, render)
        .filter(~is_sidecar)
        .drop("is_note")
    )


def read_file_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Read each ``folder/<file>`` into ``content`` (null if missing) without listing folders."""

    def read_file(fs: FileSystem, path: str, _: None) -> str | None:
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                return stream.read().decode(errors="replace")
        except FileNotFoundError:
            return None

    return _map_files(
        files_df.withColumn("content", lit(None).cast("string")), folder, read_file
    )


def read_json_texts(spark: SparkSession, folder: str, depth: int) -> DataFrame:
    """Recursively read all JSON files under ``folder``, including those from other writers.

    Returns ``names`` (the last ``depth`` path segments, decoded to their original values), the
    unparsed ``content`` and ``modified_at``.
    """
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    # Spark reports the path as a URI, which adds a second layer of percent-encoding.
    file = _decode_path_segment(substring_index("_metadata.file_path", "/", -depth))
    files_df = reader.text(folder, wholetext=True).select(
        file.alias("file"),
        col("value").alias("content"),
        col("_metadata.file_modification_time").alias("modified_at"),
    )
    segments = split(regexp_replace("file", r"\.json$", ""), "/")
    names = transform(
        segments,
        lambda part: when(part == "%", "").otherwise(_decode_path_segment(part)),
    )
    if filesystem.exists(spark, sidecar_folder := f"{folder}/{_NAMES_FOLDER}"):
        schema = "file string, names array<string>"
        sidecars_df = spark.read.json(f"{sidecar_folder}/*.txt", schema, multiLine=True)
        files_df = files_df.join(sidecars_df, "file", "left")
        names = coalesce("names", names)
    return files_df.select(names.alias("names"), "content", "modified_at")


def _decode_path_segment(segment: Column) -> Column:
    return coalesce(try_url_decode(replace(segment, lit("+"), lit("%2B"))), segment)


def _map_files(
    files_df: DataFrame, folder: str, func: Callable[..., str | None]
) -> DataFrame:
    """Repartition by ``file`` and replace each ``content`` with ``func(fs, path, content)``."""
    spark = files_df.sparkSession
    uri = filesystem.arrow_uri(spark, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        with ThreadPoolExecutor(
            1 if fs.type_name == "local" else _MAX_CONCURRENT_REQUESTS
        ) as pool:
            for batch in batches:
                paths = (f"{root}/{file}" for file in batch["file"].to_pylist())
                col_index = batch.schema.get_field_index("content")
                contents = list(
                    pool.map(partial(func, fs), paths, batch[col_index].to_pylist())
                )
                yield batch.set_column(
                    col_index, "content", pa.array(contents, batch[col_index].type)
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files_df.repartition(num_partitions, "file").mapInArrow(
        process_partition, files_df.schema
    )


def _replace_file(fs: FileSystem, path: str, content: str) -> None:
    # Object store writes are atomic; other file systems need a temp file and a rename.
    needs_rename = fs.type_name in ("local", "hdfs")
    folder = posixpath.dirname(path)
    target = f"{folder}/.{uuid.uuid4().hex}.tmp" if needs_rename else path
    if needs_rename:
        fs.create_dir(folder)
    with fs.open_output_stream(target, compression=None) as stream:
        stream.write(content.encode())
    if needs_rename:
        fs.move(target, path)
