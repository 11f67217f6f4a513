"""Shared helpers for document tables: text sanitization, row keys and fold assignment."""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    floor,
    lit,
    log2,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from headwater import workspace
from headwater.operators.checkpoints import broadcast_limit, measure
from headwater.sources.tables import write_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SEEDED_HASH_BITS = 60
# Broadcasting keys avoids shuffling all document text, so this limit is higher than usual.
_KEY_BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_hash() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` is non-null and its string CRC-32 mod ``num_folds`` is ``fold``."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom integer of ``SEEDED_HASH_BITS`` bits."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - SEEDED_HASH_BITS)


def make_temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in shared storage, so it survives executor loss."""
    return write_table(df, workspace.new_scratch_path(df.sparkSession, "corpus"))


def collect_top_k(
    df: DataFrame, count_col: str, tiebreak_col: str, limit: int
) -> pa.Table:
    """Collect the top ``limit`` rows by ``count_col`` descending, then ``tiebreak_col`` ascending.

    ``df`` should be materialized. A naive top-k would send ``limit`` rows from every partition to
    one task, so rows are first filtered by a threshold derived from a histogram of the counts.
    """
    bucket = floor(log2(count_col) * 4)
    min_bucket, total_rows = 0, 0
    for min_bucket, bucket_rows in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + bucket_rows) >= limit:
            break
    return (
        df.filter(bucket >= min_bucket)
        .orderBy(desc(count_col), tiebreak_col)
        .limit(limit)
        .toArrow()
    )


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table for a join with documents: broadcast if small, else shuffled."""
    measured = measure(keys)
    if (
        broadcast_limit(keys.sparkSession) >= 0
        and measured.size_bytes <= _KEY_BROADCAST_BYTES
    ):
        return broadcast(measured.frame)
    return measured.join_side


def filter_by_keys(
    documents: DataFrame, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose ``doc_id`` and ``text_hash`` are in ``keys``; ``anti`` drops them."""
    key_col = make_temp_column_name()
    join_keys = prepare_join_keys(
        keys.select(struct("doc_id", "text_hash").alias(key_col)).distinct()
    )
    return documents.join(join_keys, struct("doc_id", text_hash()) == col(key_col), how)
