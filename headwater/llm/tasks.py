"""Helpers for NumPy code in Spark tasks: batch slicing, model broadcasts and array aggregation."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SLICE_BYTES = 2 << 20
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 << 20
_VALUES_PER_CHUNK = 1 << 15
_FAN_IN = 256


class _CloudpickleWrapper:
    """Serializes a value and its code with cloudpickle, since broadcasts use plain pickle."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size; each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def chunk_offsets(sizes: np.ndarray, limit: int) -> list[int]:
    """Return the offsets of chunks whose size, excluding their last item, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of a few megabytes to bound memory usage.

    Workers are reused across tasks, so Arrow is switched to the same allocator as NumPy, and the
    memory freed by both is returned to the OS after the last slice.
    """
    pa.set_memory_pool(pool := pa.system_memory_pool())
    sizes = pc.binary_length(values).to_numpy()
    yield from (
        slice(*bounds) for bounds in pairwise(chunk_offsets(sizes, _SLICE_BYTES))
    )
    pool.release_unused()


def map_slices(
    rows: DataFrame, column: str, func: Task, schema: str | StructType
) -> DataFrame:
    """Like ``mapInArrow``, with a few megabytes of the non-null ``column`` in each batch."""
    _limit_arrow_batch_bytes(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[span] for batch in batches for span in iter_slices(batch[column])
        )

    return rows.mapInArrow(apply, schema)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF returning ``kind`` that processes non-null values in small slices."""
    _limit_arrow_batch_bytes(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(values[span]) for span in iter_slices(values)])

    return arrow_udf(apply, kind)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into one array of structs."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def sum_arrays(
    rows: DataFrame,
    terms: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Sum all arrays that ``terms`` yields for the slices of a single-column DataFrame.

    Each task computes a partial sum, which is split into chunks and combined by tree aggregation.
    Fan-in stays bounded regardless of the partition count, and the driver collects only one array.
    """
    schema = "branch bigint, start bigint, chunk binary"

    def serialize_chunk(branch: int, start: int, values: np.ndarray) -> pa.RecordBatch:
        row = {"branch": branch // _FAN_IN, "start": start, "chunk": values.tobytes()}
        return pa.RecordBatch.from_pylist([row])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(terms(batches), np.zeros(shape)).ravel()
        for start in range(0, partial_sum.size, _VALUES_PER_CHUNK):
            if (values := partial_sum[start : start + _VALUES_PER_CHUNK]).any():
                yield serialize_chunk(TaskContext.get().partitionId(), start, values)

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for branch, start, chunk in zip(*batch.columns):
                sums[branch.as_py(), start.as_py()] += np.frombuffer(chunk.as_py())
        yield from (serialize_chunk(*key, values) for key, values in sums.items())

    chunks_df = map_slices(rows, *rows.columns, sum_partition, schema)
    num_branches = rows.rdd.getNumPartitions()
    while num_branches > 1:
        chunks_df = chunks_df.repartition("branch", "start").mapInArrow(
            sum_chunks, schema
        )
        num_branches = -(-num_branches // _FAN_IN)
    total = np.zeros(shape).ravel()
    for _, start, chunk in chunks_df.collect():
        total[start : start + _VALUES_PER_CHUNK] += np.frombuffer(chunk)
    return total.reshape(shape)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured; each batch is buffered several times."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
