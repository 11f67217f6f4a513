"""Backfill an incremental job by replaying historical data period by period, in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from headwater.operators.checkpoints import estimated_bytes
from headwater.streaming.job import MAX_BYTES_PER_BATCH, StreamJob, read_landing_stream

DEFAULT_PERIODS = 3


def split_landing_periods(
    df: DataFrame, clock: str, periods: int = DEFAULT_PERIODS
) -> list[Column]:
    """Return filters that split all ``clock`` values into consecutive ranges of similar row count."""
    quantiles = [i / periods for i in range(1, periods)]
    bounds = (
        df.agg(percentile_approx(unix_micros(clock), quantiles)).first()[0]
        if quantiles
        else []
    )
    after_bounds = [
        col(clock) > timestamp_micros(lit(bound)) for bound in sorted(set(bounds or ()))
    ]
    return [
        after_start & ~after_end
        for after_start, after_end in pairwise([lit(True), *after_bounds, lit(False)])
    ]


def backfill(
    job: StreamJob,
    *tables: DataFrame,
    clock: str = "landed_at",
    periods: int = DEFAULT_PERIODS,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    partitions: int | None = None,
) -> DataFrame:
    """Run a new job over the historical data for its ``inputs`` and return its result.

    Each period is appended to ``<job folder>/landing/<table>``. The job processes it and stops, so
    each later period resumes from the checkpoint. Afterwards the job can run continuously on the
    same folders. Columns that the job does not use may be omitted from ``tables``.

    A period is split into micro-batches by file. If the job sets ``needs_order``, shorter periods
    limit the batch size instead. ``partitions`` overrides the number of state store partitions.
    """
    folders = {name: f"{job.folder}/landing/{name}" for name in job.inputs}
    byte_limit = None if job.needs_order else max_bytes_per_batch
    if job.needs_order and tables[0].inputFiles():
        periods = max(periods, -(-estimated_bytes(tables[0]) // max_bytes_per_batch))
    for period_filter in split_landing_periods(tables[0], clock, periods):
        for df, folder in zip(tables, folders.values(), strict=True):
            df.filter(period_filter).write.parquet(folder, mode="append")
        streams = [
            read_landing_stream(job.spark, path, name, byte_limit)
            for name, path in folders.items()
        ]
        job.start(*streams, partitions=partitions).awaitTermination()
    return job.read()
