"""Checkpoint intermediate results to shared storage and measure their size in the same pass.

Checkpoints survive executor loss and truncate the lineage of iterative jobs.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from headwater import workspace

_BYTES_PER_FIELD = 16


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame backed by the checkpoint."""
    workspace.configure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return checkpoint(observed), observation.get


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows``; for a scan, the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialised DataFrame with its row count and in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the session's broadcast threshold."""
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    @cached_property
    def join_side(self) -> DataFrame:
        """The DataFrame, hinted so that a join broadcasts it if and only if it is small."""
        if self.is_small:
            return broadcast(self.frame)
        # Spark's size estimate can be far too low after an explode. Force a sort-merge join only
        # in that case, because the hint also prevents broadcasting the other side of the join.
        is_underestimated = estimated_bytes(self.frame) <= broadcast_limit(
            self.frame.sparkSession
        )
        return self.frame.hint("merge") if is_underestimated else self.frame


def measure(rows: DataFrame) -> MeasuredFrame:
    """Checkpoint ``rows`` and record the row count and size."""
    df, metrics = checkpoint_with(rows, **_size_metrics(rows))
    return MeasuredFrame(df, **metrics)


def measure_as_table(rows: DataFrame) -> MeasuredFrame:
    """Write ``rows`` to a scratch Parquet table and record the row count and size.

    A checkpoint inherits its plan's size estimate, and iterative self-joins multiply those
    estimates until query planning takes minutes. Reading back from a table resets the statistics.
    """
    spark = rows.sparkSession
    path = workspace.new_scratch_path(spark, "working-table")
    observed, observation = _observe_metrics(rows, _size_metrics(rows))
    observed.write.parquet(path)
    return MeasuredFrame(
        spark.read.schema(rows.schema).parquet(path), **observation.get
    )


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *aliased_metrics), observation


def _size_metrics(rows: DataFrame) -> dict[str, Column]:
    fields = rows.schema.fields
    row_bytes = lit(_BYTES_PER_FIELD * len(fields))
    for field in filter(_is_variable_width, fields):
        row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return {"rows": count("*"), "size_bytes": coalesce(F.sum(row_bytes), lit(0))}


def _is_variable_width(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, (StringType, BinaryType)) or not isinstance(
        data_type, AtomicType
    )
