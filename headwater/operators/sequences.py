"""Skew-aware window operators: running aggregates, previous-row lookups and as-of joins.

A window sends all rows for a key to one task, so these operators use a per-key window only for
non-skewed keys. Hot keys are range-partitioned into consecutive slices, each processed by its own
task, and one summary row per slice carries the running aggregate into the subsequent slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    xxhash64,
)

from headwater.operators import skew
from headwater.operators.checkpoints import checkpoint, checkpoint_with, measure

_VALUE = "_value"
_SLICE = "_slice"
_CARRIED = "_carried"
_KEY = "_key"


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null if there is none."""
    return _with_running_aggregate(
        df.withColumn(_VALUE, value), key, order_by, F.max, greatest, output_col
    )


def with_preceding_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows, which is 0 for the first row."""

    def add_null_safe(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    summed_df = _with_running_aggregate(
        df.withColumn(_VALUE, value), key, order_by, F.sum, add_null_safe, output_col
    )
    return summed_df.fillna(0, [output_col])


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` and ``columns`` of the key's preceding row.

    The ``order_by`` values must be unique within each key.
    """
    return with_preceding_max(
        df, key, order_by, struct(*order_by, *columns), "previous"
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    *,
    inclusive: bool,
    forward: bool = False,
) -> DataFrame:
    """Add ``match`` to each probe row: the key's latest earlier event, or its next if ``forward``.

    ``match`` is a struct of the event's non-key columns, or null if there is no such event.
    ``inclusive`` also allows exact timestamp matches. Ties on timestamp are broken by taking the
    greatest event, compared column by column. Null keys and timestamps never match.

    Both sides are unioned into one ordered scan, so a probe row never fans out to multiple events.
    """
    sign = -1 if forward else 1
    event_position = unix_micros(event_time_col) * sign
    event = struct(*(name for name in events.columns if name != key)).alias("event")
    event_rows = events.dropna(subset=[key, event_time_col]).select(
        key,
        event_position.alias("_position"),
        lit(0 if inclusive else 2).alias("_turn"),
        xxhash64(event).alias("_spread"),
        struct(event_position.alias("position"), event).alias(_VALUE),
    )
    # The hash in the sort key lets a slice boundary fall between rows with the same timestamp.
    probe_rows = probes.withColumns(
        {
            "_position": unix_micros(probe_time_col) * sign,
            "_turn": lit(1),
            "_spread": xxhash64(*probes.columns),
        }
    )
    combined_df = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    matched_df = _with_running_aggregate(
        combined_df, key, ["_position", "_turn", "_spread"], F.max, greatest, "_best"
    )
    return matched_df.filter("_turn = 1").select(
        *probes.columns, col("_best.event").alias("match")
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    """Replace the value column with ``output_col``, its aggregate over the key's preceding rows."""
    checkpointed_df, metrics = checkpoint_with(df, rows=count("*"))
    running_agg = aggregate(_VALUE).over(_preceding_rows_window([key], order_by))
    hot_keys = skew.find_hot_keys(checkpointed_df, metrics["rows"], [key])
    if hot_keys is None:
        return checkpointed_df.withColumn(output_col, running_agg).drop(_VALUE)

    hot_keys_df = hot_keys.join_side.select(col(key).alias(_KEY))
    join_condition = col(key).eqNullSafe(col(_KEY))
    non_skewed_result = checkpointed_df.join(
        hot_keys_df, join_condition, "anti"
    ).withColumn(output_col, running_agg)

    # Range boundaries are sampled; checkpoint so both downstream consumers see the same slices.
    slice_count = 1 + metrics["rows"] // skew.hot_key_threshold(
        checkpointed_df, metrics["rows"]
    )
    partitioned_df = checkpointed_df.join(
        hot_keys_df, join_condition, "semi"
    ).repartitionByRange(slice_count, key, *order_by)
    sliced_df = checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))
    slice_key = struct(key, _SLICE).alias(_KEY)
    slice_summaries = sliced_df.groupBy(key, _SLICE).agg(
        aggregate(_VALUE).alias(_VALUE)
    )
    preceding_slices_agg = aggregate(_VALUE).over(
        _preceding_rows_window([key], [_SLICE])
    )
    prefix_aggregates = measure(
        slice_summaries.select(slice_key, preceding_slices_agg.alias(_CARRIED))
    )
    skewed_result = (
        sliced_df.withColumn(
            output_col,
            aggregate(_VALUE).over(_preceding_rows_window([key, _SLICE], order_by)),
        )
        .select("*", slice_key)
        .join(prefix_aggregates.join_side, _KEY)
        .withColumn(output_col, combine(col(output_col), col(_CARRIED)))
    )
    return non_skewed_result.unionByName(
        skewed_result.select(non_skewed_result.columns)
    ).drop(_VALUE)
