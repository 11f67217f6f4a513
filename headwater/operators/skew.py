"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from headwater.operators.checkpoints import MeasuredFrame, measure

# Session config: the maximum number of rows per key that a single task should process.
HOT_KEY_SETTING = "spark.headwater.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 200_000
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Each input row of a many-to-many join yields many output rows, so its hot key threshold is lower.
_ASSUMED_FAN_OUT = 20
_ROUTE_COLUMN = "_route"


def rows_per_task(df: DataFrame) -> int:
    """Return the session's configured row limit for a single task."""
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def hot_key_threshold(df: DataFrame, row_count: int, fan_out: int = 1) -> int:
    """Return the row count above which a key is hot, scaled with the data to keep hot keys few."""
    return max(rows_per_task(df) // fan_out, row_count // _MAX_HOT_KEYS, 1)


def find_hot_keys(
    materialized_df: DataFrame, row_count: int, keys: Sequence[str], fan_out: int = 1
) -> MeasuredFrame | None:
    """Return the hot keys and the number of splits (``pieces``) each needs, or None if none is hot.

    Key sizes are estimated from a sample. This affects only partitioning, never the results.
    """
    threshold = hot_key_threshold(materialized_df, row_count, fan_out)
    if row_count <= threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    num_splits = ceil(count("*") / (fraction * threshold)).alias("pieces")
    hot_keys = measure(
        materialized_df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_splits)
        .filter("pieces > 1")
    )
    return hot_keys if hot_keys.rows else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-aware many-to-one join on inputs of any size.

    Adaptive query execution (AQE) can split a skewed partition only if both sides come directly
    from a shuffle, and a lookup just grouped by the join key is not reshuffled. Also joining on the
    key's hash forces that shuffle, which tells AQE whether the lookup is small enough to broadcast.
    """
    key_hash = xxhash64(*join_keys)
    joined_df = df.withColumn(_ROUTE_COLUMN, key_hash).join(
        lookup_df.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *join_keys], how
    )
    return joined_df.drop(_ROUTE_COLUMN)


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, salting hot keys on either side.

    Adaptive query execution detects skew from a join's input size, but here the output is what is
    large. Rows with a hot key are therefore hashed into salt buckets, and matching rows on the
    other side are replicated to every bucket.
    """
    inputs = [measure(left), measure(right)]
    sides = [side.frame for side in inputs]
    salt_cols = []
    for salted_side, replicated_side in ((0, 1), (1, 0)):
        hot_keys = find_hot_keys(
            inputs[salted_side].frame,
            inputs[salted_side].rows,
            join_keys,
            _ASSUMED_FAN_OUT,
        )
        if hot_keys is None:
            continue
        salt_cols.append(f"_salt{salted_side}")
        num_buckets = coalesce("pieces", lit(1))
        hashed_salt = pmod(xxhash64(*inputs[salted_side].frame.columns), num_buckets)
        exploded_salts = explode(sequence(lit(0), num_buckets - 1))
        for side, salt in (
            (salted_side, hashed_salt),
            (replicated_side, exploded_salts),
        ):
            with_bucket_counts = sides[side].join(
                hot_keys.join_side, list(join_keys), "left"
            )
            sides[side] = with_bucket_counts.withColumn(salt_cols[-1], salt).drop(
                "pieces"
            )
    if salt_cols:
        # An explicit partition count stops AQE from coalescing the small salted partitions.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sides = [
            side.repartition(num_partitions, *join_keys, *salt_cols) for side in sides
        ]
    return sides[0].join(sides[1], [*join_keys, *salt_cols]).drop(*salt_cols)
