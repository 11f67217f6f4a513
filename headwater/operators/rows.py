"""Row and partition utilities for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

_COPIES_PER_CHUNK = 1 << 16


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated only once.

    After a plain projection, Catalyst inlines the whole expression into every downstream filter on
    the column. A generator prevents this while still allowing predicate pushdown on other columns.
    """
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*aliased_cols))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits for CPU-heavy work; leave a large scan unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def distribute_copies(
    rows: DataFrame, count_col: str, num_partitions: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Split each row's repeat count in ``count_col`` into bounded chunks and repartition them.

    This lets many tasks share the expansion of a row, even one with billions of copies. With
    ``order_by``, the chunks are range-partitioned and sorted within each partition.
    """
    remaining_counts = sequence(col(count_col), lit(1), lit(-_COPIES_PER_CHUNK))
    chunks = rows.withColumn(count_col, explode(remaining_counts))
    if order_by:
        chunks = chunks.repartitionByRange(
            num_partitions, *order_by, count_col
        ).sortWithinPartitions(*order_by)
    else:
        chunks = chunks.repartition(num_partitions)
    return chunks.withColumn(count_col, least(count_col, lit(_COPIES_PER_CHUNK)))


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col`` without a shuffle, then drop that column."""
    return rows.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )
