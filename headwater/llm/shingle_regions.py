"""Prefix filtering with single shingles as pivots, for sets too distant for any other pivot.

A document is a poor pivot among unrelated texts because all of them are equidistant from it.
Instead, shingles are ordered by ascending frequency, and each set belongs to the region of its
rarest shingle. Reaching the region of its ``r``-th shingle requires removing the preceding
``r - 1``, so only a prefix of its shingles is within the radius. Two similar sets are both within
the radius of their intersection, so both are assigned to the region of that intersection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
    struct,
)

from headwater.llm.corpus import stored
from headwater.operators.skew import lookup_join

_MERGING_STEPS = 2


def assign_shingle_regions(sets_df: DataFrame) -> DataFrame:
    """Return the sorted ``regions`` of each candidate ``row``; matching rows share a region.

    ``sets_df`` has a unique ``row``, its ``pivots``, and ``owed``, the minimum number of pivots it
    shares with any match. The input is scanned several times.
    """
    windows_df = _select_pivot_windows(sets_df)
    for _ in range(_MERGING_STEPS):
        windows_df = _merged(stored(windows_df))
    return windows_df


def _select_pivot_windows(sets_df: DataFrame) -> DataFrame:
    """Map each set to the regions of its shared pivots, skipping the ``owed - 1`` most frequent.

    A region is keyed by its minimum row, which merges the many regions with the same few sets.
    """
    pivots_df = sets_df.selectExpr("row", "explode(pivots) AS pivot")
    counts_df = pivots_df.groupBy("pivot").agg(
        count("*").alias("crowd"), F.min("row").alias("region")
    )
    prefix = expr("slice(meetings.region, 1, size(meetings) - int(owed) + 1)")
    return (
        pivots_df.join(stored(counts_df.filter("crowd > 1")), "pivot")
        .groupBy("row")
        .agg(sort_array(collect_list(struct("crowd", "region"))).alias("meetings"))
        .join(sets_df.select("row", "owed"), "row")
        .filter("size(meetings) >= owed")
        .select("row", sort_array(array_distinct(prefix)).alias("regions"))
    )


def _merged(windows_df: DataFrame) -> DataFrame:
    """Drop singleton regions and merge each remaining one into the lowest region of any member.

    Near-duplicates share many small regions, each of which would receive their full sets. Merging
    preserves every candidate pair, and a few iterations do not chain unrelated texts into one
    oversized region.
    """
    members_df = windows_df.selectExpr(
        "row", "regions[0] AS first", "explode(regions) AS region"
    )
    merges_df = members_df.groupBy("region").agg(
        F.min("first").alias("into"), count("*").alias("sets")
    )
    return (
        lookup_join(members_df, merges_df.filter("sets > 1"), ["region"])
        .groupBy("row")
        .agg(sort_array(collect_set("into")).alias("regions"))
    )
