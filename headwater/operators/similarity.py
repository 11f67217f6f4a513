"""An exact set-similarity self-join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from headwater.operators.checkpoints import checkpoint
from headwater.operators.sequences import with_preceding_sum
from headwater.operators.skew import lookup_join, salted_join


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``members`` must hold distinct ``(owner, item)`` pairs. The result has the owners ``first`` and
    ``second`` in sorted order, the number of ``shared`` items and the ``similarity``.

    Identical sets are deduplicated before comparison, and candidate pairs are generated only from
    each set's rarest items (prefix and positional filtering; Xiao et al., 2008). Neither step drops
    a matching pair, and an item does not generate candidates merely because it is frequent.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    threshold_ratio = Fraction(str(threshold))
    members = checkpoint(members.toDF("owner", "item"))

    # Fingerprint each set by its size and two order-independent hashes.
    hashes = [
        bit_xor(xxhash64(lit(seed), "item")).alias(seed) for seed in ("low", "high")
    ]
    fingerprint = struct(count("*").alias("size"), *hashes).alias("content")
    meets_min_size = col("content.size") >= min_size
    owners = checkpoint(
        members.groupBy("owner").agg(fingerprint).filter(meets_min_size)
    )
    items = checkpoint(
        members.join(owners, "owner").select("content", "item").distinct()
    )

    overlaps = (
        _candidates(items, threshold_ratio)
        .join(items.toDF("small", "item"), "small")
        .join(items.toDF("large", "item"), ["large", "item"], "semi")
        .groupBy("small", "large")
        .agg(count("*").alias("shared"))
    )
    duplicate_sets = owners.groupBy("content").count().filter("count > 1")
    identical_pairs = duplicate_sets.selectExpr(
        "content AS small", "content AS large", "content.size AS shared"
    )
    union_size = expr("small.size + large.size - shared")
    similar_pairs = (
        overlaps.unionByName(identical_pairs)
        .filter(
            col("shared") * threshold_ratio.denominator
            >= union_size * threshold_ratio.numerator
        )
        .withColumn("similarity", col("shared") / union_size)
    )
    pairs_with_small_owner = similar_pairs.join(owners.toDF("one", "small"), "small")
    return (
        salted_join(pairs_with_small_owner, owners.toDF("other", "large"), ["large"])
        .filter("small <> large OR one < other")
        .select(least("one", "other"), greatest("one", "other"), "shared", "similarity")
        .toDF("first", "second", "shared", "similarity")
    )


def _candidates(items: DataFrame, threshold_ratio: Fraction) -> DataFrame:
    """Return the ``(small, large)`` set pairs that pass the prefix and positional filters."""
    frequencies = items.groupBy("item").agg(count("*").alias("frequency"))
    items_with_frequency = lookup_join(items, frequencies, ["item"])
    ranked_items = with_preceding_sum(
        items_with_frequency, "content", ["frequency", "item"], lit(1), "rarer"
    )
    # The overlap of two sets is bounded by the suffix that starts at their rarest shared item.
    numerator = threshold_ratio.numerator
    denominator = threshold_ratio.denominator
    set_size = col("content.size")
    suffix_size = col("onward")
    items_with_suffix_size = ranked_items.selectExpr(
        "content", "item", "content.size - rarer AS onward"
    )
    large_prefixes = items_with_suffix_size.filter(
        suffix_size * denominator >= set_size * numerator
    )
    small_prefixes = items_with_suffix_size.filter(
        suffix_size * (denominator + numerator) >= set_size * 2 * numerator
    )
    pairs = salted_join(
        small_prefixes.toDF("small", "item", "small_onward"),
        large_prefixes.toDF("large", "item", "large_onward"),
        ["item"],
    )
    max_overlap = least("small_onward", "large_onward")
    can_meet_threshold = (
        max_overlap * (denominator + numerator)
        >= expr("small.size + large.size") * numerator
    )
    return (
        pairs.filter(expr("small < large") & can_meet_threshold)
        .select("small", "large")
        .distinct()
    )
