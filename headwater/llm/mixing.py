"""Weighted source mixing using hash-threshold sampling, without sorting documents.

Each source is repeated for as many full epochs as fit its target. The remainder is sampled by hash:
documents that hash below the source's threshold get one extra copy. The threshold comes from a
histogram of word counts per hash bucket, refining only the bucket where the budget runs out. Hashes
do not depend on the targets, so the mix for a smaller budget is a subset of that for a larger one.

Sources can have high cardinality (e.g. web crawl hosts), so they are never collected in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from headwater.llm.corpus import (
    SEEDED_HASH_BITS,
    WORD_PATTERN,
    seeded_hash,
    stored,
    sanitize_text,
)
from headwater.operators.checkpoints import MeasuredFrame, checkpoint_with, measure
from headwater.operators.sequences import with_preceding_sum

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_BITS_PER_LEVEL = 10


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weight sources by name; the ``None`` key matches documents with a null source."""

    def add_weight(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weight


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weight(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"queue": lit(0), "nameless": isnull("source")})
        ranked = with_preceding_sum(
            keyed, "queue", ["nameless", "source"], lit(1), "rank"
        )
        weight = lit(list(weights))[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weight


def tempered_weights(exponent: float) -> WeightFunction:
    """Weight sources by size raised to ``exponent``: 1 is proportional and 0 is uniform."""
    return lambda sources: sources.withColumn(
        "weight", F.pow("source_size", lit(exponent))
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that sets the number of copies of each document; see ``plan_mix``."""

    documents: DataFrame
    sizes: DataFrame
    quotas: MeasuredFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return each row's ``size`` and ``copies``, with its source's size and target."""
        keyed = self.sizes.select(
            struct("doc_id", "size").alias("row"), "origin", "draw"
        )
        return self._with_copies(keyed).select(
            "row.doc_id", "origin.source", "row.size", "source_size", "target", "copies"
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        keyed = self.documents.select(
            struct("*").alias("row"), _source_key(), _sampling_key(self.seed)
        )
        explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed).select("row", explode_copies).select("row.*")

    def _with_copies(self, keyed: DataFrame) -> DataFrame:
        """Add quotas and ``copies``. Of the rows at the threshold, ``tied`` get an extra copy."""
        joined = keyed.join(self.quotas.join_side, "origin")
        joined = joined.withColumn("copies", expr("epochs + int(draw < threshold)"))
        if self.quotas.frame.filter("tied > 0").isEmpty():
            return joined
        is_tied = expr("tied > 0 AND draw = threshold")
        tiebreakers = {
            "content": expr("xxhash64(string(row))"),
            "part": spark_partition_id(),
        }
        ties = joined.filter(is_tied).withColumns(tiebreakers)
        ranked_ties = with_preceding_sum(
            ties, "origin", list(tiebreakers), lit(1), "place"
        )
        resolved_ties = ranked_ties.withColumn(
            "copies", expr("copies + int(place < tied)")
        )
        return joined.filter(~is_tied).union(resolved_ties.select(joined.columns))


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count to sources by weight, and sample to match.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed
    by weight. A source's sampled word count is within half a document of its target.

    A null source is treated as a separate source, and null text counts as zero words. Sources with
    no words or no positive weight are excluded. Rows with the same ``doc_id`` and ``text`` are
    sampled together, unless the target is reached within that group. Empty input gives an empty mix.
    """
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    sizes = stored(documents.select("doc_id", _source_key(), size, _sampling_key(seed)))
    sources = sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = measure(
        _compute_source_targets(weight_fn(sources), budget, max_copies)
    ).frame
    thresholds = _compute_sampling_thresholds(
        sizes, targets.filter("remaining > 0").select("origin", "remaining")
    )
    quotas = targets.drop("remaining").join(thresholds, "origin", "left")
    return MixPlan(
        documents, sizes, measure(quotas.fillna(0, ["threshold", "tied"])), seed
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_key(seed: int) -> Column:
    return seeded_hash(seed, "doc_id", col("text").cast("string")).alias("draw")


def _compute_source_targets(
    weighted_sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and ``remaining`` words."""
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    capacity = (
        when(weight > 0, col("source_size") * max_copies).otherwise(0).alias("capacity")
    )
    sources, metrics = checkpoint_with(
        weighted_sources.select(
            _source_key(), "source_size", weight.alias("weight"), capacity
        ),
        words=coalesce(F.sum("source_size"), lit(0)),
    )
    words_per_weight = _solve_words_per_weight(sources, budget * metrics["words"])
    target = least("capacity", words_per_weight * col("weight")).alias("target")
    return (
        sources.select("origin", "source_size", target)
        .withColumn("epochs", floor(col("target") / greatest("source_size", lit(1))))
        .withColumn("remaining", expr("target - epochs * source_size"))
    )


def _solve_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Solve for words per unit weight, redistributing excess until no more sources hit their cap.

    This is Newton's method on a concave function, so it converges fast however many are capped.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("capacity") <= words_per_weight * col("weight")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("capacity")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_sampling_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the hash threshold per source that samples closest to its ``remaining`` words.

    Duplicate rows share a hash; ``tied`` is the number of rows at the ``threshold`` to also include.
    """
    boundaries = measure(budgets.withColumn("prefix", lit(0)))
    cumulative_window = Window.partitionBy("origin").orderBy("prefix")
    for bits in range(SEEDED_HASH_BITS, 0, -_BITS_PER_LEVEL):
        bucket = shiftright("draw", bits - _BITS_PER_LEVEL).alias("prefix")
        histogram = (
            sizes.join(boundaries.join_side, "origin")
            .filter((col("size") > 0) & (shiftright("draw", bits) == col("prefix")))
            .groupBy("origin", "remaining", bucket)
            .agg(
                F.sum("size").alias("words"),
                count("*").alias("documents"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        remaining = col("remaining") - (
            F.sum("words").over(cumulative_window) - col("words")
        )
        boundaries = measure(
            histogram.withColumn("remaining", remaining).filter(
                "remaining >= 0 AND remaining < words"
            )
        )
        if boundaries.frame.filter("lowest < highest").isEmpty():
            break
    rows_needed = expr("floor(remaining * documents / words + 0.5)")
    return boundaries.frame.withColumn("needed", rows_needed).selectExpr(
        "origin",
        "lowest + needed div documents AS threshold",
        "needed % documents AS tied",
    )
