"""Toxicity lexicon training using log-odds with an informative Dirichlet prior.

A term's features are the full term and its short prefixes, so that forms of the same stem pool
their counts. Frequency is measured as the number of distinct preceding terms, so that duplicates
of one toxic text do not inflate the scores of all its words.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    concat,
    count_if,
    explode,
    expr,
    inline,
    left,
    lit,
    log,
    struct,
    when,
)

from headwater.llm.corpus import seeded_hash, stored
from headwater.llm.tasks import map_slices, share, sliced_udf
from headwater.llm.words import hash_strings, lookup_indices, split_terms
from headwater.operators.checkpoints import MeasuredFrame, measure

FOLDS = 4
MIN_LOG_ODDS = 2.5
_STEM_LENGTHS = (4, 5, 6, 7)
_END_OF_TERM = " "
# Prior pseudocount, split between toxic and clean text in proportion to their total term counts.
_PRIOR_COUNT = 1.0
_SCREENING_PARTS = 4
_LEXICON_BYTES = 64 << 20


@dataclass(frozen=True)
class Lexicon:
    """The stems and full terms that are significantly more common in toxic text."""

    features: pa.Array
    log_odds: np.ndarray

    def scores(self, terms: pa.Array) -> np.ndarray:
        """Return the maximum log-odds of each term's features, or 0 if none is in the lexicon."""
        full_terms = pc.binary_join_element_wise(terms, _END_OF_TERM, "")
        stems = [
            pc.utf8_slice_codeunits(full_terms, 0, length) for length in _STEM_LENGTHS
        ]
        indices = [
            lookup_indices(features, self.features) for features in (*stems, full_terms)
        ]
        return np.append(self.log_odds, 0)[np.stack(indices)].max(axis=0)


class TermCounts:
    """Term frequencies in the ``text`` of labelled rows, grouped by ``fold`` and ``toxic``."""

    def __init__(self, labelled_df: DataFrame) -> None:
        cell = (col("fold") * 2 + col("toxic")).cast("bigint").alias("cell")
        self._rows = labelled_df.select("text", cell)
        counts_df = map_slices(
            self._rows, "text", _count_terms, "term string, cell bigint, uses bigint"
        )
        cell_sums = (
            expr(f"sum(if(cell = {n}, uses, 0)) AS uses{n}") for n in range(2 * FOLDS)
        )
        self._terms = stored(counts_df.groupBy("term").agg(*cell_sums))
        self._sizes = _count_terms_by_fold(self._terms)

    def lexicons(self) -> list[Lexicon]:
        """Return one lexicon per held-out fold, followed by one trained on all folds."""
        # Apply a Bonferroni-style correction because so many terms are tested.
        threshold = NormalDist().inv_cdf(1 / (self._terms.count() + 2)) ** 2
        # More clean text only weakens a feature, so one that fails on a sample fails on all of it.
        in_sample = (col("cell") % 2 == 1) | (
            seeded_hash(1, "text") % _SCREENING_PARTS == 0
        )
        screened = self._significant(self._rows.filter(in_sample), threshold)
        candidates_df = None
        if screened.size_bytes <= _LEXICON_BYTES:
            candidates_df = screened.frame.select("feature").distinct()
        selected = self._significant(self._rows, threshold, candidates_df)
        if selected.size_bytes > _LEXICON_BYTES:
            raise ValueError(
                f"{selected.rows} toxic terms are too many to share; use fewer labels"
            )
        table = selected.frame.toArrow()
        subsets = (
            table.filter(pc.field("left_out") == fold) for fold in range(FOLDS + 1)
        )
        return [
            Lexicon(subset["feature"].combine_chunks(), subset["log_odds"].to_numpy())
            for subset in subsets
        ]

    def drift(self, lexicon: Lexicon) -> float:
        """Return the pooled log-odds of all terms outside the lexicon; always negative."""
        in_lexicon = sliced_udf(
            lambda terms: pa.array(lexicon.scores(terms) > 0), "boolean"
        )
        lexicon_counts = _count_terms_by_fold(
            self._terms.filter(in_lexicon("term"))
        ).sum(axis=0)
        clean, toxic = np.log1p(-lexicon_counts / (self._sizes.sum(axis=0) + 1))
        return min(toxic - clean, -1e-6)

    def _significant(
        self, df: DataFrame, threshold: float, candidates_df: DataFrame | None = None
    ) -> MeasuredFrame:
        return measure(
            _distinct_contexts(df, candidates_df)
            .groupBy("feature")
            .agg(array(*map(self._without, range(FOLDS + 1))).alias("counts"))
            .select("feature", inline("counts"))
            .select("feature", "left_out", "toxic_uses", *_association_statistics())
            .filter((col("log_odds") >= MIN_LOG_ODDS) & (col("g_test") >= threshold))
            .filter("toxic_uses > 1")
            .drop("toxic_uses")
        )

    def _without(self, held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        clean, toxic = self._sizes[train_folds].sum(axis=0) + 1
        return struct(
            lit(held_out_fold).alias("left_out"),
            lit(toxic / (clean + toxic)).alias("toxic_share"),
            F.sum("toxic_uses").alias("toxic_uses"),
            _count_distinct_contexts([2 * fold for fold in train_folds]).alias("clean"),
            _count_distinct_contexts([2 * fold + 1 for fold in train_folds]).alias(
                "toxic"
            ),
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_terms(batch["text"])
        keys = words.codes * (2 * FOLDS) + np.repeat(
            batch["cell"].to_numpy(), words.lengths
        )
        counts = np.bincount(keys)
        observed_keys = np.flatnonzero(counts)
        codes, cells = np.divmod(observed_keys, 2 * FOLDS)
        columns = [words.vocabulary.take(codes), cells, counts[observed_keys]]
        yield pa.record_batch(columns, ["term", "cell", "uses"])


def _term_context_pairs(
    batch: pa.RecordBatch, candidates: Lexicon | None
) -> pa.RecordBatch:
    """Return one row per ``term`` and ``context`` (the preceding term's hash, or 0 if none)."""
    words = split_terms(batch["text"])
    contexts = np.append(hash_strings(words.vocabulary).view(np.int64), 0)
    prev_codes = np.append(0, words.codes)
    prev_codes[words.bounds] = len(words.vocabulary)
    keys = words.codes.astype(np.int64) * len(contexts) + prev_codes[:-1]
    cells = np.repeat(batch["cell"].to_numpy(), words.lengths)
    if candidates:
        is_candidate = (candidates.scores(words.vocabulary) > 0)[words.codes]
        keys = keys[is_candidate]
        cells = cells[is_candidate]
    keys, key_indices = np.unique(keys, return_inverse=True)
    masks = np.zeros(len(keys), np.int64)
    np.bitwise_or.at(masks, key_indices, 1 << cells)
    toxic_counts = np.bincount(key_indices[cells % 2 == 1], minlength=len(keys))
    codes, prev_codes = np.divmod(keys, len(contexts))
    columns = [words.vocabulary.take(codes), contexts[prev_codes], masks, toxic_counts]
    return pa.record_batch(columns, ["term", "context", "cells", "toxic_uses"])


def _distinct_contexts(df: DataFrame, candidates_df: DataFrame | None) -> DataFrame:
    """Return a row per feature (candidates only, if given) and context; ``cells`` is a bitmask."""
    candidates = None
    if candidates_df is not None:
        candidate_features = candidates_df.toArrow()["feature"].combine_chunks()
        candidates = Lexicon(candidate_features, np.ones(len(candidate_features)))
    broadcast = share(df.sparkSession, candidates)
    schema = "term string, context bigint, cells bigint, toxic_uses bigint"
    stems = (when(F.length("term") >= n, left("term", lit(n))) for n in _STEM_LENGTHS)
    features = array_compact(array(*stems, concat("term", lit(_END_OF_TERM))))
    # Terms that share a feature share a prefix, so shuffle before the explode multiplies the rows.
    contexts_df = (
        map_slices(
            df,
            "text",
            lambda batches: (
                _term_context_pairs(batch, broadcast.value) for batch in batches
            ),
            schema,
        )
        .withColumn("head", left("term", lit(min(_STEM_LENGTHS))))
        .repartition("head", "context")
        .withColumn("feature", explode(features))
        .groupBy("head", "context", "feature")
        .agg(bit_or("cells").alias("cells"), F.sum("toxic_uses").alias("toxic_uses"))
    )
    return (
        contexts_df
        if candidates_df is None
        else contexts_df.join(F.broadcast(candidates_df), "feature", "semi")
    )


def _count_terms_by_fold(terms_df: DataFrame) -> np.ndarray:
    totals = terms_df.agg(*(F.sum(f"uses{cell}") for cell in range(2 * FOLDS))).first()
    return np.array([total or 0 for total in totals]).reshape(FOLDS, 2)


def _count_distinct_contexts(cells: list[int]) -> Column:
    """Count the contexts that occur in any of ``cells``."""
    return count_if(col("cells").bitwiseAND(sum(1 << cell for cell in cells)) != 0)


def _association_statistics() -> list[Column]:
    """Return the posterior ``log_odds`` and the likelihood-ratio statistic ``g_test``."""
    toxic_share = col("toxic_share")
    classes = [(col("toxic"), toxic_share), (col("clean"), 1 - toxic_share)]
    total = col("toxic") + col("clean")
    log_odds = operator.sub(*(log(n / prior + _PRIOR_COUNT) for n, prior in classes))
    g_terms = (
        when(n > 0, n * log(n / total / prior)).otherwise(0) for n, prior in classes
    )
    return [log_odds.alias("log_odds"), (2 * sum(g_terms)).alias("g_test")]
