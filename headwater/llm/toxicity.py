"""Detect toxic passages as maximal scoring segments and use them to score documents.

Each term is scored by its log-odds of appearing in toxic versus clean text. A single scan finds all
maximal segments, and each gets an E-value: the expected number of segments scoring at least as high
in clean text of the same length. This detects a short toxic passage in a long document without
letting scattered terms inflate the scores of long documents.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from headwater.llm import ragged
from headwater.llm.corpus import (
    SEEDED_HASH_BITS,
    seeded_hash,
    prepare_join_keys,
    sanitize_text,
)
from headwater.llm.model_files import read_model, write_model
from headwater.llm.segments import ExtremeValueDistribution, maximal_segments
from headwater.llm.tasks import map_slices, share, sliced_udf, struct_array
from headwater.llm.toxic_terms import FOLDS, MIN_LOG_ODDS, Lexicon, TermCounts
from headwater.llm.words import split_terms, term_spans

THRESHOLD = 0.3
_MODEL_KIND = "toxicity/1"
# Only passages with an E-value below this level are reported.
_SIGNIFICANCE_LEVEL = 0.05
# Prior intercept and slope (used as is without labels), and the L2 penalty for deviating from them.
_PRIOR_CALIBRATION = (-4.0, 3.0)
_PRIOR_STRENGTH = 0.1
_SCORE_SCHEMA = (
    "score double, passages array<struct<start: bigint, end: bigint, e_value: double>>"
)


class _ScanResult(NamedTuple):
    """Term counts per text, plus each segment's text index, first and last term, and score."""

    lengths: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the null distribution of segment scores, and a probability calibration."""

    lexicon: Lexicon
    drift: float
    chance: ExtremeValueDistribution
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labels: int = 50_000
    ) -> Self:
        """Train on only the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        At most ``max_labels`` ids are sampled by hash. An id with conflicting labels is treated as
        toxic. Calibration uses out-of-fold scores, with duplicate texts kept in the same fold. A
        model trained without labels flags nothing as toxic.
        """
        fold = pmod(xxhash64("text"), lit(FOLDS))
        texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
            "fold", fold
        )
        labelled = texts.join(
            prepare_join_keys(_sample_labels(labels, max_labels)), "doc_id"
        )
        counts = TermCounts(labelled)
        *fold_lexicons, lexicon = counts.lexicons()
        drift = counts.drift(lexicon)

        out_of_fold = _score_labelled_documents(labelled, fold_lexicons, drift)
        targets = out_of_fold["toxic"].to_numpy()
        lengths = out_of_fold["terms"].to_numpy()
        segments = out_of_fold["scores"].combine_chunks()
        text_ids = segments.value_parent_indices().to_numpy()
        scores = segments.flatten().to_numpy()
        is_clean = targets == 0
        null_dist = ExtremeValueDistribution.fit(
            scores[is_clean[text_ids]], lengths[is_clean].sum(), MIN_LOG_ODDS
        )
        features = _build_features(
            null_dist.surprise(scores, lengths[text_ids]), text_ids, len(lengths)
        )
        return cls(
            lexicon, drift, null_dist, _fit_logistic_regression(features, targets)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, with its terms in reviewable form, to a directory with no model yet."""
        terms = dict(
            zip(self.lexicon.features.to_pylist(), self.lexicon.log_odds.tolist())
        )
        params = {
            "chance": asdict(self.chance),
            "calibration": self.calibration.tolist(),
        }
        write_model(spark, path, _MODEL_KIND, terms=terms, drift=self.drift, **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``; its scores are identical to the original's."""
        saved = read_model(spark, path, _MODEL_KIND)
        terms = saved["terms"]
        null_dist = ExtremeValueDistribution(**saved["chance"])
        lexicon = Lexicon(
            pa.array(list(terms), pa.string()), np.fromiter(terms.values(), float)
        )
        return cls(lexicon, saved["drift"], null_dist, np.array(saved["calibration"]))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``passages`` for every input row, including duplicates.

        The score is the probability of label 1. Passages are the significant segments, with their
        code point offsets and E-values. Texts are never truncated. A null or empty text gets the
        same score as any text without toxic terms, and null ids are passed through.
        """
        rating = self._rating(documents.sparkSession).alias("rating")
        return documents.select("doc_id", rating).select("doc_id", "rating.*")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.filter(self._rating(documents.sparkSession).score < threshold)

    def rate(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and significant passages of each text."""
        segments = _scan_segments(texts, self.lexicon, self.drift)
        surprisal = self.chance.surprise(
            segments.scores, segments.lengths[segments.owners]
        )
        score = _sigmoid(
            _build_features(surprisal, segments.owners, len(texts)) @ self.calibration
        )

        is_significant = surprisal > -np.log(_SIGNIFICANCE_LEVEL)
        text_ids = segments.owners[is_significant]
        spans = segments.places[is_significant]
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        for text_id in np.unique(text_ids):
            text_spans = spans[offsets[text_id] : offsets[text_id + 1]]
            text_spans[:] = term_spans(texts[text_id].as_py())[text_spans, [0, 1]]
        e_values = np.exp(-surprisal[is_significant])
        passages = struct_array(start=spans[:, 0], end=spans[:, 1], e_value=e_values)
        return struct_array(
            score=score, passages=ragged.to_list_array(passages, offsets)
        )

    def _rating(self, spark: SparkSession) -> Column:
        model = share(spark, self)
        return sliced_udf(lambda texts: model.value.rate(texts), _SCORE_SCHEMA)(
            sanitize_text()
        )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    toxic = col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    rank = seeded_hash(0, "doc_id") / 2.0**SEEDED_HASH_BITS * valid_labels.count()
    return valid_labels.filter(rank <= limit).orderBy(rank, "doc_id").limit(limit)


def _scan_segments(texts: pa.Array, lexicon: Lexicon, drift: float) -> _ScanResult:
    terms = split_terms(texts)
    scores = lexicon.scores(terms.vocabulary)[terms.codes]
    hits = np.flatnonzero(scores)
    offsets = np.searchsorted(hits, terms.bounds)
    rows = []
    for text_id in np.flatnonzero(np.diff(offsets)):
        text_hits = hits[offsets[text_id] : offsets[text_id + 1]]
        scored_hits = zip(
            (text_hits - terms.bounds[text_id]).tolist(), scores[text_hits].tolist()
        )
        rows += [
            (text_id, *seg[:2], seg.score)
            for seg in maximal_segments(scored_hits, drift)
        ]
    table = np.array(rows).reshape(-1, 4)
    return _ScanResult(
        terms.lengths, table[:, 0].astype(int), table[:, 1:3].astype(int), table[:, 3]
    )


def _score_labelled_documents(
    labelled: DataFrame, lexicons: list[Lexicon], drift: float
) -> pa.Table:
    """Return one row per labelled id with its label, term count and out-of-fold segment scores."""
    broadcast_lexicons = share(labelled.sparkSession, lexicons)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                segments = _scan_segments(held_out["text"], lexicon, drift)
                offsets = np.searchsorted(segments.owners, np.arange(len(held_out) + 1))
                scores = ragged.to_list_array(segments.scores, offsets)
                result = struct_array(
                    toxic=held_out["toxic"], terms=segments.lengths, scores=scores
                )
                yield pa.record_batch([held_out["key"], result], ["key", "trial"])

    schema = (
        "key bigint, trial struct<toxic: int, terms: bigint, scores: array<double>>"
    )
    rows = labelled.select(xxhash64("doc_id").alias("key"), "text", "fold", "toxic")
    scored = (
        map_slices(rows, "text", score_batches, schema)
        .groupBy("key")
        .agg(expr("max(trial) trial"))
    )
    return scored.select("key", "trial.*").toArrow().sort_by("key")


def _build_features(
    surprisal: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return an intercept term and log1p of the total positive surprisal for each text."""
    total = np.bincount(text_ids, np.maximum(surprisal, 0), num_texts)
    return np.stack([np.ones(num_texts), np.log1p(total)], axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the coefficients with Newton's method, damping large steps far from the optimum."""
    coefs = np.array(_PRIOR_CALIBRATION)
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (
            coefs - _PRIOR_CALIBRATION
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, 2 * np.abs(step).max())
    return coefs
