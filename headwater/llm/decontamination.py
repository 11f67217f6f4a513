"""Detect verbatim or paraphrased benchmark items in a corpus.

Every corpus passage is compared with the benchmark passages in a latent semantic space. The text
around each similar passage is then aligned with the full item. Because this search can produce
false negatives, item n-grams are also matched exactly. The corpus is never shuffled: the benchmark
is split into blocks of bounded size, and each block is broadcast to all tasks.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, struct, xxhash64

from headwater.llm import ragged
from headwater.llm.alignment import BitParallelPattern
from headwater.llm.corpus import filter_by_keys, stored, text_hash, sanitize_text
from headwater.llm.latent_space import (
    TERMS_PER_PASSAGE,
    LatentSpace,
    split_into_passages,
)
from headwater.llm.tasks import map_slices, share, sliced_udf
from headwater.llm.term_runs import NgramIndex
from headwater.llm.words import lookup_indices, split_terms
from headwater.operators.checkpoints import measure
from headwater.operators.rows import union_all
from headwater.operators.skew import lookup_join
from headwater.sources.tables import empty_frame

_WINDOWS_PER_PRODUCT = 512
_QUERIES_PER_PRODUCT = 2048
_CLOSING_TERMS = 4


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for candidate generation and verification. Case and punctuation are ignored.

    A two-passage window is a candidate for a benchmark passage if their latent vectors have a
    cosine similarity of at least ``min_cosine``, and the window's projection onto the passage
    vector is at least ``min_reach`` of that vector's norm. Regardless of similarity, it is also a
    candidate if it contains ``min_run`` consecutive terms of an item, or all of a shorter item.

    A candidate matches if it contains ``min_overlap`` of the item's terms in order, within twice
    the item's length; or ``min_overlap_with_answer`` of them plus the answer; or ``min_run``
    consecutive terms. Fewer than ``min_terms`` shared terms never match, since they would also
    occur in ordinary text. If an item has no answer in ``answer_column``, its final terms are used.
    """

    answer_column: str | None = None
    rank: int = 128
    min_cosine: float = 0.35
    min_reach: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_run: int = 13
    min_terms: int = 5
    block_bytes: int = 2 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the maximum ``cosine`` and ``overlap``,
    and ``has_answer``.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    rows count once, null ids are preserved, and an empty input produces an empty result.
    """
    answer = (
        sanitize_text(criteria.answer_column) if criteria.answer_column else lit("")
    )
    items = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )
    measured = measure(items.distinct())
    texts = documents.select("doc_id", text_hash(), sanitize_text().alias("text"))
    schema = (
        f"{texts.drop('text').schema.toDDL()}, {items.select('item_id').schema.toDDL()}, "
        "cosine double, overlap double, has_answer boolean"
    )
    match_dfs = [empty_frame(documents.sparkSession, schema)]
    num_blocks = -(-measured.size_bytes // criteria.block_bytes)
    for block_idx in range(num_blocks):
        block_df = measured.frame.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_idx
        )
        block = _BenchmarkBlock(block_df.toArrow().sort_by("text"))
        if block.has_terms:
            match_dfs.append(_search_block(texts, block, criteria, schema))
    max_scores = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    return (
        union_all(match_dfs).groupBy("doc_id", "text_hash", "item_id").agg(*max_scores)
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count and maximum overlap."""
    matches = find_contamination(documents, benchmark, criteria)
    match_stats = matches.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        count("*").alias("n_items"), F.max("overlap").alias("overlap")
    )
    keys = documents.select(struct("doc_id", text_hash()).alias("key"))
    return (
        lookup_join(keys, match_stats, ["key"], "left")
        .fillna(0, ["n_items", "overlap"])
        .selectExpr("key.doc_id", "n_items > 0 AS contaminated", "n_items", "overlap")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item, preserving all columns."""
    return filter_by_keys(
        documents, find_contamination(documents, benchmark, criteria), "anti"
    )


class _BenchmarkBlock:
    """A block of benchmark items, encoded as 1-based term ids."""

    def __init__(self, rows: pa.Table) -> None:
        texts = pa.concat_arrays(
            [rows[name].combine_chunks() for name in ("text", "answer")]
        )
        words = split_terms(texts)
        self.item_ids = rows["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.dtype = np.promote_types(
            np.min_scalar_type(len(self.vocabulary)), np.uint16
        )
        sequences = np.split((words.codes + 1).astype(self.dtype), words.bounds[1:-1])
        self.items = sequences[: len(rows)]
        self.answers = [
            answer if len(answer) else item[-_CLOSING_TERMS:]
            for item, answer in zip(self.items, sequences[len(rows) :])
        ]
        self.has_terms = any(len(item) for item in self.items)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        term_ids = (lookup_indices(words.vocabulary, self.vocabulary) + 1).astype(
            self.dtype
        )
        return ragged.pack(term_ids[words.codes], words.bounds)

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return half-overlapping passages covering every item, and each passage's item index."""
        passages, item_indices = [], []
        for item_idx, item in enumerate(self.items):
            last_start = max(len(item) - TERMS_PER_PASSAGE, 0)
            padded = np.pad(item, (0, TERMS_PER_PASSAGE))
            starts = (
                [*range(0, last_start, TERMS_PER_PASSAGE // 2), last_start]
                if len(item)
                else []
            )
            passages += [padded[start : start + TERMS_PER_PASSAGE] for start in starts]
            item_indices += [item_idx] * len(starts)
        return np.array(passages), np.array(item_indices)


class _BlockSearcher:
    """Searches encoded texts for the items of one benchmark block."""

    def __init__(
        self, block: _BenchmarkBlock, corpus: DataFrame, criteria: MatchCriteria
    ) -> None:
        passages, self._owners = block.passages()
        self._block, self._criteria = block, criteria
        self._space = LatentSpace.fit(
            corpus, passages, len(block.vocabulary), criteria.rank
        )
        vectors = self._space.project(passages)
        self._lengths = np.linalg.norm(vectors, axis=1).clip(1e-9)
        # Scale so that a dot product gives a window's projection as a fraction of the passage norm.
        self._rulers = vectors / self._lengths[:, None] ** 2
        self._item_bounds = np.searchsorted(
            self._owners, np.arange(len(block.items) + 1)
        )
        self._runs = NgramIndex(block.items, criteria.min_run, criteria.min_terms)

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, offsets = ragged.unpack(batch["terms"], self._block.dtype)
        passages, passage_offsets = split_into_passages(terms, offsets)
        doc_indices = ragged.owners(passage_offsets)
        results = []
        full_matches = set()
        candidates = self._candidates(passages, doc_indices)
        for window, item_idx in self._copies(terms, offsets, passage_offsets):
            if (window, item_idx) not in candidates:
                candidates[window, item_idx] = self._cosine(
                    passages, doc_indices, window, item_idx
                )
        for (window, item_idx), cosine in candidates.most_common():
            if ((row := doc_indices[window]), item_idx) in full_matches:
                continue
            text = terms[offsets[row] : offsets[row + 1]]
            start = (window - passage_offsets[row]) * TERMS_PER_PASSAGE
            if match := self._confirm(text, start, item_idx):
                results.append((row, item_idx, cosine, *match))
                if match == (1, True):
                    full_matches.add((row, item_idx))
        if results:
            rows, item_indices, *metrics = map(list, zip(*results))
            keys = batch.select(["doc_id", "text_hash"]).take(rows)
            yield pa.record_batch(
                [*keys.columns, self._block.item_ids.take(item_indices), *metrics],
                [*keys.column_names, "item_id", "cosine", "overlap", "has_answer"],
            )

    def _candidates(self, passages: np.ndarray, doc_indices: np.ndarray) -> Counter:
        """Return the maximum cosine similarity for each candidate (window, item) pair.

        A window spans two consecutive passages of a document, so any copied passage fits in one.
        """
        has_next = np.diff(doc_indices, append=-1) == 0
        scores = Counter()
        for start in range(0, len(passages), _WINDOWS_PER_PRODUCT):
            vectors = self._space.project(
                passages[start : start + _WINDOWS_PER_PRODUCT + 1]
            )
            vectors[:-1] += (
                vectors[1:] * has_next[start : start + len(vectors) - 1, None]
            )
            for window, item_idx, cosine in self._near(vectors[:_WINDOWS_PER_PRODUCT]):
                scores[start + window, item_idx] = max(
                    cosine, scores[start + window, item_idx]
                )
        return scores

    def _near(self, windows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        for start in range(0, len(self._rulers), _QUERIES_PER_PRODUCT):
            projections = windows @ self._rulers[start : start + _QUERIES_PER_PRODUCT].T
            hits = np.flatnonzero(projections >= self._criteria.min_reach)
            rows, columns = np.divmod(hits, projections.shape[1])
            cosines = projections.flat[hits] * self._lengths[start + columns]
            cosines /= np.linalg.norm(windows[rows], axis=1)
            is_similar = cosines >= self._criteria.min_cosine
            item_indices = self._owners[start + columns[is_similar]]
            yield from zip(
                rows[is_similar].tolist(),
                item_indices.tolist(),
                cosines[is_similar].clip(max=1).tolist(),
            )

    def _copies(
        self, terms: np.ndarray, offsets: np.ndarray, passage_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the starting window and item index of each exact n-gram match."""
        for rows, positions, item_indices in self._runs.find(terms, offsets):
            windows = passage_offsets[rows] + positions // TERMS_PER_PASSAGE
            yield from zip(windows.tolist(), item_indices.tolist())

    def _cosine(
        self, passages: np.ndarray, doc_indices: np.ndarray, window: int, item_idx: int
    ) -> float:
        """Return the maximum cosine similarity between a window and an item's passages."""
        window_slice = slice(window, window + 2)
        terms = passages[window_slice][doc_indices[window_slice] == doc_indices[window]]
        vector = self._space.term_vectors[terms.ravel()].sum(axis=0)
        item_slice = slice(*self._item_bounds[item_idx : item_idx + 2])
        max_projection = (
            self._rulers[item_slice] @ vector * self._lengths[item_slice]
        ).max()
        return min(float(max_projection / max(np.linalg.norm(vector), 1e-9)), 1.0)

    def _confirm(
        self, text: np.ndarray, start: int, item_idx: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the item matches near ``start``, else ``None``."""
        criteria, (item, answer) = self._criteria, self._patterns[item_idx]
        margin = item.length + answer.length
        context = text[
            max(start - margin, 0) : start + 2 * TERMS_PER_PASSAGE + margin
        ].tolist()
        min_lcs_length = min(
            criteria.min_run, criteria.min_overlap_with_answer * item.length
        )
        if item.common_subsequence(context) < min_lcs_length:
            return None
        lcs_length = item.compact_subsequence(context, 2 * item.length)
        has_answer = answer.common_run(context) == answer.length
        threshold = (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        is_match = (
            lcs_length >= threshold * item.length
            or item.common_run(context) >= criteria.min_run
        )
        if not is_match or lcs_length < criteria.min_terms:
            return None
        return lcs_length / item.length, has_answer

    @cached_property
    def _patterns(self) -> list[tuple[BitParallelPattern, BitParallelPattern]]:
        pairs = zip(self._block.items, self._block.answers)
        return [
            (BitParallelPattern(item.tolist()), BitParallelPattern(answer.tolist()))
            for item, answer in pairs
        ]


def _search_block(
    texts: DataFrame, block: _BenchmarkBlock, criteria: MatchCriteria, schema: str
) -> DataFrame:
    shared_block = share(texts.sparkSession, block)
    terms = sliced_udf(lambda batch: shared_block.value.encode(batch), "binary")("text")
    encoded = stored(texts.select("doc_id", "text_hash", terms.alias("terms")))
    searcher = share(
        texts.sparkSession, _BlockSearcher(block, encoded.select("terms"), criteria)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from searcher.value.matches(batch)

    return map_slices(encoded, "terms", search, schema)
