"""Latent semantic analysis of TF-IDF passages, using a randomised SVD over the full corpus.

Texts are arrays of term ids, with 0 reserved for padding and out-of-vocabulary terms. Each passage
is a fixed-width row of term ids, so the sparse passage-term matrix is never materialised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headwater.llm import ragged
from headwater.llm.tasks import share, sum_arrays

TERMS_PER_PASSAGE = 16
_OVERSAMPLING = 8
_CACHE_BLOCK_ROWS = 512
_PASSAGES_PER_CHUNK = 1 << 15


def split_into_passages(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded rows of ``TERMS_PER_PASSAGE``; return rows and row offsets."""
    lengths = np.diff(offsets)
    row_offsets = ragged.lengths_to_offsets(-(-lengths // TERMS_PER_PASSAGE))
    rows = np.zeros(row_offsets[-1] * TERMS_PER_PASSAGE, terms.dtype)
    rows[ragged.concat_ranges(row_offsets[:-1] * TERMS_PER_PASSAGE, lengths)] = terms
    return rows.reshape(-1, TERMS_PER_PASSAGE), row_offsets


@dataclass(frozen=True)
class LatentSpace:
    """The passage matrix's leading right singular vectors and values, plus term embeddings."""

    basis: np.ndarray
    singular_values: np.ndarray
    term_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus_df: DataFrame,
        queries: np.ndarray,
        terms: int,
        rank: int,
        passes: int = 1,
    ) -> Self:
        """Fit on the passages of ``corpus_df`` (one column of packed term ids) and ``queries``.

        The corpus and the queries get equal total weight; otherwise the few queries would have a
        negligible effect. Each pass is a distributed power iteration that multiplies the Gram
        matrix by a thin, initially random matrix. The final product gives the Nystrom approximation
        (Halko, Martinsson and Tropp, 2011).
        """
        dtype, size = queries.dtype, terms + 1

        def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                yield from _iter_chunks(
                    split_into_passages(*ragged.unpack(batch[0], dtype))[0]
                )

        doc_freqs = sum_arrays(
            corpus_df,
            lambda batches: (
                _document_frequencies(rows, size) for rows in iter_passages(batches)
            ),
            size,
        )
        num_passages = max(doc_freqs[0], 1)
        doc_freqs += _document_frequencies(queries, size)
        # Square the IDF so that a few rare terms outweigh the many common ones in short passages.
        idf = (1 + np.log(doc_freqs[0] / np.maximum(doc_freqs, 1)))[:, None] ** 2
        idf[0] = 0

        def multiply_by_gram(probe: np.ndarray) -> np.ndarray:
            weighted_probe = (idf * probe).astype(np.float32)
            broadcast = share(corpus_df.sparkSession, weighted_probe)
            corpus_product = sum_arrays(
                corpus_df,
                lambda batches: (
                    _gram_product(rows, broadcast.value)
                    for rows in iter_passages(batches)
                ),
                probe.shape,
            )
            query_product = sum(
                _gram_product(rows, weighted_probe) for rows in _iter_chunks(queries)
            )
            return idf * (corpus_product / num_passages + query_product / len(queries))

        product = np.random.default_rng(0).normal(
            size=(size, min(rank + _OVERSAMPLING, size))
        )
        for _ in range(passes):
            probe = np.linalg.qr(product)[0]
            product = multiply_by_gram(probe)
        eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ product)
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = (
            product
            @ eigenvectors[:, is_significant]
            / np.sqrt(eigenvalues[is_significant])
        )
        basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
        basis = basis[:, :rank]
        singular_values = singular_values[:rank]
        # Whiten by the singular values so that shared components do not dominate similarity.
        # Clamp the divisor to avoid amplifying components weaker than those of the queries.
        vectors = (
            idf
            * basis
            / np.maximum(singular_values, singular_values[: len(queries)].min())
        )
        return cls(basis, singular_values, np.ascontiguousarray(vectors, np.float32))

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Return the latent vector of each passage."""
        return _sum_selected_rows(self.term_vectors, passages)


def _iter_chunks(passages: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, len(passages), _PASSAGES_PER_CHUNK)
    return (passages[start : start + _PASSAGES_PER_CHUNK] for start in starts)


def _document_frequencies(passages: np.ndarray, size: int) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total passage count."""
    sorted_terms = np.sort(passages, axis=1)
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    counts = np.bincount(sorted_terms.ravel(), minlength=size)
    counts[0] = len(passages)
    return counts


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, sum the rows of ``matrix`` at those indices."""
    totals = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        block_totals = totals[start : start + _CACHE_BLOCK_ROWS]
        for column in indices[start : start + _CACHE_BLOCK_ROWS].T:
            block_totals += matrix.take(column, axis=0)
    return totals


def _gram_product(passages: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return ``A.T @ A @ matrix``, where ``A`` is the passage-term count matrix."""
    passage_vectors = _sum_selected_rows(matrix, np.pad(passages, ((1, 0), (0, 0))))
    positions = np.flatnonzero(passages)
    terms = passages.ravel()[positions]
    # The transpose is an inverted index in the same format: each term lists 1-based passage ids.
    postings = positions[np.argsort(terms, kind="stable")] // TERMS_PER_PASSAGE + 1
    counts = np.bincount(terms, minlength=len(matrix))
    rows, offsets = split_into_passages(postings, ragged.lengths_to_offsets(counts))
    result = np.zeros_like(matrix)
    result[counts > 0] = np.add.reduceat(
        _sum_selected_rows(passage_vectors, rows), offsets[:-1][counts > 0]
    )
    return result
