"""Word shingling and Jaccard similarity between shingle sets."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headwater.llm import ragged
from headwater.llm.words import hash_strings, split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 6
_LENGTH_RANKS = np.sort(np.arange(1 << _LENGTH_BITS) << (64 - _LENGTH_BITS))[
    ::-1
].copy()
# Shingles in at most this many sets are counted pairwise; the rest use a matrix product.
_RARE_SHINGLE_THRESHOLD = 16
_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit values: set ``i`` is ``flat[bounds[i] : bounds[i + 1]]``."""

    flat: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.ChunkedArray) -> Self:
        """Deserialize sets from a binary column."""
        return cls(*ragged.unpack(packed.combine_chunks(), np.int64))

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each set."""
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        """Return a view of each set."""
        return [self.flat[start:stop] for start, stop in pairwise(self.bounds.tolist())]

    def take(self, indices: np.ndarray) -> Self:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        flat = self.flat[ragged.concat_ranges(self.bounds[indices], sizes)]
        return type(self)(flat, ragged.lengths_to_offsets(sizes))

    def distances_to(self, pivot: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from each set to the sorted, non-empty ``pivot`` set."""
        in_pivot = (
            pivot.take(np.searchsorted(pivot, self.flat), mode="clip") == self.flat
        )
        overlap = ragged.sum_sequences(in_pivot, self.bounds)
        return 1 - overlap / (self.sizes + len(pivot) - overlap)

    def overlaps(self) -> np.ndarray:
        """Return pairwise intersection sizes as a strictly upper triangular matrix."""
        num_sets = len(self.sizes)
        order = np.argsort(self.flat, kind="stable")
        values = self.flat[order]
        set_indices = ragged.owners(self.bounds)[order]
        run_lengths = np.diff(
            np.flatnonzero(np.diff(values)), prepend=-1, append=len(values) - 1
        )
        frequencies = np.repeat(run_lengths, run_lengths)
        overlap = np.zeros((num_sets, num_sets), np.int32)

        is_rare = (frequencies > 1) & (frequencies <= _RARE_SHINGLE_THRESHOLD)
        values = values[is_rare]
        rows = set_indices[is_rare]
        for lag in range(1, min(_RARE_SHINGLE_THRESHOLD, num_sets)):
            matches = np.flatnonzero(values[lag:] == values[:-lag])
            np.add.at(
                overlap.ravel(),
                rows[matches] * num_sets + rows[matches + lag],
                np.int32(1),
            )

        rows = set_indices[frequencies > _RARE_SHINGLE_THRESHOLD]
        offsets = ragged.lengths_to_offsets(
            run_lengths[run_lengths > _RARE_SHINGLE_THRESHOLD]
        )
        block_width = _CELLS_PER_PRODUCT // num_sets
        for start in range(0, len(offsets) - 1, block_width):
            block_offsets = offsets[start : start + block_width + 1]
            incidence = np.zeros((num_sets, len(block_offsets) - 1), np.float32)
            incidence[
                rows[block_offsets[0] : block_offsets[-1]], ragged.owners(block_offsets)
            ] = 1
            overlap += np.triu(incidence @ incidence.T, 1).astype(np.int32)
        return overlap


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``words``-word shingle sets are at least ``percent`` percent similar.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``words``
    words has one shingle, and a text with no words has none. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage must be 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, using exact integer arithmetic."""
        return 100 * intersection_sizes.astype(np.int64) >= self.percent * union_sizes

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes share with any match."""
        return -(-sizes * self.percent // 100)

    def sets_of(self, texts: pa.Array) -> ShingleSets:
        """Return the sorted, deduplicated shingle hashes of each text.

        The high bits of a hash decrease with shingle length, so longer, rarer shingles sort first.
        """
        words = split_words(texts)
        lengths = words.lengths
        starts = ragged.lengths_to_offsets(lengths + self.words)
        codes = np.full(starts[-1] + self.words, -1, np.int32)
        codes[ragged.concat_ranges(starts[:-1], lengths)] = words.codes
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))[codes]
        word_bytes = np.append(pc.binary_length(words.vocabulary), np.int32(0))[codes]
        hashes = np.zeros(starts[-1], np.uint64)
        shingle_bytes = np.zeros(starts[-1], np.int32)
        for step in range(self.words):
            shingle_bytes += word_bytes[step : step + len(shingle_bytes)]
            hashes += word_hashes[step : step + len(shingle_bytes)]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes >>= np.uint64(_LENGTH_BITS)
        ranked_hashes = hashes.view(np.int64) | _LENGTH_RANKS.take(
            shingle_bytes, mode="clip"
        )

        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        flat = ranked_hashes[ragged.concat_ranges(starts[:-1], counts)]
        offsets = ragged.lengths_to_offsets(counts)
        for shingles in ShingleSets(flat, offsets).each():
            shingles.sort()
        is_duplicate = np.zeros(len(flat) + 1, bool)
        is_duplicate[1:-1] = flat[1:] == flat[:-1]
        is_duplicate[offsets] = False
        duplicates_before = np.searchsorted(np.flatnonzero(is_duplicate), offsets)
        return ShingleSets(flat[~is_duplicate[:-1]], offsets - duplicates_before)
