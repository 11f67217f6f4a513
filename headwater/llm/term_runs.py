"""An index for finding every n-gram that a text shares with a collection of items."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from headwater.llm import ragged
from headwater.llm.tasks import chunk_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EXTRA_FILTER_BITS = 4
_HITS_PER_CHUNK = 1 << 18


class NgramIndex:
    """A hash index of the items' n-grams of length ``run``; a shorter item is a single n-gram.

    Items with fewer than ``fewest`` terms are skipped. Identical n-grams always match, and false
    positives occur only on 64-bit hash collisions.
    """

    def __init__(self, items: Sequence[np.ndarray], run: int, fewest: int) -> None:
        ids_by_length = defaultdict(list)
        self._tables = {}
        for item_id, item in enumerate(items):
            if len(item) >= max(fewest, 1):
                ids_by_length[min(len(item), max(run, 1))].append(item_id)
        for length, item_ids in ids_by_length.items():
            sizes = np.array([len(items[item_id]) for item_id in item_ids])
            *_, hashes = _iter_ngram_hashes(
                np.concatenate([items[item_id] for item_id in item_ids]), length
            )
            starts = ragged.concat_ranges(
                ragged.lengths_to_offsets(sizes)[:-1], sizes - length + 1
            )
            self._tables[length] = _HashIndex(
                hashes[starts], np.repeat(item_ids, sizes - length + 1)
            )

    def find(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of n-gram matches as (text indices, positions in the text, item ids)."""
        for length, hashes in enumerate(
            _iter_ngram_hashes(terms, max(self._tables, default=0)), 1
        ):
            if length not in self._tables:
                continue
            for starts, item_ids in self._tables[length].look_up(hashes):
                rows = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + length <= offsets[rows + 1]
                yield rows[in_bounds], (starts - offsets[rows])[in_bounds], item_ids[
                    in_bounds
                ]


class _HashIndex:
    """Sorted hashes and their item ids. A prefilter on the high bits avoids most searches."""

    def __init__(self, hashes: np.ndarray, item_ids: np.ndarray) -> None:
        order = np.lexsort((item_ids, hashes))
        hashes, item_ids = hashes[order], item_ids[order]
        is_new = np.append(
            True, (hashes[1:] != hashes[:-1]) | (item_ids[1:] != item_ids[:-1])
        )
        self._hashes = hashes[is_new]
        self._items = item_ids[is_new]
        prefix_bits = len(self._hashes).bit_length() + _EXTRA_FILTER_BITS
        self._shift = np.uint64(64 - prefix_bits)
        self._flags = np.zeros(1 << prefix_bits, bool)
        self._flags[self._hashes >> self._shift] = True

    def look_up(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (positions in ``hashes``, item ids), one entry per matching item."""
        positions = np.flatnonzero(self._flags[hashes >> self._shift])
        starts = np.searchsorted(self._hashes, hashes[positions])
        counts = np.searchsorted(self._hashes, hashes[positions], "right") - starts
        for span in (
            slice(*bounds)
            for bounds in pairwise(chunk_offsets(counts, _HITS_PER_CHUNK))
        ):
            entries = ragged.concat_ranges(starts[span], counts[span])
            yield np.repeat(positions[span], counts[span]), self._items[entries]


def _iter_ngram_hashes(terms: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield n-gram hashes for n = 1 to ``max_length``; each array overwrites the previous one."""
    hashes = np.zeros(len(terms) + 1, np.uint64)
    for step in range(max_length):
        hashes = hashes[:-1]
        hashes += terms[step:]
        hashes *= _MULTIPLIER
        yield hashes
