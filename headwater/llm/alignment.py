"""Exact sequence alignment of a short term pattern against a text segment."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise


class BitParallelPattern:
    """A pattern encoded as one bitmask per term, so each step processes all positions at once."""

    def __init__(self, terms: Sequence[int]) -> None:
        self.length = len(terms)
        self._masks = defaultdict(int)
        for position, term in enumerate(terms):
            self._masks[term] |= 1 << position

    def common_subsequence(self, text: Sequence[int]) -> int:
        """Return the length of the longest common subsequence (Crochemore et al., 2001)."""
        unmatched = full_mask = (1 << self.length) - 1
        for mask in filter(None, map(self._masks.get, text)):
            matched = unmatched & mask
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        return self.length - unmatched.bit_count()

    def compact_subsequence(self, text: Sequence[int], span: int) -> int:
        """Return the longest common subsequence length over all text windows of ``span`` terms."""
        best_length = 0
        upper_bound = self.common_subsequence(text)
        for start, term in enumerate(text):
            if best_length < upper_bound and term in self._masks:
                best_length = max(
                    best_length, self.common_subsequence(text[start : start + span])
                )
        return best_length

    def common_run(self, text: Sequence[int]) -> int:
        """Return the length of the longest contiguous term sequence shared with ``text``."""
        end_masks, length = [self._masks.get(term, 0) for term in text], 0
        while any(end_masks):
            end_masks = [
                (previous << 1) & current for previous, current in pairwise(end_masks)
            ]
            length += 1
        return length
