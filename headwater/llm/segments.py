"""Maximal scoring segments of a sequence, and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class Segment(NamedTuple):
    """The inclusive range ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the scores within the segment."""
        return self.after - self.before


def maximal_segments(
    hits: Iterable[tuple[int, float]], default_score: float
) -> list[Segment]:
    """Return all maximal scoring segments, in linear time (Ruzzo and Tompa, 1999).

    ``hits`` are the ``(position, score)`` pairs with a positive score, sorted by position. Every
    other position scores ``default_score``.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative score.
    predecessors: list[int] = []
    cumulative_score, next_position = 0.0, 0
    for position, score in hits:
        cumulative_score += (position - next_position) * default_score
        candidate = Segment(
            position, position, cumulative_score, cumulative_score + score
        )
        cumulative_score = candidate.after
        next_position = position + 1
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].before >= candidate.before:
                prev_index = predecessors[prev_index]
            if prev_index < 0 or segments[prev_index].after >= candidate.after:
                break
            candidate = candidate._replace(
                first=segments[prev_index].first, before=segments[prev_index].before
            )
            merge_index = prev_index
            prev_index = predecessors[prev_index]
            del segments[merge_index:], predecessors[merge_index:]
        segments.append(candidate)
        predecessors.append(prev_index)
    return segments


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores (Karlin and Altschul, 1990).

    A sequence of length ``n`` is expected to contain ``n * rate * exp(-decay * (s - floor))``
    segments scoring at least ``s``, so the maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(cls, scores: np.ndarray, positions: int, floor: float) -> Self:
        """Fit the distribution to segment scores from background sequences.

        Adds one pseudocount with decay 1 (the value for exact log-odds), so ``scores`` may be empty.
        """
        count = len(scores) + 1
        return cls(count / (positions + 1), count / ((scores - floor).sum() + 1), floor)

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score, given its sequence length."""
        return self.decay * (scores - self.floor) - np.log(self.rate * lengths)
