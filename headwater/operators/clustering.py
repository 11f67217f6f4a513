"""Weighted 2D k-means that is deterministic regardless of how the data is partitioned."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    floor,
    get,
    hypot,
    lit,
    struct,
)

from headwater.operators.checkpoints import checkpoint_with

Point = tuple[float, float]

_AXES = ("x", "y")
_GRID_CELLS_PER_AXIS = 64
_RESTARTS = 32
_ITERATIONS_PER_START = 30
# Round means to this many decimals so that floating-point summation order does not affect them.
_DECIMALS = 10


@dataclass(frozen=True)
class KMeansClusters:
    """Fitted clusters, numbered in order of their means. Points belong to their nearest centre."""

    centres: list[Point]
    means: list[Point]

    def assign(self, points: DataFrame) -> DataFrame:
        """Assign each row's ``(x, y)`` to a cluster, adding its ``class_number`` and ``mean``."""
        means = lit([list(mean) for mean in self.means])
        assigned = points.withColumn("class_number", _nearest(self.centres)["number"])
        return assigned.withColumn("mean", get(means, "class_number"))


def k_means(points: DataFrame, k: int) -> KMeansClusters:
    """Group rows by ``(x, y)`` into ``k`` clusters, or fewer if there are fewer distinct points.

    Points are pre-aggregated on a fixed-size grid, which makes multiple restarts cheap. The best
    initialisation is then refined on the full data until convergence, one aggregation per step.
    """
    weighted, extent = checkpoint_with(
        points.groupBy(*_AXES).agg(count("*").alias("weight")),
        **{axis: F.max(axis) - F.min(axis) for axis in _AXES},
    )
    means = [
        F.round(F.sum(col(axis) * col("weight")) / F.sum("weight"), _DECIMALS).alias(
            axis
        )
        for axis in _AXES
    ]
    cell_key = [
        floor(col(axis) * _GRID_CELLS_PER_AXIS / (extent[axis] or 1)) for axis in _AXES
    ]
    cells = weighted.groupBy(*cell_key).agg(*means, F.sum("weight").alias("weight"))
    summary = sorted(cells.select(*_AXES, "weight").collect())
    if not summary:
        return KMeansClusters([(0.0, 0.0)], [(0.0, 0.0)])

    next_centres = _best_start(np.array(summary, dtype=float), k)
    outlier = F.max(struct("nearest.distance", *_AXES)).alias("outlier")
    # Rounding can make the final iterations oscillate, so stop once any set of centres repeats.
    seen = set()
    while frozenset(next_centres) not in seen:
        seen.add(frozenset(centres := next_centres))
        assigned = weighted.withColumn("nearest", _nearest(centres)).groupBy(
            "nearest.number"
        )
        cluster_stats = assigned.agg(*means, outlier, count("*").alias("points"))
        clusters = sorted(cluster_stats.collect(), key=lambda row: (row.x, row.y))
        next_centres = [(row.x, row.y) for row in clusters]
        # Reinitialise empty clusters at the points farthest from their assigned centres.
        outliers = sorted(
            (row.outlier for row in clusters if row.points > 1), reverse=True
        )
        next_centres += [(point.x, point.y) for point in outliers[: k - len(clusters)]]
    return KMeansClusters(
        [centres[row.number] for row in clusters], [(row.x, row.y) for row in clusters]
    )


def _nearest(centres: list[Point]) -> Column:
    def build_candidate(index: int, x: float, y: float) -> Column:
        distance = hypot(col("x") - x, col("y") - y)
        return struct(distance.alias("distance"), lit(index).alias("number"))

    return array_min(
        array(*(build_candidate(i, *centre) for i, centre in enumerate(centres)))
    )


def _best_start(cells: np.ndarray, k: int) -> list[Point]:
    """Run seeded k-means++ restarts on the grid summary and return the lowest-inertia centres."""
    coords, weights = cells[:, :2], cells[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centres) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        centres = np.empty((0, 2))
        sample_weights = weights
        while len(centres) < k and sample_weights.any():
            centres = np.vstack(
                [centres, rng.choice(coords, p=sample_weights / sample_weights.sum())]
            )
            sample_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_START):
            labels = squared_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
            )
        return centres

    runs = (fit_once() for _ in range(_RESTARTS))
    best = min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return [tuple(centre) for centre in best.round(_DECIMALS).tolist()]
