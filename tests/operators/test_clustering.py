"""Test k-means against the optimal clustering found by exhaustive search."""

from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from headwater.operators import clustering
from headwater.operators.clustering import k_means
from tests.comparison import collect_sorted_rows
from tests.rows import frame


def make_points_df(points):
    return frame("x double, y double", map(tuple, points))


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("seed", [0, 1])
def test_k_means_cost_matches_brute_force_optimum(spark, seed):
    rng = np.random.default_rng(seed)
    repeats = rng.integers(1, 20, 7)
    points = np.repeat(rng.normal(size=(7, 2)), repeats, axis=0)
    assignments = (
        np.repeat((0, *rest), repeats) for rest in product(range(4), repeat=6)
    )
    min_cost = min(
        within_cluster_sum_of_squares(points, labels) for labels in assignments
    )

    assigned_rows = collect_sorted_rows(
        k_means(make_points_df(points), 4).assign(make_points_df(points))
    )
    assert (
        sum((x - mean[0]) ** 2 + (y - mean[1]) ** 2 for x, y, _, mean in assigned_rows)
        <= min_cost * 1.001
    )
    means = [mean for _, mean in sorted({row[2:] for row in assigned_rows})]
    assert len(means) == 4 and means == sorted(means)


def test_partitioning_does_not_change_clusters(spark):
    points_df = make_points_df(
        np.random.default_rng(2).integers(0, 9, (300, 2)).astype(float)
    )
    assert k_means(points_df.coalesce(1), 4) == k_means(points_df.repartition(7), 4)


@pytest.mark.parametrize(
    "points, classes",
    [
        ([(1, 1)] * 3, 1),
        ([(1, 1), (1, 2), (1, 2)], 2),
        ([(0, 0), (0, 1e-4), (1e-4, 0), (1e-4, 1e-4), (100, 100)], 4),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, points, classes):
    assigned_df = k_means(make_points_df(points), 4).assign(make_points_df(points))
    assert {row.class_number for row in assigned_df.collect()} == set(range(classes))


def test_k_means_iterates_until_convergence(spark):
    points_df = make_points_df((float(x), 0.0) for x in range(1500))
    poor_initial_centroids = [(float(x), 0.0) for x in range(4)]
    with (
        patch.object(clustering, "_best_start", return_value=poor_initial_centroids),
        patch.object(clustering, "_nearest", wraps=clustering._nearest) as nearest_spy,
    ):
        model = k_means(points_df, 4)
    assert nearest_spy.call_count > 30 and model.centres == model.means
