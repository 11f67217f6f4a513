"""Test the set-similarity join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import pytest

from headwater.operators.similarity import find_similar_sets
from tests.comparison import assert_rows_equal
from tests.rows import edges


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    items = [f"item{i}" for i in range(11)]
    sets = {
        f"set{n:02}": {"hub", *rng.sample(items, rng.randint(1, 10))} for n in range(70)
    }
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) / len(left | right) >= threshold
    ]
    members_df = edges((set_id, item) for set_id in sets for item in sets[set_id])
    assert expected
    assert_rows_equal(find_similar_sets(members_df, threshold, min_size=3), expected)


def test_common_items_do_not_cause_candidate_explosion(spark):
    # Joining on the two common items would generate more than a billion candidate pairs.
    members_df = spark.range(50_000).selectExpr(
        "id", "explode(array(-1, -2, id)) AS item"
    )
    assert find_similar_sets(members_df, 0.7).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(edges([]), 0)
