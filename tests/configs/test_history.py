"""Tests for change detection between crawls and for the stored version history."""

from headwater.configs import changes
from headwater.configs.versions import VersionHistory
from tests.comparison import assert_rows_equal
from tests.rows import at, crawl, fetch, frame


def make_owner_fetches(*owners: tuple[int, str]):
    return frame(
        "config_fetches",
        [fetch(fetch_id, "p", {"owner": owner}) for fetch_id, owner in owners],
    )


def test_pipeline_with_failed_fetch_is_not_reported_as_removed(spark):
    before = [
        fetch(fetch_id, name)
        for fetch_id, name in enumerate(["same", "edited", "gone", "failing"])
    ]
    after = [
        fetch(10, "same", body='{ "pipelineName": "s\\u0061me" }', crawl_id=2),
        fetch(11, "edited", {"owner": None}, crawl_id=2),
        fetch(12, "failing", http_status=500, crawl_id=2),
        fetch(13, "new", crawl_id=2),
    ]
    crawls = frame("crawls", [crawl(1, day=0), crawl(2, day=1)])
    assert_rows_equal(
        changes.detect_crawl_changes(
            crawls, frame("config_fetches", before + after)
        ).drop("crawl_id"),
        [
            ("edited", "CHANGED", 1, 11),
            ("gone", "REMOVED", 2, None),
            ("new", "ADDED", None, 13),
        ],
    )


def test_detects_revert_only_when_earlier_version_is_restored(spark):
    reverts = changes.find_reverts(make_owner_fetches(*enumerate("aabaacb", 1)))
    assert_rows_equal(reverts, [("p", 4, at(4), 3, 1), ("p", 7, at(7), 6, 3)])


def test_late_arriving_fetch_splits_version_and_merge_is_idempotent(spark, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    history.merge(make_owner_fetches((1, "a"), (3, "a"), (4, "a")), 0)
    assert_rows_equal(history.read(), [("p", 1, 1, at(1), None, 3)])

    reopened = VersionHistory(spark, str(tmp_path))
    for batch_id in (1, 1, 2):
        reopened.merge(make_owner_fetches((2, "b"), (4, "a")), batch_id)
    assert_rows_equal(
        reopened.read(),
        [
            ("p", 1, 1, at(1), at(2), 1),
            ("p", 2, 2, at(2), at(3), 1),
            ("p", 3, 3, at(3), None, 2),
        ],
    )
