"""Tests for crawler pagination, retries, resuming and the HTTP transport."""

from dataclasses import replace
from io import BytesIO
from itertools import product
from unittest.mock import patch
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from headwater.configs.crawl import ENVIRONMENTS, Crawl
from headwater.plans import configs, crawls
from headwater.sources import scheduler
from headwater.sources.tables import Tables
from tests.comparison import assert_rows_equal
from tests.fake_scheduler import PAGES, ROUTES, FakeScheduler


@pytest.fixture
def new_crawl(spark, tmp_path):
    def make_crawl(crawl_id: int, faults=None, pages=PAGES) -> Crawl:
        service = FakeScheduler(tmp_path / "requests.log", faults or {}, pages)
        service.log.write_text("")
        client = scheduler.SchedulerClient(
            service, ROUTES, 2, attempts=2, pause_seconds=0
        )
        return Crawl(client, Tables(spark, str(tmp_path)), crawl_id)

    return make_crawl


def read_request_log(crawl: Crawl) -> list[str]:
    return crawl.client.service.log.read_text().splitlines()


def test_crawl_persists_all_responses_for_downstream_jobs(spark, new_crawl, tmp_path):
    crawl = new_crawl(1)
    crawl.run()
    assert_rows_equal(
        crawl.landed("config_fetches").select("pipeline_name", "http_status"),
        [("a/b #1", 200), ("flaky", 503), ("flaky", 200), ("gone", 404)],
    )
    tables = (
        "project_listings",
        "listing_pages",
        "config_fetches",
        "collection_fetches",
    )
    assert sum(crawl.landed(table).count() for table in tables) == len(
        read_request_log(crawl)
    )
    exported = crawls.config_export(spark, str(tmp_path))
    assert_rows_equal(
        exported.select("path"), [("books/a/b #1.json",), ("books/flaky.json",)]
    )
    assets = configs.collection_asset_lookup(spark, str(tmp_path))
    assert_rows_equal(assets.select("collection_asset_id"), [("5",), (None,)])


def get_fetched_names(crawl: Crawl) -> set[str]:
    return {row.pipeline_name for row in crawl.landed("config_fetches").collect()}


def test_pagination_continues_past_failed_pages_and_resume_retries_only_failures(
    new_crawl,
):
    with pytest.raises(ConnectionError, match="project list"):
        new_crawl(1, {ROUTES.projects: (200, "<html>sign in</html>")}).run()

    # These faulty responses are synthetic test data.
    faults = {
        "/pages/7/PRD/1": (200, "<html>busy</html>"),
        "/pages/7/STG/1": (200, '{"numberOfElements":1,"content":[{"pipel'),
        "/pages/7/DEV/1": (503, "busy"),
        "/pages/8/PRD/1": (None, None),
        "/pages/8/STG/1": (200, '{"error":"try later"}'),
        "/documents/7PRD0": (200, ""),
    }
    pages = {"/".join(key): "".join(key) for key in product("78", ENVIRONMENTS, "012")}
    del pages["8/DEV/1"]
    crawl = new_crawl(1, faults, pages)
    with pytest.raises(ConnectionError, match="lacks 5 pages"):
        crawl.run()
    assert [read_request_log(crawl).count(path) for path in faults] == [2] * len(faults)
    assert get_fetched_names(crawl) == {
        name for name in pages.values() if not name.endswith("1")
    }
    assert crawl.landed("crawls").isEmpty()

    crawl = new_crawl(1, {}, pages)
    crawl.run()
    new_document_paths = [
        f"/documents/{name}" for name in pages.values() if name.endswith("1")
    ]
    assert sorted(read_request_log(crawl)) == sorted([*faults, *new_document_paths])
    assert get_fetched_names(crawl) == set(pages.values())
    listing_pages = crawl.landed("listing_pages")
    assert listing_pages.select("fetch_id").distinct().count() == listing_pages.count()
    assert crawl.landed("crawls").count() == 1


def test_single_organisation_crawl_batches_long_listing_and_stops_on_duplicate_pages(
    new_crawl,
):
    pages = PAGES | {f"7/PRD/{number}": f"p{min(number, 20)}" for number in range(200)}
    crawl = replace(new_crawl(1, {}, pages), organisation="data-finance")
    with patch.object(
        Crawl, "_land", autospec=True, side_effect=Crawl._land
    ) as land_spy:
        crawl.run()
    assert get_fetched_names(crawl) == {f"p{number}" for number in range(21)}
    assert [call.args[1] for call in land_spy.call_args_list].count(
        "listing_pages"
    ) <= 5
    assert not [path for path in read_request_log(crawl) if path.startswith("/pages/8")]


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (addinfourl(BytesIO("é".encode()), {}, "", 200), (200, "é")),
        (HTTPError("", 503, "", {}, BytesIO(b"busy")), (503, "busy")),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_service_returns_status_and_body_without_leaking_credentials(
    outcome, expected
):
    # The URL and token are dummy values.
    service = scheduler.HttpService(
        "https://scheduler.example/", {"Authorization": "made-up"}
    )
    with patch("urllib.request.urlopen", side_effect=[outcome]) as mock_urlopen:
        assert service.get("/path") == expected
    (request,) = mock_urlopen.call_args.args
    assert request.full_url == "https://scheduler.example/path"
    assert request.unredirected_hdrs == {"Authorization": "made-up"}
    assert "made-up" not in repr(service)
