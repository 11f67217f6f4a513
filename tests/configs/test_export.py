"""Tests for the files written by the export jobs. The error pages are synthetic test data."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from headwater.configs import audits, changes, export, jobs
from headwater.configs.documents import usable_fetches
from headwater.configs.responses import CrawlResponses
from headwater.sources.batch_tables import BatchFolders
from tests.comparison import assert_rows_equal
from tests.rows import crawl, fetch, frame, page, make_project_listing


def document(name: str, version: str) -> dict:
    return {
        "pipelineName": name,
        "lastUpdatedDatetime": version,
        "unknown": [None, {}, "é"],
    }


def read_json_files(directory: Path) -> dict[str, str]:
    return {
        str(file.relative_to(directory)): file.read_text()
        for file in directory.rglob("*.json")
    }


def build_expected_files(directory: str, **versions: str) -> dict[str, str]:
    return {
        f"{directory}/{name}.json": json.dumps(document(name, version), indent=4)
        for name, version in versions.items()
    }


@pytest.fixture
def landed(spark) -> CrawlResponses:
    projects = [
        make_project_listing(1, {"7": "books"}),
        make_project_listing(2, {"8": "tools"}, "tooling"),
        make_project_listing(3, {"7": "books"}, crawl_id=2),
    ]
    pages = [
        page(1, "7", ["edited", "failing"]),
        page(2, "7", ["vanishing"], page_number=1),
        page(3, "7", ["trial"], environment="DEV"),
        page(4, "8", ["trial"], environment="DEV"),
        page(5, "7", ["edited", "failing"], crawl_id=2),
        page(6, "7", ["vanishing"], crawl_id=2, http_status=500),
    ]
    first_crawl_pipelines = enumerate(["edited", "failing", "vanishing", "trial"], 1)
    fetches = [
        *(
            fetch(fetch_id, name, document(name, "old"))
            for fetch_id, name in first_crawl_pipelines
        ),
        fetch(5, "edited", document("edited", "new"), crawl_id=2),
        fetch(6, "edited", body="<html>busy</html>", crawl_id=2),
        fetch(7, "failing", body='{"error":"gone"}', crawl_id=2),
    ]
    rows = (projects, pages, fetches * 2)
    return CrawlResponses(*map(frame, CrawlResponses._fields, rows))


def test_export_writes_files_by_project_and_quarantines_failures(
    spark, landed, tmp_path
):
    exported = export.export_crawl(landed, 2, str(tmp_path))
    assert read_json_files(tmp_path) == build_expected_files("books", edited="new")
    assert_rows_equal(
        exported.select("path", "content"), read_json_files(tmp_path).items()
    )
    rejected = spark.read.parquet(*map(str, tmp_path.glob("_rejected/*/*")))
    assert_rows_equal(
        rejected.select("endpoint", "fetch_id", "reason"),
        [
            ("PAGES", 6, "HTTP_ERROR"),
            ("CONFIGS", 6, "NOT_JSON_OBJECT"),
            ("CONFIGS", 7, "NO_NAME"),
        ],
    )


def test_export_filters_by_organisation_and_environment(landed, tmp_path):
    export.export_crawl(
        landed, 1, str(tmp_path), organisation="tooling", environment="DEV"
    )
    assert read_json_files(tmp_path) == build_expected_files("tools", trial="old")


def test_detects_changes_between_export_and_external_files(spark, landed, tmp_path):
    export.export_crawl(landed, 1, f"{tmp_path}/ours")
    external_dir = tmp_path / "theirs" / "R+D 100%"
    external_dir.mkdir(parents=True)
    for name, version in (("edited", "new"), ("failing", "old"), ("a b+c", "new")):
        (external_dir / f"{name}.json").write_text(json.dumps(document(name, version)))

    old_fetches = export.read_as_fetches(spark, f"{tmp_path}/ours", crawl_id=1)
    new_fetches = export.read_as_fetches(spark, f"{tmp_path}/theirs", crawl_id=2)
    assert_rows_equal(new_fetches.select("project_name").distinct(), [("R+D 100%",)])
    result = changes.detect_crawl_changes(
        frame("crawls", [crawl(1, 0), crawl(2, 1)]), old_fetches.union(new_fetches)
    )
    assert_rows_equal(
        result.select("pipeline_name", "change"),
        [("edited", "CHANGED"), ("vanishing", "REMOVED"), ("a b+c", "ADDED")],
    )


def test_export_raises_on_write_failure(landed, tmp_path):
    (tmp_path / "books").write_text("a file where the folder should be")
    with pytest.raises(PythonException):
        export.export_crawl(landed, 1, str(tmp_path))


def test_refresh_resumes_after_failure_and_retains_documents_missing_from_crawl(
    spark, landed, tmp_path
):
    crawls = frame("crawls", [crawl(2, day=1), crawl(1, day=0)])
    exporter = export.IncrementalExport(crawls, str(tmp_path))
    exporter.refresh(landed, [1])
    with patch.object(BatchFolders, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        exporter.refresh(landed, [2])

    resumed_exporter = export.IncrementalExport(crawls, str(tmp_path))
    assert resumed_exporter.pending_crawls() == [2]
    resumed_exporter.refresh(landed, [2])
    resumed_exporter.refresh(landed, [1, 2])
    assert resumed_exporter.pending_crawls() == []
    expected = build_expected_files(
        "books", edited="new", failing="old", vanishing="old"
    )
    assert read_json_files(tmp_path) == expected
    assert_rows_equal(
        resumed_exporter.read().select(
            "pipeline_name", "crawl_id", "writes", "last_updated"
        ),
        [("edited", 2, 2, "new"), ("failing", 1, 1, "old"), ("vanishing", 1, 1, "old")],
    )


def test_refresh_exports_crawls_that_finish_out_of_order(landed, tmp_path):
    export.IncrementalExport(frame("crawls", [crawl(2, day=1)]), str(tmp_path)).refresh(
        landed, [2]
    )
    exporter = export.IncrementalExport(
        frame("crawls", [crawl(2, 1), crawl(1, 0)]), str(tmp_path)
    )
    assert exporter.pending_crawls() == [1]
    exporter.refresh(landed, [1])
    expected = build_expected_files(
        "books", edited="new", failing="old", vanishing="old"
    )
    assert read_json_files(tmp_path) == expected
    assert_rows_equal(
        exporter.read().select("pipeline_name", "crawl_id", "writes", "last_updated"),
        [("edited", 2, 2, "new"), ("failing", 1, 1, "old"), ("vanishing", 1, 1, "old")],
    )
    assert not [file for file in exporter.read().inputFiles() if file.endswith(".json")]


def test_documents_with_long_names_round_trip_through_files(spark, tmp_path):
    name = "漢" * 40
    fetches = frame("config_fetches", [fetch(1, name, project_name=name)])
    export.save_documents(
        fetches, str(tmp_path), "project_name", "pipeline_name"
    ).collect()
    reloaded = usable_fetches(export.read_as_fetches(spark, str(tmp_path)))
    assert_rows_equal(reloaded.select("project_name", "pipeline_name"), [(name, name)])


def test_rerunning_export_by_job_overwrites_files_without_adding_new_ones(
    landed, tmp_path
):
    entities = [{"entity": "ledger", "pipelines": ["edited", "undocumented"]}]
    catalog = frame("job_catalog", [("close", entities), ("audit", entities)])
    jobs.export_by_job(catalog, landed.of_crawls([1]).config_fetches, str(tmp_path))
    result = jobs.export_by_job(catalog, landed.config_fetches, str(tmp_path))
    assert read_json_files(tmp_path) == {
        **build_expected_files("close/ledger", edited="new"),
        **build_expected_files("audit/ledger", edited="new"),
    }
    assert_rows_equal(
        result.select("saved", "last_updated"), [(True, "new"), (False, None)] * 2
    )
    assert not result.inputFiles()


def test_every_fetch_is_either_accepted_or_quarantined(spark, landed, tmp_path):
    fetches = landed.config_fetches
    quarantine = audits.quarantine_fetches(fetches, str(tmp_path))
    assert_rows_equal(
        quarantine.select("fetch_id", "recovered"), [(6, True), (7, False)]
    )
    written_fetches = spark.read.parquet(
        f"{tmp_path}/accepted", f"{tmp_path}/quarantine"
    )
    assert_rows_equal(
        written_fetches.select("fetch_id", "body"),
        fetches.select("fetch_id", "body").distinct(),
    )
