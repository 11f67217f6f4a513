"""End-to-end CLI tests, from argument parsing to output files."""

import json
from dataclasses import asdict
from unittest.mock import patch

import pytest

from headwater import cli
from headwater.plans.catalog import PLANS
from headwater.streaming.runs import EdgeTable
from tests.comparison import assert_rows_equal
from tests.fake_scheduler import ROUTES, FakeScheduler
from tests.rows import at, fetch, append_table_file, run


@pytest.fixture
def headwater(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda command: cli.main(command.split())


def read_report_lines(folder) -> list[str]:
    return [
        line
        for file in folder.glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())


def test_lineage_from_run_metadata(headwater, tmp_path):
    append_table_file(
        tmp_path,
        "run_metadata",
        [run(1, "a", ["b", "tmp.x"]), run(2, "b", ["finance_stg.y"])],
    )
    headwater(
        f"lineage --runs {tmp_path}/run_metadata.parquet --start a b --depth 1 --exclude tmp%"
        f" --output {tmp_path}/out"
    )
    assert read_report_lines(tmp_path / "out") == ["a,a,b,1", "b,b,finance_stg.y,1"]


@pytest.mark.parametrize("options", ["", "--split-csv --many-files"])
def test_lineage_from_edge_list(headwater, tmp_path, options):
    (tmp_path / "edges.csv").write_text("tgt,src\na,b\nb,c\n")
    headwater(
        f"lineage --edge-csv {tmp_path}/edges.csv --start a --output {tmp_path}/out {options}"
    )
    assert sorted(read_report_lines(tmp_path / "out")) == ["a,a,b,1", "a,b,c,2"]


def test_crawl_then_export(headwater, tmp_path):
    with patch.object(
        cli, "HttpService", return_value=FakeScheduler(tmp_path / "requests.log")
    ):
        (routes_path := tmp_path / "routes.json").write_text(json.dumps(asdict(ROUTES)))
        headwater(
            f"crawl --url https://scheduler.example --routes {routes_path} --data {tmp_path} --crawl 1"
            " --organisation data-finance"
        )
    assert "gone" not in (tmp_path / "requests.log").read_text()
    headwater(f"export --data {tmp_path} --output {tmp_path}/out")
    assert json.loads((tmp_path / "out/books/flaky.json").read_text()) == {
        "pipelineName": "flaky"
    }


def test_stream_resumes_from_checkpoint(spark, headwater, tmp_path):
    for run_id in (1, 2):
        append_table_file(tmp_path, "run_metadata", [run(run_id, "a", "b")])
        headwater(f"stream edges --data {tmp_path} --output {tmp_path}/out")
    assert_rows_equal(
        EdgeTable(spark, f"{tmp_path}/out").read(), [("a", "b", 2, at(1), at(2))]
    )


def test_run_accepts_plan_specific_options(spark, headwater, tmp_path):
    calendar = {
        "minute": "30",
        "hour": "*",
        "dayOfMonth": "*",
        "month": "*",
        "dayOfWeek": "*",
    }
    context = {"schedulerInfo": {"timezone": "UTC", "calendar": calendar}}
    append_table_file(
        tmp_path,
        "config_fetches",
        [fetch(1, "p", {"live": True, "executionContext": context})],
    )
    headwater(
        f"run schedule_firings --data {tmp_path} --start 2025-03-03 --end 2025-03-03T02:00"
        f" --result {tmp_path}/out"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [("p", at(30)), ("p", at(90))]
    )
