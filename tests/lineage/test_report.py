"""Tests for lineage report contents, output files and recovery after a restart."""

from itertools import count, product
from unittest.mock import patch

import pytest

from headwater.lineage.report import (
    LineageReport,
    write_lineage_report,
    run_lineage_job,
)
from headwater.sources import filesystem
from headwater.sources.report_folder import ReportFolder
from tests.comparison import assert_rows_equal
from tests.rows import edges, frame, names, run

HEADER = "Datamart Table,Intermediate Target,Upstream Dependence,level"


def test_traversal_repeats_diamond_edges_unrolls_cycles_and_stops_at_nulls(spark):
    edges_df = edges(["ab", "bc", "ac", "cd", "db", ("a", None), (None, "z")])
    edges_by_level = {
        1: ["ab", "ac", ("a", None)],
        2: ["bc", "cd"],
        3: ["cd", "db"],
        4: ["db", "bc"],
    }
    expected = [
        ("a", *edge, level)
        for level in edges_by_level
        for edge in edges_by_level[level]
    ]
    assert_rows_equal(
        LineageReport.of(edges_df, names("a", "unknown"), depth=4).rows(), expected
    )


def test_duplicate_edges_and_start_tables_multiply_rows(spark):
    report = LineageReport.of(edges(["aa", "aa"]), names("a", "a", "a"))
    expected = [("a", "a", "a", level, 3 * 2**level) for level in range(1, 11)]
    assert_rows_equal(report.counted, expected)
    for df in (report.rows(), report.ordered_rows()):
        assert_rows_equal(df.groupBy(df.columns).count(), expected)


def test_large_report_is_counted_without_materializing_rows(spark):
    report = LineageReport.of(edges(product("abcdefghij", repeat=2)), names("a"))
    assert report.total_rows == sum(10**level for level in range(1, 11))


def test_zero_depth_reports_first_level_and_negative_depth_raises(spark):
    assert_rows_equal(
        LineageReport.of(edges(["ab", "bc"]), names("a"), depth=0).rows(),
        [("a", "a", "b", 1)],
    )
    with pytest.raises(ValueError, match="negative"):
        LineageReport.of(edges(["ab"]), names("a"), depth=-1)


def test_job_traverses_only_start_tables_and_writes_single_file(spark, tmp_path):
    runs_df = frame(
        "run_metadata", [run(1, "a", "b"), run(2, "b", "c"), run(3, "c", "d")]
    )
    run_lineage_job(runs_df, names("b", "a"), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines() == [HEADER, "a,a,b,1", "a,b,c,2", "b,b,c,1"]
    assert_rows_equal(spark.table("final_lineage"), [("a", "b"), ("b", "c")])


def test_empty_report_writes_header_only(spark, tmp_path):
    assert write_lineage_report(edges([]), names("a"), str(tmp_path)).isEmpty()
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [f"{HEADER}\n"]


@pytest.fixture(params=["copying", "in_place"])
def joining(request, spark):
    """Run a test on the default local file system and on one with native concat support."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    key = "fs.file.impl"
    original_impl = hadoop_conf.get(key)
    if request.param == "in_place":
        hadoop_conf.set(key, "org.apache.hadoop.fs.RawLocalFileSystem")
        hadoop_conf.set(f"{key}.disable.cache", "true")
    assert filesystem.supports_native_concat(spark, "/") == (
        request.param == "in_place"
    )
    yield
    hadoop_conf.unset(f"{key}.disable.cache")
    hadoop_conf.unset(key)
    if original_impl:
        hadoop_conf.set(key, original_impl)


def test_multi_partition_report_is_written_as_single_sorted_file(
    spark, tmp_path, joining
):
    edges_df = edges(["aa"] * 3 + ["bc", "cd"])
    start_tables_df = names("b", "a", "a", "c")
    assert (
        LineageReport.of(edges_df, start_tables_df)
        .ordered_rows()
        .rdd.getNumPartitions()
        > 1
    )
    write_lineage_report(edges_df, start_tables_df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    self_loop_lines = [
        f"a,a,a,{level}" for level in range(1, 11) for _ in range(2 * 3**level)
    ]
    assert file.read_text().splitlines() == [
        HEADER,
        *self_loop_lines,
        "b,b,c,1",
        "b,c,d,2",
        "c,c,d,1",
    ]


@pytest.mark.parametrize("single_file, step", [*product([True], range(4)), (False, 1)])
def test_retry_is_idempotent_after_failure_at_any_step(
    spark, tmp_path, single_file, step
):
    edges_df = edges(["ab", "ac", "ad", "ae"])
    start_tables_df = names("a")
    write_lineage_report(edges(["ab"]), start_tables_df, str(tmp_path), run_id="first")
    first_run_files = {file: file.read_bytes() for file in tmp_path.glob("*.csv")}

    def write_second_report():
        return write_lineage_report(
            edges_df,
            start_tables_df,
            str(tmp_path),
            run_id="second",
            single_file=single_file,
        )

    original_rename = filesystem.rename
    call_counter = count()

    def rename_then_fail(*args):
        original_rename(*args)
        if next(call_counter) == step:
            raise OSError("lost the connection")

    with patch.object(filesystem, "rename", rename_then_fail), pytest.raises(OSError):
        write_second_report()
    expected = [("a", "a", upstream, 1) for upstream in "bcde"]
    assert_rows_equal(write_second_report(), expected)
    assert_rows_equal(write_second_report(), expected)
    assert_rows_equal(
        ReportFolder(spark, str(tmp_path)).read(), [expected[0], *expected]
    )
    assert {file: file.read_bytes() for file in first_run_files} == first_run_files
    assert len(list(tmp_path.glob("*.csv"))) == (2 if single_file else 5)
