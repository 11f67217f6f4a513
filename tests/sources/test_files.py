"""Tests for edge lists, report folders, document files and catalog tables."""

from itertools import product
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, spark_partition_id

from headwater.lineage.edges import extract_metadata_edges
from headwater.lineage.runs import OBSERVED_INPUTS, OBSERVED_OUTPUTS
from headwater.operators.checkpoints import checkpoint
from headwater.sources import csv_files, document_files, filesystem
from headwater.sources.batch_tables import BatchFolders
from headwater.sources.report_folder import REPORT_SCHEMA, ReportFolder
from headwater.sources.tables import read_catalog_table
from tests.comparison import assert_rows_equal
from tests.rows import frame, run, make_text_df

EDGE_CASE_NAMES = [
    " padded ",
    'a "b", c',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "null",
    "é",
]
UNSAFE_NAMES = [
    "",
    ".",
    "..",
    "../up",
    "/root",
    "a/b",
    "a%2Fb",
    "a b",
    "a+b",
    "_x",
    ".x",
    "%",
    "*",
]


def test_edge_csv_round_trip_preserves_special_characters_and_duplicates(
    spark, tmp_path
):
    rows = [(name, name) for name in EDGE_CASE_NAMES * 2] + [("a", None), (None, None)]
    csv_files.write_edge_csv(
        frame("edge_export", [*rows, ("", "b")]), str(tmp_path / "edges")
    )
    assert_rows_equal(
        csv_files.read_edge_csv(spark, str(tmp_path / "edges")), [*rows, (None, "b")]
    )


def test_read_edge_csv_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "edges.csv").write_text("src,tgt\na,b\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_files.read_edge_csv(spark, str(tmp_path)).collect()


def test_report_is_hidden_until_published_and_round_trips(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path))
    rows = [("a", "b", name, 1) for name in [*EDGE_CASE_NAMES, "", None]]
    folder.stage("monday", frame(REPORT_SCHEMA, rows).repartition(3))
    assert folder.read().isEmpty()
    folder.publish("monday")
    folder.stage("monday", frame(REPORT_SCHEMA, rows))
    folder.publish("monday")
    assert_rows_equal(folder.read(), rows)
    assert len(list(tmp_path.rglob("*.csv"))) == 1


@pytest.mark.parametrize(
    "breaks", [[], ["\n", "\nx,y,z,1\n" * 150]], ids=["lines", "line_breaks"]
)
def test_report_round_trips_across_input_splits(spark, tmp_path, configure, breaks):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    # Generate names from CSV special characters; the longest span several input splits.
    names = [*map("".join, product(["", *'a," \r\\#é￿', *breaks], repeat=2)), None]
    reports = {
        "odd": [(name, "b", names[-level], level) for level, name in enumerate(names)],
        "plain": [("mart.a", "mart.b", "wh.c", level % 10) for level in range(600)],
    }
    folder = ReportFolder(spark, str(tmp_path / "year end é"))
    for run_id, rows in reports.items():
        folder.stage(run_id, frame(REPORT_SCHEMA, rows).repartition(3))
        folder.publish(run_id)
    result_df = folder.read()
    assert_rows_equal(result_df, reports["odd"] + reports["plain"])
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200
    )


def test_concat_files_limits_bytes_copied_per_task(spark, tmp_path):
    contents = [
        bytes(n % 251 for n in range(size)) for size in (1, 15, 16, 1000, 3, 200)
    ]
    parts = [tmp_path / f"part {index}" for index in range(len(contents))]
    for part, content in zip(parts, contents):
        part.write_bytes(content)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "joining")
    with patch.object(filesystem, "_COPY_BYTES", 16):
        filesystem.concat_files(
            spark, list(map(str, parts)), str(tmp_path / "new" / "joined")
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert [file.read_bytes() for file in (tmp_path / "new").iterdir()] == [
        b"".join(contents)
    ]
    tracker = spark.sparkContext.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("joining")
    assert tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks == 10


def test_copy_as_stream_concatenates_parts_in_order(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name * 3)
    filesystem._copy_as_stream(
        spark, [f"{tmp_path}/b", f"{tmp_path}/a"], f"{tmp_path}/new/joined"
    )
    assert [file.read_text() for file in (tmp_path / "new").iterdir()] == ["bbbaaa"]


def test_report_folder_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        ReportFolder(spark, str(tmp_path)).is_staged("../other")


def test_unsafe_names_map_to_distinct_files_inside_output_folder(spark, tmp_path):
    folder = tmp_path / "out put" / "é"
    names = [*UNSAFE_NAMES, *EDGE_CASE_NAMES, "A B", "é" * 300, "é" * 300 + "x"]
    files_df = make_text_df(names).selectExpr("text", "concat('to ', text) AS content")
    written_df = checkpoint(
        document_files.write_files_by_name(files_df, str(folder), ["text", "text"])
    )

    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert sum(path.suffix == ".json" for path in written_paths) == len(names)
    assert {path.parent.parent for path in written_paths} == {folder}
    expected = [([name, name], f"to {name}") for name in names]
    contents_df = document_files.read_file_contents(
        written_df.drop("content"), str(folder)
    )
    assert_rows_equal(contents_df.select(array("text", "text"), "content"), expected)
    assert_rows_equal(
        document_files.read_json_texts(spark, str(folder), 2).drop("modified_at"),
        expected,
    )


def test_batch_folders_support_special_characters_in_path(spark, tmp_path):
    log = BatchFolders(spark, str(tmp_path / "year end 100% é"), "text string")
    log.append(make_text_df(["a"]), 0)
    assert_rows_equal(log.read(), [("a",)])


def test_catalog_table_requires_only_columns_used_by_job(spark):
    runs_df = frame("run_metadata", [run(1, ["mart.a"], ["wh.b"])])
    runs_df.select(
        OBSERVED_INPUTS, OBSERVED_OUTPUTS, lit(1).alias("unrelated")
    ).createOrReplaceTempView("metadata")
    metadata_df = read_catalog_table(spark, "metadata", "run_metadata")
    assert_rows_equal(extract_metadata_edges(metadata_df), [("mart.a", "wh.b")])
