"""Tests for extracting lineage edges from runs, using handwritten cases."""

from headwater.lineage import audits, edges
from tests.comparison import assert_rows_equal
from tests.rows import RawElement, frame, names, run

EXCLUDED_PATTERNS = ["fin_sandbox%", "fin_stg%"]
# The truncated references are synthetic test data.
RUNS = [
    run(1, ["dm.a"], ["dwh.b", "dwh.c"]),
    run(2, ["dm.a"], ["dwh.b"]),
    run(3, ["DM.A"], ["dwh.b"]),
    run(4, ["dm.a"], ["dm.a", "DM.a"]),
    run(5, ["dm.a"], ["fin_sandbox.x", "FIN_STG_2.y", "finXsandbox9.z"]),
    run(6, ["dm.a"], []),
    run(7, ["dm.a"], None),
    run(8, None, ["dwh.d"], ["dm.a"]),
    run(9, [], ["dwh.q"]),
    run(10, ["dm.a", "dm.z"], ["dwh.m"]),
    run(11, ["dm.other"], ["dwh.b"]),
    run(12, [RawElement("{bad"), "dm.a"], ["dwh.e"]),
    run(13, ["dm.a"], [RawElement("{bad"), RawElement("{}"), None]),
    run(14, ["dm.a"], ["nodot"]),
    run(14, ["dm.a"], ["nodot"]),
    run(15, None, ["dwh.b"]),
]


def test_extracts_edges_for_start_tables_only(at_any_size):
    start_tables_df = names("dm.a", "dm.a", "dm.z", "DM.OTHER", "dm.other ")
    upstreams = ["dwh.b", "dwh.c", "DM.a", "dwh.m", "nodot"]
    assert_rows_equal(
        edges.extract_start_table_edges(
            frame("run_metadata", RUNS), start_tables_df, EXCLUDED_PATTERNS
        ),
        [("DM.A", "dwh.b"), *(("dm.a", upstream) for upstream in upstreams)],
    )


def test_secondary_and_declared_outputs_have_weaker_evidence(spark):
    edges_df = edges.extract_all_output_edges(
        frame("run_metadata", RUNS), EXCLUDED_PATTERNS
    )
    assert_rows_equal(
        edges_df.filter("evidence <> 'FIRST_OUTPUT'"),
        [
            ("dm.a", "dwh.d", "DECLARED"),
            ("dm.z", "dwh.m", "OTHER_OUTPUT"),
            ("dm.a", "dwh.e", "OTHER_OUTPUT"),
        ],
    )


def test_extraction_outcomes_cover_every_row(spark):
    outcomes_df = audits.count_extraction_outcomes(
        frame("run_metadata", RUNS), names("dm.a"), EXCLUDED_PATTERNS
    )
    assert_rows_equal(
        outcomes_df.drop("landed_date"),
        [
            ("USED", 6, 7),
            ("ALL_EXCLUDED", 1, 1),
            ("NO_INPUT_NAME", 3, 3),
            ("OUT_OF_SCOPE", 1, 1),
            ("NO_OUTPUT_NAME", 2, 2),
            ("DECLARED_ONLY", 1, 1),
            ("NO_OUTPUTS", 1, 1),
        ],
    )


def test_upstream_lookup_is_safe_from_sql_injection(spark):
    export_df = frame(
        "edge_export", [("o'brien.t", "a"), ("o'brien.t", "a"), ("other.t", "b")]
    )
    # The SQL injection payload is synthetic test data.
    upstreams_df = edges.get_direct_upstreams(
        export_df, names("o'brien.t", "o%", "' OR ''='")
    )
    assert_rows_equal(
        upstreams_df, [("o'brien.t", "a", 2), ("o%", None, 0), ("' OR ''='", None, 0)]
    )
