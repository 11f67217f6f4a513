"""Test the plans' column pruning, predicate pushdown, JSON parsing and Spark job counts."""

import re

import pytest

from headwater.configs.responses import CrawlResponses, explode_pipelines
from headwater.lineage.report import LineageReport
from headwater.lineage.runs import DECLARED, OBSERVED_INPUTS, OBSERVED_OUTPUTS
from headwater.plans.catalog import PLANS
from headwater.sources.tables import Tables
from tests.comparison import get_physical_plan
from tests.graphs import make_chain
from tests.rows import edges, names


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_physical_plan(PLANS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name, unread",
    [
        ("edges_unscoped", [DECLARED, "started_at"]),
        ("multi_writer_tables", [DECLARED, OBSERVED_INPUTS]),
        (
            "config_run_mismatches",
            [DECLARED, OBSERVED_INPUTS, OBSERVED_OUTPUTS, "project_name"],
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert read_schemas and not [column for column in unread if column in read_schemas]


@pytest.mark.parametrize(
    "name",
    ["dataset_catalog", "edges_unscoped", "config_processors", "schedule_firings"],
)
def test_json_is_parsed_in_jvm_before_any_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoop", plan)
    lines = plan.splitlines()
    shuffle_inputs = [
        next_line
        for line, next_line in zip(lines, lines[1:])
        if "Exchange hash" in line
    ]
    assert shuffle_inputs and not [
        line for line in shuffle_inputs if re.search(f"body#|{OBSERVED_INPUTS}#", line)
    ]


def test_config_is_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("config_schedules")
    # The second from_json is the syntax check, which only runs on records with a parse error.
    assert plan.count("from_json") == 2
    assert "processorsList" not in plan and "LessThan(http_status,400)" in plan


def test_crawl_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    responses = CrawlResponses.read(Tables(spark, sample_dir)).of_crawls([7])
    assert "EqualTo(crawl_id,7)" in get_physical_plan(
        explode_pipelines(responses.listing_pages)
    )


def test_job_count_does_not_grow_with_start_table_count(spark):
    def count_jobs(num_chains: int) -> int:
        prefixes = [f"t{i}." for i in range(num_chains)]
        job_group = f"{num_chains} chains"
        edges_df = edges(edge for prefix in prefixes for edge in make_chain(prefix, 4))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        LineageReport.of(
            edges_df, names(*(f"{prefix}0" for prefix in prefixes)), depth=4
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(500) <= count_jobs(1) + 2
