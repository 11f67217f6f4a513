"""Test each plan against its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from headwater.plans.catalog import PLANS
from headwater.plans.specifications import load_plan_sql, list_plans_with_sql
from headwater.session import temporary_settings
from tests.comparison import assert_rows_equal, run_sql
from tests.conftest import LARGE_DATA_SETTINGS

# Maps each data directory fixture to the Spark settings used to run plans on it.
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}
# Approximate and ML-based plans, which are covered by accuracy tests instead.
PLANS_WITHOUT_SQL = [
    "approx_database_usage",
    "approx_reach_sizes",
    "approx_refresh_gaps",
    "config_outliers",
    "health_risk_scores",
    "missing_edge_suggestions",
    "resource_size_classes",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected plans concurrently, since one plan cannot saturate the cores on small tables."""

    def run_plan(name: str, dataset: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        with temporary_settings(session, SETTINGS_BY_DATASET[dataset]):
            return PLANS[name](session, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.function is test_plan_matches_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(
                run_plan, name, dataset, request.getfixturevalue(dataset)
            )
            for name, dataset in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_plans_with_sql())
@pytest.mark.parametrize("folder", SETTINGS_BY_DATASET)
def test_plan_matches_sql(request, results, name, folder):
    expected = run_sql(load_plan_sql(name), request.getfixturevalue(folder))
    actual = results[name, folder].result()
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)
    assert expected.num_rows > 0 or folder == "empty_dir"


def test_every_exact_plan_has_reference_sql():
    assert sorted(list_plans_with_sql() + PLANS_WITHOUT_SQL) == sorted(PLANS)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_approximate_and_ml_plans_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert PLANS[name](spark, empty_dir).isEmpty()
