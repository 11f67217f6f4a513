"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, chdir

import pytest
from pyspark.sql import SparkSession

from headwater.operators.skew import HOT_KEY_SETTING
from headwater.session import build_session, temporary_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.rows import write_tables

# Force small test datasets through the code paths used for large or skewed tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_SETTING: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start Spark outside the repository so tasks cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "as_if_large"])
def at_any_size(request: pytest.FixtureRequest, configure) -> None:
    configure(LARGE_DATA_SETTINGS if request.param == "as_if_large" else {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
