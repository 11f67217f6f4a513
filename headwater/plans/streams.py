"""Plans that backfill a streaming job from the stored tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from headwater.lineage.runs import DECLARED, OBSERVED_INPUTS
from headwater.sources.tables import Tables
from headwater.streaming.backfill import backfill
from headwater.streaming.fetches import (
    ChangeAlerts,
    FetchErrorRates,
    LatestDocuments,
    OverdueFetches,
)
from headwater.streaming.runs import EdgeTable, HourlyWrites, UpstreamTables
from headwater.workspace import new_scratch_path


def stream_edge_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert edges as runs arrive, tracking when each edge was first and last seen."""
    job = EdgeTable(spark, output or new_scratch_path(spark, "edge-table"))
    return backfill(job, Tables(spark, data_dir)["run_metadata"].drop(DECLARED))


def stream_lineage_closure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each start table's upstreams as new runs add edges and shorten paths."""
    tables = Tables(spark, data_dir)
    job = UpstreamTables(
        spark, output or new_scratch_path(spark, "upstreams"), tables["start_tables"]
    )
    return backfill(job, tables["run_metadata"].drop(DECLARED))


def stream_hourly_writes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming runs by output database and hour, tracking very late arrivals separately."""
    job = HourlyWrites(spark, output or new_scratch_path(spark, "hourly-writes"))
    runs = Tables(spark, data_dir)["run_metadata"].drop(OBSERVED_INPUTS, DECLARED)
    return backfill(job, runs)


def stream_config_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each pipeline's latest valid config; older or failed fetches never overwrite it."""
    job = LatestDocuments(spark, output or new_scratch_path(spark, "latest-documents"))
    return backfill(job, Tables(spark, data_dir)["config_fetches"])


def stream_config_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log an alert whenever an incoming fetch contains a new pipeline or a changed config."""
    job = ChangeAlerts(spark, output or new_scratch_path(spark, "change-alerts"))
    return backfill(job, Tables(spark, data_dir)["config_fetches"])


def stream_fetch_error_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor a crawl's config fetch error rate over 15-minute sliding windows."""
    job = FetchErrorRates(spark, output or new_scratch_path(spark, "error-rates"))
    return backfill(job, Tables(spark, data_dir)["config_fetches"].drop("body"))


def stream_overdue_fetches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag listed pipelines whose config was not fetched within 30 minutes."""
    tables = Tables(spark, data_dir)
    job = OverdueFetches(spark, output or new_scratch_path(spark, "overdue-fetches"))
    return backfill(
        job, tables["listing_pages"], tables["config_fetches"], clock="fetched_at"
    )
