"""Plans that report on pipeline configurations and their change history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from headwater.configs import (
    changes,
    inventory,
    jobs,
    outliers,
    risk,
    schedules,
    sizing,
)
from headwater.configs.versions import VersionHistory
from headwater.sources.tables import Tables, write_table
from headwater.streaming.backfill import split_landing_periods
from headwater.workspace import new_scratch_path

WEEK_START = datetime(2025, 3, 6, tzinfo=UTC)
WEEK_END = datetime(2025, 3, 13, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def config_flat_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current configuration of every pipeline to one flat, typed table."""
    inventory_df = inventory.flat_inventory(Tables(spark, data_dir)["config_fetches"])
    return write_table(inventory_df, output or new_scratch_path(spark, "inventory"))


def config_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every processor with its artifact and its resource requests in normalized units."""
    return inventory.explode_processors(Tables(spark, data_dir)["config_fetches"])


def config_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that define the same setting twice with conflicting values."""
    return inventory.find_field_conflicts(Tables(spark, data_dir)["config_fetches"])


def resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requested cores and memory by environment, cluster and project, with subtotals."""
    return inventory.roll_up_resources(Tables(spark, data_dir)["config_fetches"])


def artifact_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage of each artifact version, to help plan an upgrade or a recall."""
    return inventory.count_artifact_usage(Tables(spark, data_dir)["config_fetches"])


def collection_asset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the collection referenced by each pipeline to its asset ID."""
    tables = Tables(spark, data_dir)
    return inventory.resolve_collection_assets(
        tables["config_fetches"], tables["collection_fetches"]
    )


def config_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pipeline's schedule: cron expression, time zone and whether it is paused."""
    return schedules.get_schedules(Tables(spark, data_dir)["config_fetches"])


def schedule_firings(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Expand every active calendar schedule into its fire times between ``start`` and ``end``."""
    calendars = schedules.get_active_calendars(
        Tables(spark, data_dir)["config_fetches"]
    )
    return schedules.explode_fire_times(calendars, start, end).select(
        "pipeline_name", "fires_at"
    )


def cluster_load_by_hour(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WEEK_START,
    end: datetime = WEEK_END,
) -> DataFrame:
    """Forecast pipeline starts and cores per cluster and hour, to identify load peaks."""
    return schedules.forecast_cluster_load(
        Tables(spark, data_dir)["config_fetches"], start, end
    )


def config_change_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report of configurations added, removed or changed between consecutive crawls."""
    tables = Tables(spark, data_dir)
    changes_df = changes.detect_crawl_changes(
        tables["crawls"], tables["config_fetches"]
    )
    return write_table(changes_df, output or new_scratch_path(spark, "config-changes"))


def config_changed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settings that changed between consecutive fetches, with old and new values."""
    return changes.find_changed_paths(Tables(spark, data_dir)["config_fetches"])


def config_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverted changes, caused by rollbacks or by a service returning stale copies."""
    return changes.find_reverts(Tables(spark, data_dir)["config_fetches"])


def config_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and persist a version history by merging fetches in landing-time order."""
    fetches = Tables(spark, data_dir)["config_fetches"]
    history = VersionHistory(spark, output or new_scratch_path(spark, "config-history"))
    period_filters = split_landing_periods(fetches, "landed_at")
    for batch_id, period_filter in enumerate(period_filters, history.next_batch_id()):
        history.merge(fetches.filter(period_filter), batch_id)
    return history.read()


def job_catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the manually maintained job catalog to match each configuration's collection."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "job-catalog")
    return jobs.refresh_catalog(tables["job_catalog"], tables["config_fetches"], output)


def job_hierarchy_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the job catalog into one membership table, preserving empty branches."""
    return jobs.flatten_hierarchy(Tables(spark, data_dir)["job_catalog"])


def job_hierarchy_nested(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned job catalog as one nested record per job and return the records as JSON."""
    cleaned_df = jobs.clean_catalog(Tables(spark, data_dir)["job_catalog"])
    return jobs.catalog_to_json(
        write_table(cleaned_df, output or new_scratch_path(spark, "job-catalog"))
    )


def job_change_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of reconfigured pipelines and the latest change time per job and entity."""
    tables = Tables(spark, data_dir)
    return jobs.summarize_job_changes(tables["job_catalog"], tables["config_fetches"])


def health_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score the health risk of newer pipelines with a model trained on the older ones."""
    return risk.predict_health_risk(Tables(spark, data_dir)["config_fetches"], cutoff)


def resource_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four standard resource size classes and assign each processor to one."""
    return sizing.assign_size_classes(Tables(spark, data_dir)["config_fetches"])


def config_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pipeline settings that are outliers within their project."""
    return outliers.find_outliers(Tables(spark, data_dir)["config_fetches"])
