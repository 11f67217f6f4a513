"""Plans that export crawled pipeline configs and validate crawl results."""

from pyspark.sql import DataFrame, SparkSession

from headwater.configs import audits, export, jobs, listings, requests
from headwater.configs.responses import DEFAULT_ORGANISATION, CrawlResponses
from headwater.operators.checkpoints import checkpoint
from headwater.sources.tables import Tables, write_table
from headwater.workspace import new_scratch_path


def config_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest crawl's production configs as indented JSON files, grouped by project."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "config-export")
    crawl_id = export.get_latest_crawl_id(tables["crawls"])
    return export.export_crawl(CrawlResponses.read(tables), crawl_id, output)


def config_export_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawls_per_run: int = 3,
) -> DataFrame:
    """Incrementally refresh an export folder and return a listing of its files.

    Pending crawls are processed in batches, each resuming from the progress stored in the folder.
    """
    tables = Tables(spark, data_dir)
    exporter = export.IncrementalExport(
        tables["crawls"], output or new_scratch_path(spark, "config-export")
    )
    while pending := exporter.pending_crawls():
        exporter.refresh(CrawlResponses.read(tables), pending[:crawls_per_run])
    return exporter.read()


def job_config_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current pipeline configs for each job and entity, and report missing configs."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "job-export")
    return jobs.export_by_job(tables["job_catalog"], tables["config_fetches"], output)


def organisation_crawl_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    organisation: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Return all requests needed to crawl an organisation, and write the outstanding ones."""
    responses = CrawlResponses.read(Tables(spark, data_dir))
    requests_df = checkpoint(requests.get_crawl_requests(responses, organisation))
    write_table(
        requests_df.filter("status <> 'DONE'"),
        output or new_scratch_path(spark, "open-requests"),
    )
    return requests_df


def export_path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export paths that collide because projects share a name."""
    tables = Tables(spark, data_dir)
    return listings.find_path_collisions(
        tables["project_listings"], tables["listing_pages"]
    )


def export_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale export files that the latest crawl no longer refreshes, with the reason."""
    tables = Tables(spark, data_dir)
    return export.find_stale_files(tables["crawls"], CrawlResponses.read(tables))


def project_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the project listings of all crawls into one directory with the latest names."""
    return listings.get_project_directory(Tables(spark, data_dir)["project_listings"])


def listing_first_page_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pipelines a crawler would miss by reading only the first page of each listing."""
    return listings.count_pipelines_beyond_first_page(
        Tables(spark, data_dir)["listing_pages"]
    )


def listing_fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings without a config, configs without a listing, and environment mismatches."""
    tables = Tables(spark, data_dir)
    return audits.find_listing_mismatches(
        tables["listing_pages"], tables["config_fetches"]
    )


def config_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split fetched configs into accepted and quarantine tables; return the quarantined rows."""
    fetches = Tables(spark, data_dir)["config_fetches"]
    return audits.quarantine_fetches(
        fetches, output or new_scratch_path(spark, "validated-fetches")
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's run timestamp and its request counts by type and outcome."""
    tables = Tables(spark, data_dir)
    responses = CrawlResponses.read(tables)
    return audits.count_crawl_outcomes(
        tables["crawls"], responses, tables["collection_fetches"]
    )


def config_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed config schema per crawl to detect new fields and type changes."""
    return audits.profile_schema(Tables(spark, data_dir)["config_fetches"])
