"""Projects and the pipelines listed for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, struct, when

from headwater.configs.responses import (
    DEFAULT_ORGANISATION,
    FETCH_ORDER,
    explode_pipelines,
    explode_projects,
)
from headwater.sources.scheduler import PAGE_SIZE


def get_project_directory(
    project_listings: DataFrame, organisation: str = DEFAULT_ORGANISATION
) -> DataFrame:
    """Return each project ever listed, with its latest name and organisation."""
    latest_entry = max_by(
        struct("project_name", "git_org"), struct(*FETCH_ORDER, "position")
    )
    return (
        explode_projects(project_listings)
        .groupBy("project_asset_id")
        .agg(
            latest_entry["project_name"].alias("project_name"),
            latest_entry["git_org"].alias("git_org"),
            latest_entry["git_org"].eqNullSafe(organisation).alias("in_scope"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count_distinct("crawl_id").alias("crawl_count"),
        )
    )


def get_project_pipelines(
    project_listings: DataFrame,
    listing_pages: DataFrame,
    organisation: str | None = None,
    environment: str | None = None,
) -> DataFrame:
    """Return the distinct ``(crawl_id, project_asset_id, project_name, pipeline_name)`` listed.

    ``organisation`` and ``environment`` are exact-match filters; None disables the filter.
    """
    projects = explode_projects(project_listings).filter("project_name IS NOT NULL")
    if organisation is not None:
        projects = projects.filter(col("git_org") == organisation)
    if environment is not None:
        listing_pages = listing_pages.filter(col("environment") == environment)
    join_keys = ["crawl_id", "project_asset_id"]
    pipelines = (
        explode_pipelines(listing_pages).select(*join_keys, "pipeline_name").distinct()
    )
    return (
        projects.select(*join_keys, "project_name")
        .distinct()
        .join(pipelines, join_keys)
    )


def find_path_collisions(
    project_listings: DataFrame, listing_pages: DataFrame
) -> DataFrame:
    """Find export paths that collide because multiple projects share a name."""
    return (
        get_project_pipelines(project_listings, listing_pages)
        .groupBy("crawl_id", "project_name", "pipeline_name")
        .agg(
            count("*").alias("projects"),
            F.min("project_asset_id").alias("least_asset_id"),
            F.max("project_asset_id").alias("greatest_asset_id"),
        )
        .filter("projects > 1")
    )


def count_pipelines_beyond_first_page(
    listing_pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Count the pipelines in each listing that a client would miss without pagination."""
    on_first_page = (col("page_number") == 0) & (col("position") < page_size)
    total_count = count_distinct("pipeline_name")
    first_page_count = count_distinct(when(on_first_page, col("pipeline_name")))
    return (
        explode_pipelines(listing_pages)
        .groupBy("crawl_id", "project_asset_id", "environment")
        .agg(
            total_count.alias("listed"),
            first_page_count.alias("reached"),
            (total_count - first_page_count).alias("lost"),
            count_distinct("page_number").alias("page_count"),
        )
    )
