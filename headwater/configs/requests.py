"""The requests required to crawl an organisation, and the status of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from headwater.configs.documents import with_failure_reason
from headwater.configs.responses import (
    DEFAULT_ENVIRONMENT,
    DEFAULT_ORGANISATION,
    FETCH_ORDER,
    PAGE_SCHEMA,
    CrawlResponses,
    explode_pipelines,
    explode_projects,
    parse_body,
)
from headwater.operators.checkpoints import measure


def get_crawl_requests(
    responses: CrawlResponses,
    organisation: str | None = DEFAULT_ORGANISATION,
    environment: str = DEFAULT_ENVIRONMENT,
) -> DataFrame:
    """List each crawl's page and document requests for an organisation's projects (all if None).

    ``status`` is DONE if any response was valid, UNSENT if none was recorded, and otherwise FAILED.
    ``fetch_id`` identifies the latest valid response. This function makes no API calls.
    """
    project_entries = explode_projects(responses.project_listings)
    if organisation is not None:
        project_entries = project_entries.filter(col("git_org") == organisation)
    project_key = ["crawl_id", "project_asset_id"]
    pipeline_key = ["crawl_id", "pipeline_name"]
    projects = measure(project_entries.select(project_key).distinct())
    pages = responses.listing_pages.filter(col("environment") == environment).join(
        projects.join_side, project_key, "semi"
    )
    page_key = [*project_key, "page_number"]
    page_requests = projects.frame.withColumn("page_number", lit(0)).join(
        _aggregate_attempts(
            pages, page_key, parse_body(PAGE_SCHEMA)["content"].isNotNull()
        ),
        page_key,
        "full",
    )

    pipelines = measure(explode_pipelines(pages).select(pipeline_key).distinct())
    fetches = with_failure_reason(
        responses.config_fetches.join(pipelines.join_side, pipeline_key, "semi")
    )
    document_requests = pipelines.frame.join(
        _aggregate_attempts(fetches, pipeline_key, isnull("reason")),
        pipeline_key,
        "left",
    )
    return _format_requests(
        page_requests, "PAGES", "project_asset_id", col("page_number")
    ).union(_format_requests(document_requests, "CONFIGS", "pipeline_name", lit(None)))


def _aggregate_attempts(
    fetches: DataFrame, request_key: list[str], is_valid: Column
) -> DataFrame:
    attempts = fetches.select(
        *request_key, *FETCH_ORDER, is_valid.alias("good")
    ).distinct()
    latest_valid_id = F.max(when(col("good"), struct(*FETCH_ORDER)))["fetch_id"]
    return attempts.groupBy(request_key).agg(
        count("*").alias("attempts"), latest_valid_id.alias("fetch_id")
    )


def _format_requests(
    requests: DataFrame, endpoint: str, target_column: str, page_number: Column
) -> DataFrame:
    status = when(isnotnull("fetch_id"), "DONE").when(isnull("attempts"), "UNSENT")
    return requests.select(
        "crawl_id",
        lit(endpoint).alias("endpoint"),
        col(target_column).alias("target"),
        page_number.alias("page_number"),
        coalesce("attempts", lit(0)).alias("attempts"),
        "fetch_id",
        status.otherwise("FAILED").alias("status"),
    )
