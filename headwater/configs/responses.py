"""Status checks and listing parsers for raw scheduler API responses."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when
from pyspark.sql.types import ArrayType, DataType, StringType

from headwater.functions import json_values
from headwater.operators.rows import with_columns_evaluated_once
from headwater.sources.tables import Tables

# The source-control organisation and the environment whose pipelines are exported by default.
DEFAULT_ORGANISATION = "data-finance"
DEFAULT_ENVIRONMENT = "PRD"

# Sort order for selecting the latest of several responses to the same request.
FETCH_ORDER = ("fetched_at", "fetch_id")

# Array elements are read as strings and parsed individually to isolate malformed entries.
PROJECT_LIST_SCHEMA = ArrayType(StringType())
PROJECT_SCHEMA = json_values.build_string_schema("assetId", "name", "gitOrg")
PAGE_SCHEMA = json_values.build_string_schema("numberOfElements").add(
    "content", ArrayType(StringType())
)
PAGE_ENTRY_SCHEMA = json_values.build_string_schema("pipelineName")
COLLECTION_SCHEMA = json_values.build_string_schema("assetConfiguration.assetId")


class CrawlResponses(NamedTuple):
    """Raw crawl responses: project listings, pipeline listing pages and configuration fetches."""

    project_listings: DataFrame
    listing_pages: DataFrame
    config_fetches: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> Self:
        """Read the responses from a folder of input tables."""
        return cls._make(tables[name] for name in cls._fields)

    def of_crawls(self, crawl_ids: Sequence[int]) -> Self:
        """Filter the responses to the given crawls; the predicate is pushed down to the scans."""
        crawl_filter = col("crawl_id").isin(list(crawl_ids))
        return self._make(df.filter(crawl_filter) for df in self)


def is_successful() -> Column:
    """Return whether the HTTP status indicates success; null if there was no response."""
    return col("http_status") < 400


def parse_body(schema: DataType) -> Column:
    """Parse the response body; null if the request failed or the body does not match ``schema``."""
    return json_values.parse(when(is_successful(), col("body")), schema)


def failure_reason(parsed_body: Column) -> Column:
    """Return a response's failure reason given its ``parse_body`` result; null if it is valid."""
    return (
        when(isnull("http_status"), "NO_RESPONSE")
        .when(~is_successful(), "HTTP_ERROR")
        .when(parsed_body.isNull(), "NOT_JSON_OBJECT")
    )


def explode_projects(project_listings: DataFrame) -> DataFrame:
    """Explode project listings into one row per entry that has an asset id."""
    entries = json_values.parse_objects(
        parse_body(PROJECT_LIST_SCHEMA), PROJECT_SCHEMA, col("body")
    )
    return (
        project_listings.filter(is_successful())
        .select(
            "crawl_id", *FETCH_ORDER, posexplode(entries).alias("position", "entry")
        )
        .selectExpr(
            "crawl_id",
            *FETCH_ORDER,
            "position",
            "entry.assetId AS project_asset_id",
            "entry.name AS project_name",
            "entry.gitOrg AS git_org",
        )
        .filter("project_asset_id IS NOT NULL")
    )


def explode_pipelines(listing_pages: DataFrame) -> DataFrame:
    """Explode pages with a positive ``numberOfElements`` into one row per named pipeline entry."""
    entries = json_values.parse_objects(
        col("page.content"), PAGE_ENTRY_SCHEMA, col("body"), "content"
    )
    return (
        with_columns_evaluated_once(
            listing_pages.filter(is_successful()), page=parse_body(PAGE_SCHEMA)
        )
        .filter(json_values.as_number(col("page.numberOfElements")) > 0)
        .select(
            "*", posexplode(entries["pipelineName"]).alias("position", "pipeline_name")
        )
        .drop("body", "page", "http_status")
        .filter("pipeline_name IS NOT NULL")
    )
