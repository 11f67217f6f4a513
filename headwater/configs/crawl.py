"""Crawl the scheduler's projects, listing pages and documents, storing every raw response."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    when,
    xxhash64,
)

from headwater.configs.documents import PIPELINE_NAME_SCHEMA, extract_settings
from headwater.configs.responses import (
    COLLECTION_SCHEMA,
    FETCH_ORDER,
    PAGE_SCHEMA,
    PROJECT_LIST_SCHEMA,
    explode_pipelines,
    explode_projects,
    parse_body,
)
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.latest import get_latest_records
from headwater.operators.rows import with_columns_evaluated_once
from headwater.operators.skew import lookup_join
from headwater.sources import filesystem
from headwater.sources.scheduler import AUTH_ERRORS, TRANSIENT_ERRORS, SchedulerClient
from headwater.sources.schemas import SCHEMAS
from headwater.sources.tables import Tables, empty_frame

ENVIRONMENTS = ("PRD", "STG", "DEV")
_LISTING_KEY = ["project_asset_id", "environment"]
_PAGE_KEY = [*_LISTING_KEY, "page_number"]
# A short or empty page may not be the last, so stop only after this many pages with no new content.
_TRAILING_EMPTY_PAGES = 2


@dataclass(frozen=True)
class Crawl:
    """A single crawl of the scheduler API, appended to the ``tables`` that all other jobs read.

    Each stage is materialized before the next reads it, so recomputing a DataFrame does not resend
    requests. Rerunning with the same crawl id sends only requests that have no terminal response
    yet (a parseable body or a non-retryable error). If ``organisation`` is set, only that
    organisation's projects are crawled.
    """

    client: SchedulerClient
    tables: Tables
    crawl_id: int
    environments: Sequence[str] = ENVIRONMENTS
    organisation: str | None = None

    def run(self) -> None:
        """Fetch the project list and all child resources, then record the crawl in ``crawls``.

        A crawl with missing pages is not recorded, since their pipelines would appear removed.
        """
        crawl_df = self.tables.spark.range(1).select(self._id.alias("crawl_id"))
        project_list = parse_body(PROJECT_LIST_SCHEMA)
        self._complete(
            "project_listings", crawl_df, self.client.project_lists, project_list
        )
        listings = self.landed("project_listings")
        if listings.filter(project_list.isNotNull()).isEmpty():
            raise ConnectionError(f"crawl {self.crawl_id} got no readable project list")
        num_missing = self.fetch_pipelines(listings)
        settings = extract_settings(self.landed("config_fetches"), "collection_name")
        collection_names = settings.select("collection_name").dropna().distinct()
        collection = parse_body(COLLECTION_SCHEMA)
        self._complete(
            "collection_fetches", collection_names, self.client.collections, collection
        )
        if num_missing:
            raise ConnectionError(
                f"crawl {self.crawl_id} lacks {num_missing} pages; run it again"
            )
        if self.landed("crawls").isEmpty():
            crawl_record = listings.groupBy("crawl_id").agg(
                F.min("fetched_at").alias("started_at")
            )
            crawl_record.write.parquet(self.tables.path("crawls"), mode="append")

    def fetch_pipelines(self, project_listings: DataFrame) -> int:
        """Fetch each project's listing pages and documents; return the number of missing pages."""
        entries = explode_projects(project_listings)
        if self.organisation is not None:
            entries = entries.filter(col("git_org") == self.organisation)
        latest = get_latest_records(
            entries, ["project_asset_id"], [*FETCH_ORDER, "position"]
        )
        projects = checkpoint(latest.select("project_asset_id", "project_name"))
        environment = explode(lit(list(self.environments))).alias("environment")
        num_missing = self._fetch_pages(
            projects.select("project_asset_id", environment)
        )
        listed_pipelines = explode_pipelines(self.landed("listing_pages"))
        pipelines = (
            lookup_join(listed_pipelines, projects, ["project_asset_id"])
            .groupBy("pipeline_name")
            .agg(F.min("project_name").alias("project_name"))
        )
        pipeline_name = parse_body(PIPELINE_NAME_SCHEMA)["pipelineName"]
        self._complete(
            "config_fetches", pipelines, self.client.documents, pipeline_name
        )
        return num_missing

    def landed(self, table: str) -> DataFrame:
        """Return the rows that this crawl has written to a table."""
        return self._whole(table).filter(col("crawl_id") == self._id)

    def _fetch_pages(self, listings: DataFrame) -> int:
        """Fetch pages in batches, each at most once, and return the number still missing.

        Each batch is distributed across all tasks and prefetches up to twice the last known page
        number, so even very long listings are fetched in parallel and in few batches.
        """
        first_fetch_id = self._next_fetch_id("listing_pages")
        while True:
            pending = measure(
                _get_pending_pages(listings, self.landed("listing_pages"))
            )
            unattempted = pending.frame.filter(
                coalesce("last_try", lit(-1)) < first_fetch_id
            )
            incomplete_listings = unattempted.filter("needed").select(_LISTING_KEY)
            if incomplete_listings.isEmpty():
                return pending.frame.filter("needed").count()
            batch = unattempted.join(incomplete_listings, _LISTING_KEY, "semi").select(
                _PAGE_KEY
            )
            self._land("listing_pages", self.client.pages(batch))

    def _complete(
        self,
        table: str,
        requests: DataFrame,
        fetch: Callable[[DataFrame], DataFrame],
        payload: Column,
    ) -> None:
        """Send the requests that have no terminal response yet, keyed by their first column."""
        join_key = requests.columns[0]
        completed = (
            self.landed(table).filter(_is_terminal_response(payload)).select(join_key)
        )
        self._land(table, fetch(requests.join(completed, join_key, "anti")))

    def _land(self, table: str, responses: DataFrame) -> None:
        df = responses.withColumns(
            {
                "crawl_id": self._id,
                "fetch_id": monotonically_increasing_id() + self._next_fetch_id(table),
                "landed_at": col("fetched_at"),
            }
        )
        df.select(self._whole(table).columns).write.parquet(
            self.tables.path(table), "append"
        )

    def _next_fetch_id(self, table: str) -> int:
        return 1 + (self._whole(table).agg(F.max("fetch_id")).first()[0] or 0)

    def _whole(self, table: str) -> DataFrame:
        spark = self.tables.spark
        exists = filesystem.exists(spark, self.tables.path(table))
        return self.tables[table] if exists else empty_frame(spark, SCHEMAS[table])

    @property
    def _id(self) -> Column:
        return lit(self.crawl_id).cast("bigint")


def _is_terminal_response(payload: Column) -> Column:
    """Check whether a response has the required ``payload`` or a non-retryable client error."""
    status = col("http_status")
    is_permanent_error = status.between(400, 499) & ~status.isin(
        *TRANSIENT_ERRORS, *AUTH_ERRORS
    )
    return (payload.isNotNull() | is_permanent_error).eqNullSafe(True)


def _get_pending_pages(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the candidate pages to fetch, each with a ``needed`` flag and ``last_try`` fetch id.

    The API may repeat its last page indefinitely, so pages with identical content are deduplicated
    to the lowest page number.
    """
    content = col("content")
    digest = when(size(content) > 0, xxhash64(content)).alias("digest")
    page_fetches = checkpoint(
        with_columns_evaluated_once(
            responses, content=parse_body(PAGE_SCHEMA)["content"]
        ).select(
            *_PAGE_KEY,
            "fetch_id",
            _is_terminal_response(content).alias("final"),
            digest,
        )
    )
    last_pages = (
        page_fetches.filter("digest IS NOT NULL")
        .groupBy(*_LISTING_KEY, "digest")
        .agg(F.min("page_number").alias("page_number"))
        .groupBy(_LISTING_KEY)
        .agg(F.max("page_number").alias("last_filled"))
    )
    attempts = page_fetches.groupBy(_PAGE_KEY).agg(
        bool_or("final").alias("final"), F.max("fetch_id").alias("last_try")
    )
    last_required = coalesce("last_filled", lit(-1)) + _TRAILING_EMPTY_PAGES
    page_numbers = sequence(lit(0), greatest(last_required, 2 * col("last_filled")))
    return (
        listings.join(last_pages, _LISTING_KEY, "left")
        .withColumn("page_number", explode(page_numbers))
        .join(attempts, _PAGE_KEY, "left")
        .filter("final IS NOT TRUE")
        .select(
            *_PAGE_KEY,
            "last_try",
            (col("page_number") <= last_required).alias("needed"),
        )
    )
