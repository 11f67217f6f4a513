"""Streaming jobs that process fetches from a running crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from headwater.configs.audits import find_invalid_fetches
from headwater.configs.documents import (
    DIGEST_SCHEMA,
    get_latest_bodies,
    compute_document_digests,
    usable_fetches,
)
from headwater.configs.responses import FETCH_ORDER, explode_pipelines, is_successful
from headwater.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    time_bucket_index,
)
from headwater.operators.checkpoints import checkpoint_with, measure
from headwater.operators.sequences import with_preceding_max
from headwater.operators.skew import lookup_join
from headwater.sources.batch_tables import LogTable
from headwater.streaming.job import StreamJob


class LatestDocuments(StreamJob):
    """Maintains the latest valid document per project and pipeline, quarantining invalid fetches.

    The table resolves key conflicts by fetch order, so a batch never has to read stored documents
    to prevent late-arriving data from overwriting a newer version.
    """

    inputs = ("config_fetches",)
    schema = """
        project_name string, pipeline_name string,
        fetch_id bigint, fetched_at timestamp, body string"""
    keys = ("pipeline_name", "project_name")
    precedence = FETCH_ORDER

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._quarantine = LogTable(
            spark,
            f"{folder}/quarantine",
            """fetch_id bigint, crawl_id bigint, pipeline_name string,
               http_status int, reason string, body string""",
            bucket_by="crawl_id",
        )

    def transform(self, fetches_df: DataFrame) -> DataFrame:
        """Return the fetches unchanged."""
        return fetches_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine invalid fetches and upsert the latest valid fetch for each key."""
        self._quarantine.add(find_invalid_fetches(batch_df), batch_id)
        with_project_df = batch_df.filter("project_name IS NOT NULL")
        self.table.upsert(get_latest_bodies(with_project_df, per=self.keys), batch_id)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid fetches, each with its ``reason``."""
        return self._quarantine.read().distinct()


class ChangeAlerts(StreamJob):
    """Logs alerts: ADDED for a pipeline's first document, CHANGED for a newer, different one.

    The job's table stores the digest of each pipeline's latest document. Fetches are processed in
    arrival order, so the result is independent of micro-batch boundaries.
    """

    inputs = ("config_fetches",)
    schema = DIGEST_SCHEMA
    keys = ("pipeline_name",)
    precedence = FETCH_ORDER
    needs_order = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._alerts = LogTable(
            spark,
            f"{folder}/alerts",
            "fetch_id bigint, pipeline_name string, change string, previous_fetch_id bigint",
            bucket_by="pipeline_name",
        )

    def transform(self, fetches_df: DataFrame) -> DataFrame:
        """Filter out failed requests at scan time."""
        return fetches_df.filter(is_successful())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compare each incoming document with the latest version that arrived before it."""
        incoming = measure(compute_document_digests(batch_df, "landed_at"))
        # Stored rows get a null landed_at, so they sort first.
        stored_df = self.table.read(incoming.frame).join(
            incoming.join_side, "pipeline_name", "semi"
        )
        document = struct(*FETCH_ORDER, "digest")
        with_previous_df = with_preceding_max(
            incoming.frame.unionByName(stored_df, allowMissingColumns=True),
            "pipeline_name",
            ["landed_at", "fetch_id"],
            document,
            "held",
        )
        is_changed = (document > col("held")) & expr("digest <> held.digest")
        change_type = when(isnull("held"), "ADDED").when(is_changed, "CHANGED")
        alerts_df = (
            with_previous_df.withColumn("change", change_type)
            .filter("landed_at IS NOT NULL AND change IS NOT NULL")
            .selectExpr(
                "fetch_id",
                "pipeline_name",
                "change",
                "held.fetch_id AS previous_fetch_id",
            )
        )
        self._alerts.add(alerts_df, batch_id)
        self.table.upsert(incoming.frame.drop("landed_at"), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read()


class FetchErrorRates(StreamJob):
    """Tracks the failure rate of document requests over sliding windows of fetch time."""

    inputs = ("config_fetches",)
    schema = "window_start timestamp, calls bigint, failed bigint, failure_rate double"
    keys = ("window_start",)
    window_length = "15 minutes"
    window_slide = "5 minutes"

    def transform(self, fetches_df: DataFrame) -> DataFrame:
        """Deduplicate by ``fetch_id`` and emit updated totals for the windows a batch affects."""
        calls_df = fetches_df.select("fetch_id", "fetched_at", "http_status")
        failed_count = count_if(~is_successful().eqNullSafe(True))
        return (
            calls_df.dropDuplicates(["fetch_id"])
            .groupBy(window("fetched_at", self.window_length, self.window_slide))
            .agg(count("*").alias("calls"), failed_count.alias("failed"))
            .selectExpr(
                "window.start AS window_start",
                "calls",
                "failed",
                "failed / calls AS failure_rate",
            )
        )


class OverdueFetches(StreamJob):
    """Tracks listed pipelines whose crawl did not fetch a valid document by the deadline.

    A listing stays in the result from its arrival until a document matches it. No watermark is
    used, so either may arrive arbitrarily late. In a live view, ignore listings not yet due.
    """

    inputs = ("listing_pages", "config_fetches")
    schema = """
        page_fetch_id bigint, pipeline_name string, crawl_id bigint,
        listed_at timestamp, served boolean"""
    keys = ("crawl_id", "page_fetch_id", "pipeline_name", "listed_at")
    allowed_micros = 30 * MICROS_PER_MINUTE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._documents = LogTable(
            spark,
            f"{folder}/documents",
            "crawl_id bigint, pipeline_name string, at timestamp",
            bucket_by="crawl_id",
        )

    def transform(self, pages_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
        """Union both inputs into one event stream; documents have a null ``page_fetch_id``."""
        event_cols = ["crawl_id", "pipeline_name", "fetched_at AS at"]
        listings_df = explode_pipelines(pages_df).selectExpr(
            *event_cols, "fetch_id AS page_fetch_id"
        )
        documents_df = usable_fetches(fetches_df).selectExpr(*event_cols)
        return listings_df.unionByName(documents_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Flag new listings with no matching document, and clear flagged ones that now match."""
        event_micros = unix_micros("at")
        events_df, time_range = checkpoint_with(
            batch_df.distinct(),
            first=F.min(event_micros) - self.allowed_micros,
            last=F.max(event_micros) + self.allowed_micros,
        )
        self._documents.add(events_df.filter("page_fetch_id IS NULL"), batch_id)

        def in_batch_range(timestamp_col: str) -> Column:
            # Parquet predicate pushdown skips out-of-range data within the crawls' buckets.
            bounds = (
                lit(time_range[bound]).cast("bigint") for bound in ("first", "last")
            )
            return col(timestamp_col).between(*map(timestamp_micros, bounds))

        stored_df = self.table.read(near=events_df).filter(in_batch_range("listed_at"))
        flagged_df = (
            stored_df.filter("NOT served")
            .drop("served")
            .withColumn("flagged", lit(True))
        )
        new_df = events_df.filter("page_fetch_id IS NOT NULL").withColumnRenamed(
            "at", "listed_at"
        )
        listings_df = new_df.withColumn("flagged", lit(False)).unionByName(flagged_df)
        documents_df = self._documents.read(near=events_df).filter(in_batch_range("at"))
        status_df = self._with_served(listings_df, documents_df)
        self.table.upsert(
            status_df.filter("served = flagged").select(*self.keys, "served"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the listings that have no matching document yet."""
        return self.table.read().filter("NOT served").drop("served")

    def _with_served(
        self, listings_df: DataFrame, documents_df: DataFrame
    ) -> DataFrame:
        """Add ``served`` without a many-to-many join of each pipeline's listings and documents.

        Time is bucketed by ``allowed_micros``. A listing is served if and only if the last document
        in its bucket does not precede it, or the first in the next bucket meets the deadline.
        """
        time_bucket = time_bucket_index("at", self.allowed_micros)
        in_same_bucket = col("slot") == time_bucket
        join_keys = ["crawl_id", "pipeline_name", "slot"]
        bucket_bounds_df = (
            documents_df.withColumn(
                "slot", explode(array(time_bucket, time_bucket - 1))
            )
            .groupBy(join_keys)
            .agg(
                F.max(when(in_same_bucket, col("at"))).alias("last_in_slot"),
                F.min(when(~in_same_bucket, col("at"))).alias("first_in_next"),
            )
        )
        has_match = (col("last_in_slot") >= col("listed_at")) | (
            micros_between("listed_at", "first_in_next") <= self.allowed_micros
        )
        bucketed_df = listings_df.withColumn(
            "slot", time_bucket_index("listed_at", self.allowed_micros)
        )
        joined_df = lookup_join(bucketed_df, bucket_bounds_df, join_keys, "left")
        return joined_df.withColumn("served", has_match.eqNullSafe(True))
