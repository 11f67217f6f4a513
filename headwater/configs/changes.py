"""Detect configuration changes between fetches and between crawls.

Documents are compared by a digest of their JSON value, computed in the scan stage. Bodies are
shuffled only to diff pairs of documents that are already known to differ.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    first,
    inline,
    isnull,
    lead,
    min_by,
    struct,
    when,
)

from headwater.configs.documents import compute_document_digests, with_failure_reason
from headwater.configs.responses import FETCH_ORDER
from headwater.functions.json_documents import leaf_differences, value_digest
from headwater.operators.checkpoints import checkpoint, measure
from headwater.operators.rows import ensure_min_parallelism
from headwater.operators.sequences import with_previous
from headwater.operators.skew import lookup_join


def detect_crawl_changes(crawls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pipelines ADDED, REMOVED or CHANGED in each crawl relative to the previous one.

    A pipeline with only invalid fetches in either crawl has an unknown state and is not reported
    as removed.
    """
    is_valid = isnull("reason")
    version = struct(
        *FETCH_ORDER, value_digest(when(is_valid, col("body"))).alias("digest")
    )
    classified = with_failure_reason(ensure_min_parallelism(fetches)).select(
        "crawl_id", "pipeline_name", when(is_valid, version).alias("fetched")
    )

    # An unpartitioned window is safe here: there is one row per crawl, regardless of pipeline count.
    next_crawl_id = lead("crawl_id").over(Window.orderBy("started_at", "crawl_id"))
    crawl_pairs = measure(
        crawls.select(col("crawl_id").alias("earlier"), next_crawl_id.alias("later"))
        .filter("later IS NOT NULL")
        .select("later", explode(array("earlier", "later")).alias("crawl_id"))
    )
    is_later = col("crawl_id") == col("later")
    fetched = col("fetched")
    comparison = (
        classified.join(crawl_pairs.join_side, "crawl_id")
        .groupBy("later", "pipeline_name")
        .agg(
            F.max(when(~is_later, fetched)).alias("old"),
            F.max(when(is_later, fetched)).alias("new"),
            bool_or(~is_later).alias("asked_before"),
            bool_or(is_later).alias("asked_now"),
        )
    )
    change_type = (
        when(expr("new IS NOT NULL AND NOT asked_before"), "ADDED")
        .when(expr("old IS NOT NULL AND NOT asked_now"), "REMOVED")
        .when(expr("old.digest <> new.digest"), "CHANGED")
    )
    return comparison.select(
        col("later").alias("crawl_id"),
        "pipeline_name",
        change_type.alias("change"),
        col("old.fetch_id").alias("old_fetch_id"),
        col("new.fetch_id").alias("new_fetch_id"),
    ).filter("change IS NOT NULL")


def with_change_flag(digests: DataFrame) -> DataFrame:
    """Add ``previous_fetch_id`` and a ``changed`` flag to ``compute_document_digests`` output.

    Both are null for a pipeline's first fetch.
    """
    return with_previous(digests, "pipeline_name", FETCH_ORDER, ["digest"]).selectExpr(
        "pipeline_name",
        *FETCH_ORDER,
        "digest",
        "previous.fetch_id AS previous_fetch_id",
        "previous.digest <> digest AS changed",
    )


def count_changes(fetches: DataFrame) -> DataFrame:
    """Return the ``changes`` count and ``last_change_at`` for each pipeline with a document."""
    return (
        with_change_flag(compute_document_digests(fetches))
        .groupBy("pipeline_name")
        .agg(
            count_if("changed").alias("changes"),
            F.max(when(col("changed"), col("fetched_at"))).alias("last_change_at"),
        )
    )


def find_reverts(fetches: DataFrame) -> DataFrame:
    """Find changes that revert a pipeline's document to an earlier version.

    ``undone_fetch_id`` is the preceding fetch; ``original_fetch_id`` is the first fetch of the
    restored version.
    """
    digests = checkpoint(compute_document_digests(fetches))
    version_key = ["pipeline_name", "digest"]
    original_fetch_id = min_by("fetch_id", struct(*FETCH_ORDER)).alias(
        "original_fetch_id"
    )
    changed = with_change_flag(digests).filter("changed")
    return (
        lookup_join(
            changed, digests.groupBy(version_key).agg(original_fetch_id), version_key
        )
        .filter("fetch_id <> original_fetch_id")
        .withColumnRenamed("previous_fetch_id", "undone_fetch_id")
        .select(
            "pipeline_name",
            "fetch_id",
            "fetched_at",
            "undone_fetch_id",
            "original_fetch_id",
        )
    )


def find_changed_paths(fetches: DataFrame) -> DataFrame:
    """Diff consecutive valid fetches and return each changed leaf path with old and new values."""
    fetch_pairs = measure(
        with_change_flag(compute_document_digests(fetches))
        .filter("changed")
        .selectExpr(
            "fetch_id AS later",
            "explode(array(previous_fetch_id, fetch_id)) AS fetch_id",
        )
    )
    is_later = col("fetch_id") == col("later")
    body = col("body")
    body_pairs = (
        fetches.join(fetch_pairs.join_side, "fetch_id")
        .groupBy("later", "pipeline_name")
        .agg(
            first(when(~is_later, body), ignorenulls=True).alias("old"),
            first(when(is_later, body), ignorenulls=True).alias("new"),
        )
    )
    diffs = body_pairs.select(
        "later", "pipeline_name", inline(leaf_differences("old", "new"))
    )
    return diffs.selectExpr(
        "later AS fetch_id", "path", "pipeline_name", "old_value", "new_value"
    )
