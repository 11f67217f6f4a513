"""Data quality checks for crawl responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from headwater.configs import responses
from headwater.configs.documents import (
    PIPELINE_NAME_SCHEMA,
    usable_fetches,
    with_failure_reason,
)
from headwater.configs.responses import (
    FETCH_ORDER,
    failure_reason,
    explode_pipelines,
    parse_body,
)
from headwater.configs.settings import PIPELINE_SETTINGS
from headwater.functions import json_values
from headwater.functions.json_documents import shapes
from headwater.functions.times import run_stamp
from headwater.operators.checkpoints import checkpoint
from headwater.operators.rows import (
    ensure_min_parallelism,
    union_all,
    with_columns_evaluated_once,
)
from headwater.operators.skew import lookup_join
from headwater.sources.tables import write_table

_REQUEST_KEY = ["crawl_id", "pipeline_name"]
_BODY_SCHEMAS = {
    "PROJECTS": responses.PROJECT_LIST_SCHEMA,
    "PAGES": responses.PAGE_SCHEMA,
    "CONFIGS": PIPELINE_NAME_SCHEMA,
    "COLLECTIONS": responses.COLLECTION_SCHEMA,
}
_OUTCOME_REASONS = {
    "no_response": "NO_RESPONSE",
    "http_errors": "HTTP_ERROR",
    "unreadable": "NOT_JSON_OBJECT",
    "readable": None,
}


def find_invalid_fetches(fetches: DataFrame) -> DataFrame:
    """Return the distinct invalid document fetches with their failure ``reason``."""
    invalid = with_failure_reason(fetches).filter("reason IS NOT NULL")
    return invalid.select(
        "fetch_id", *_REQUEST_KEY, "http_status", "reason", "body"
    ).distinct()


def quarantine_fetches(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Split deduplicated fetches into ``output_dir/accepted`` and ``output_dir/quarantine``.

    Return the quarantine table. A fetch is marked ``recovered`` if the same crawl also fetched a
    valid document for that pipeline.
    """
    valid = usable_fetches(fetches).select(fetches.columns).dropDuplicates(["fetch_id"])
    accepted = write_table(valid, f"{output_dir}/accepted")
    accepted_keys = (
        accepted.select(*_REQUEST_KEY).distinct().withColumn("served", lit(True))
    )
    invalid = find_invalid_fetches(fetches)
    quarantine = lookup_join(invalid, accepted_keys, _REQUEST_KEY, "left").select(
        *invalid.columns, isnotnull("served").alias("recovered")
    )
    return write_table(quarantine, f"{output_dir}/quarantine")


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Checkpoint fetches with their failure ``reason``, keeping the body only for invalid rows."""
    body = when(isnotnull("reason"), col("body")).alias("body")
    validated = with_failure_reason(ensure_min_parallelism(fetches))
    return checkpoint(
        validated.select(*_REQUEST_KEY, *FETCH_ORDER, "http_status", "reason", body)
    )


def get_rejected_responses(
    raw: responses.CrawlResponses, validated: DataFrame
) -> DataFrame:
    """Return the listings and ``validate_fetches`` rows rejected for export, with the reason."""
    endpoint_dfs = [
        _classify_responses(raw.project_listings, "PROJECTS"),
        _classify_responses(raw.listing_pages, "PAGES"),
        validated.withColumn("endpoint", lit("CONFIGS")),
    ]
    columns = ["endpoint", "fetch_id", "crawl_id", "http_status", "reason", "body"]
    all_responses = union_all(df.select(columns) for df in endpoint_dfs)
    return all_responses.filter("reason IS NOT NULL").distinct()


def count_crawl_outcomes(
    crawls: DataFrame, raw: responses.CrawlResponses, collection_fetches: DataFrame
) -> DataFrame:
    """Count requests by outcome for each crawl and endpoint."""
    endpoint_dfs = [
        _classify_responses(raw.project_listings, "PROJECTS"),
        _classify_responses(raw.listing_pages, "PAGES"),
        _classify_responses(raw.config_fetches, "CONFIGS"),
        _classify_responses(collection_fetches, "COLLECTIONS"),
    ]
    outcome_aggs = [
        count_if(col("reason").eqNullSafe(reason)).alias(outcome)
        for outcome, reason in _OUTCOME_REASONS.items()
    ]
    counts = (
        union_all(
            df.select("crawl_id", "endpoint", "fetch_id", "reason")
            for df in endpoint_dfs
        )
        .distinct()
        .groupBy("crawl_id", "endpoint")
        .agg(count("*").alias("calls"), *outcome_aggs)
    )
    crawl_endpoints = crawls.select(
        "crawl_id",
        explode(lit(list(_BODY_SCHEMAS))).alias("endpoint"),
        run_stamp("started_at").alias("run_stamp"),
    )
    return crawl_endpoints.join(counts, ["crawl_id", "endpoint"], "left").fillna(0)


def find_listing_mismatches(listing_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find pipelines whose listing and fetched document are inconsistent within a crawl."""
    environment = PIPELINE_SETTINGS["environment"]
    schema = json_values.build_string_schema("pipelineName", environment.path)
    document = struct(
        *FETCH_ORDER, environment.read(col("document")).alias("environment")
    )
    fetched = (
        with_failure_reason(fetches, schema)
        .groupBy(_REQUEST_KEY)
        .agg(
            F.max(when(isnull("reason"), document)).alias("last"),
            count("*").alias("calls"),
        )
    )
    listed = (
        explode_pipelines(listing_pages).select(*_REQUEST_KEY, "environment").distinct()
    )
    is_listed = count("environment") > 0
    is_valid = count("last") > 0
    environment_matches = count_if(col("environment") == col("last.environment")) > 0
    problem = (
        when(count("calls") == 0, "NOT_FETCHED")
        .when(is_listed & ~is_valid, "FETCH_FAILED")
        .when(is_valid & ~is_listed, "NOT_LISTED")
        .when(is_valid & ~environment_matches, "ENVIRONMENT_DIFFERS")
    )
    requests = listed.join(fetched, _REQUEST_KEY, "full").groupBy(_REQUEST_KEY)
    return requests.agg(problem.alias("problem")).filter("problem IS NOT NULL")


def profile_schema(fetches: DataFrame) -> DataFrame:
    """Count valid fetches and value occurrences by crawl, JSON path and JSON type."""
    documents = usable_fetches(ensure_min_parallelism(fetches)).withColumn(
        "found", shapes("body")
    )
    schemas = checkpoint(documents.select("crawl_id", "fetch_id", "found.*"))
    counts = schemas.groupBy("crawl_id", "shape").agg(
        count_distinct("fetch_id").alias("fetches")
    )
    paths = schemas.select("shape", "paths").filter("paths IS NOT NULL").distinct()
    return (
        counts.join(paths, "shape")
        .select("crawl_id", "fetches", inline("paths"))
        .groupBy("crawl_id", "path", "json_type")
        .agg(
            F.sum("fetches").alias("fetches"),
            expr("sum(fetches * count) AS occurrences"),
        )
    )


def _classify_responses(df: DataFrame, endpoint: str) -> DataFrame:
    reason = failure_reason(parse_body(_BODY_SCHEMAS[endpoint]))
    return with_columns_evaluated_once(df, reason=reason).withColumn(
        "endpoint", lit(endpoint)
    )
