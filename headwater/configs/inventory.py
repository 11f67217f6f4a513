"""Flattened tables and aggregates built from the latest configuration documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from headwater.configs.documents import get_latest_settings, sum_processor_setting
from headwater.configs.responses import (
    COLLECTION_SCHEMA,
    FETCH_ORDER,
    parse_body,
    is_successful,
)
from headwater.configs.settings import PROCESSOR_SETTINGS
from headwater.functions.resources import artifact_image, artifact_tag
from headwater.operators.latest import get_latest_records
from headwater.operators.rows import with_columns_evaluated_once
from headwater.operators.skew import lookup_join

_INVENTORY_SETTINGS = (
    "project_name",
    "tier",
    "asset_lifecycle",
    "environment",
    "cluster_name",
    "runtime_engine",
    "project_asset_id",
    "owner",
    "lifecycle",
    "health",
    "live",
    "sox",
    "sla_duration",
    "created_at",
    "updated_at",
)
# Settings stored twice in a document: at the top level and in a nested section.
_REDUNDANT_SETTING_PAIRS = {
    "CLUSTER": ("top_cluster_name", "cluster_name"),
    "SUSPENDED": ("suspended", "calendar_suspended"),
    "PROJECT_ID": ("project_asset_id", "asset_project_id"),
    "ASSET_ID": ("pipeline_asset_id", "asset_id"),
}
_ROLLUP_COLUMNS = ("environment", "cluster_name", "project_name")


def flat_inventory(fetches: DataFrame) -> DataFrame:
    """Return one row of typed settings per pipeline."""
    latest_settings = get_latest_settings(
        fetches, *_INVENTORY_SETTINGS, processors=["processor_name"]
    )
    processor_count = size("processors").alias("processor_count")
    return latest_settings.select(
        "pipeline_name", "fetch_id", *_INVENTORY_SETTINGS, processor_count
    )


def explode_processors(fetches: DataFrame, *settings: str) -> DataFrame:
    """Return one row per processor with its ``element_index`` and ``settings`` (default: all)."""
    default_settings = [name for name in PROCESSOR_SETTINGS if name != "numeric_cores"]
    latest_settings = get_latest_settings(
        fetches, processors=settings or default_settings
    )
    exploded = latest_settings.select(
        "*", posexplode("processors").alias("element_index", "processor")
    )
    return exploded.select("pipeline_name", "element_index", "processor.*")


def find_field_conflicts(fetches: DataFrame) -> DataFrame:
    """Return the settings whose top-level and nested values differ within a document."""

    def build_comparison(setting: str) -> Column:
        top_value, nested_value = (
            col(name).cast("string") for name in _REDUNDANT_SETTING_PAIRS[setting]
        )
        return struct(
            lit(setting).alias("setting"),
            top_value.alias("top_value"),
            nested_value.alias("nested_value"),
        )

    latest_settings = get_latest_settings(
        fetches, *(name for pair in _REDUNDANT_SETTING_PAIRS.values() for name in pair)
    )
    comparisons = latest_settings.select(
        "pipeline_name", inline(array(*map(build_comparison, _REDUNDANT_SETTING_PAIRS)))
    )
    return comparisons.filter("top_value <> nested_value")


def roll_up_resources(fetches: DataFrame) -> DataFrame:
    """Roll up resource requests by environment, cluster and project; ``depth`` is the level."""
    resource_requests = get_latest_settings(
        fetches, *_ROLLUP_COLUMNS, processors=["cores", "memory_mb"]
    ).select(
        *_ROLLUP_COLUMNS,
        lit(1).alias("configs"),
        size("processors").alias("processors"),
        sum_processor_setting("cores").alias("cores"),
        sum_processor_setting("memory_mb").alias("memory_mb"),
    )
    measures = [
        name for name in resource_requests.columns if name not in _ROLLUP_COLUMNS
    ]
    depth = col("depth")
    subtotals = resource_requests.withColumn(
        "depth", explode(sequence(lit(0), lit(len(_ROLLUP_COLUMNS))))
    )
    subtotals = subtotals.withColumns(
        {
            name: when(depth > index, col(name))
            for index, name in enumerate(_ROLLUP_COLUMNS)
        }
    )
    # Unlike Spark's rollup, emit a grand total row even when the input is empty.
    grand_total_seed = fetches.sparkSession.sql("SELECT 0 AS depth")
    return (
        subtotals.unionByName(grand_total_seed, allowMissingColumns=True)
        .groupBy(depth, *_ROLLUP_COLUMNS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )


def count_artifact_usage(fetches: DataFrame) -> DataFrame:
    """Count the processors, pipelines and projects that use each image and tag."""
    latest_settings = get_latest_settings(
        fetches, "project_asset_id", "sox", processors=["artifact_url"]
    )
    url = col("url")
    return (
        latest_settings.select(
            "*", explode(array_compact("processors.artifact_url")).alias("url")
        )
        .groupBy("pipeline_name", "project_asset_id", "sox", url)
        .count()
        .groupBy(artifact_image(url).alias("image"), artifact_tag(url).alias("tag"))
        .agg(
            F.sum("count").alias("processors"),
            count("*").alias("configs"),
            count_distinct("project_asset_id").alias("projects"),
            count_if("sox").alias("sox_configs"),
        )
    )


def resolve_collection_assets(
    fetches: DataFrame, collection_fetches: DataFrame
) -> DataFrame:
    """Resolve each pipeline's collection to its most recently fetched asset id."""
    asset_id = parse_body(COLLECTION_SCHEMA)["assetConfiguration"]["assetId"]
    fetched_assets = (
        with_columns_evaluated_once(
            collection_fetches.filter(is_successful()), collection_asset_id=asset_id
        )
        .filter("collection_asset_id IS NOT NULL")
        .select("collection_name", *FETCH_ORDER, "collection_asset_id")
    )
    latest_assets = get_latest_records(
        fetched_assets, ["collection_name"], FETCH_ORDER
    ).drop(*FETCH_ORDER)
    status = (
        when(isnull("collection_name"), "NO_COLLECTION")
        .when(isnull("collection_asset_id"), "UNKNOWN")
        .otherwise("FOUND")
    )
    pipelines = get_latest_settings(fetches, "collection_name")
    return lookup_join(pipelines, latest_assets, ["collection_name"], "left").select(
        "pipeline_name",
        "collection_name",
        "collection_asset_id",
        status.alias("status"),
    )
