"""Detect pipeline settings that are outliers within their project.

Each pipeline is compared with its peers, the other pipelines in the project (leave-one-out), so an
outlier cannot mask itself by shifting the baseline. ``surprise`` is measured in bits: each
additional bit halves the probability of seeing such a value among the peers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log2,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
)

from headwater.configs.documents import get_latest_settings, sum_processor_setting
from headwater.operators.checkpoints import checkpoint
from headwater.operators.skew import lookup_join

_CATEGORICAL_SETTINGS = (
    "owner",
    "error_email",
    "tier",
    "priority",
    "environment",
    "cluster_name",
    "runtime_engine",
    "concurrency_policy",
    "timezone",
    "sox",
    "restarts_on_error",
    "sla_duration",
)
_PIPELINE_KEY = ["project_asset_id", "pipeline_name"]
_PEER_GROUP_KEY = ["project_asset_id", "setting"]
_OUTPUT_COLUMNS = [
    *_PIPELINE_KEY,
    "setting",
    "value",
    "usual_value",
    "peers",
    "surprise",
]
_MISSING = "(none)"
# Minimum standard deviation on the log2 scale, to allow some tolerance when all peers are equal.
_MIN_STDDEV = 0.5


def find_outliers(
    fetches: DataFrame,
    min_peers: int = 5,
    min_agreement: float = 0.9,
    min_deviation: float = 3.0,
) -> DataFrame:
    """Flag outlier settings for pipelines that have at least ``min_peers`` peers.

    A categorical value is an outlier if the fraction of peers that agree on another value is at
    least ``min_agreement``. A numeric value is an outlier if it is at least ``min_deviation``
    standard deviations from the peer mean on a log scale.
    """
    numeric_settings = {
        "processor_count": size("processors").cast("double"),
        "cores": sum_processor_setting("cores"),
        "memory_mb": sum_processor_setting("memory_mb"),
    }
    latest_settings = get_latest_settings(
        fetches,
        "project_asset_id",
        *_CATEGORICAL_SETTINGS,
        processors=["cores", "memory_mb"],
    )
    pipelines = checkpoint(
        latest_settings.filter("project_asset_id IS NOT NULL").select(
            *_PIPELINE_KEY,
            *(col(name).cast("string") for name in _CATEGORICAL_SETTINGS),
            *(column.alias(name) for name, column in numeric_settings.items()),
        )
    )
    categorical_scores = _score_categorical_outliers(
        pipelines.unpivot(
            _PIPELINE_KEY, list(_CATEGORICAL_SETTINGS), "setting", "value"
        )
    )
    numeric_scores = _score_numeric_outliers(
        pipelines.unpivot(_PIPELINE_KEY, list(numeric_settings), "setting", "amount")
    )
    return (
        categorical_scores.filter(col("agreement") >= min_agreement)
        .select(_OUTPUT_COLUMNS)
        .unionByName(
            numeric_scores.filter(col("deviation") >= min_deviation).select(
                _OUTPUT_COLUMNS
            )
        )
        .filter(col("peers") >= min_peers)
        .withColumn("surprise", F.round("surprise", 3))
    )


def _score_categorical_outliers(settings: DataFrame) -> DataFrame:
    settings = settings.fillna(_MISSING, ["value"])
    value_counts = settings.groupBy(*_PEER_GROUP_KEY, "value").count()
    group_stats = value_counts.groupBy(_PEER_GROUP_KEY).agg(
        (F.sum("count") - 1).alias("peers"),
        F.max("count").alias("agreeing"),
        max_by("value", struct("count", "value")).alias("usual_value"),
    )
    # Additive smoothing: add 0.5 to the number of matching peers so the probability is never zero.
    probability = (col("count") - 0.5) / (col("peers") + 1)
    minority_values = lookup_join(value_counts, group_stats, _PEER_GROUP_KEY).filter(
        "value <> usual_value"
    )
    return lookup_join(
        settings, minority_values, [*_PEER_GROUP_KEY, "value"]
    ).withColumns(
        {"agreement": try_divide("agreeing", "peers"), "surprise": -log2(probability)}
    )


def _score_numeric_outliers(settings: DataFrame) -> DataFrame:
    valid_settings = settings.filter((col("amount") > 0) & (col("amount") < math.inf))
    log_value = log2("amount")
    group_stats = valid_settings.groupBy(_PEER_GROUP_KEY).agg(
        (count("*") - 1).alias("peers"),
        F.sum(log_value).alias("sum"),
        F.sum(log_value * log_value).alias("squares"),
    )
    mean = try_divide(col("sum") - log_value, "peers")
    variance = try_divide(col("squares") - log_value * log_value, "peers") - mean * mean
    z_score = F.round(F.abs(log_value - mean) / sqrt(variance + _MIN_STDDEV**2), 6)
    return lookup_join(valid_settings, group_stats, _PEER_GROUP_KEY).withColumns(
        {
            "value": col("amount").cast("string"),
            "usual_value": F.round(F.pow(2, mean), 2).cast("string"),
            "deviation": z_score,
            "surprise": z_score * z_score / (2 * math.log(2)),
        }
    )
