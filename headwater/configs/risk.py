"""Predict pipeline health risk from settings, using a model trained on older pipelines."""

import math
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    col,
    concat_ws,
    lit,
    log2,
    lower,
    size,
    transform,
    try_divide,
    when,
)

from headwater.configs.documents import get_latest_settings, sum_processor_setting
from headwater.operators.checkpoints import checkpoint_with
from headwater.workspace import new_scratch_path

_CATEGORICAL_FEATURES = (
    "environment",
    "runtime_engine",
    "tier",
    "asset_lifecycle",
    "execution_base",
    "restarts_on_error",
    "sox",
)
_NUM_HASH_FEATURES = 1 << 14
_REGULARISATION = 0.01
_DEFAULT_RISK = 0.5
# Round scores to this many decimals so floating-point summation order does not affect them.
_DECIMALS = 6


def fit_risk_model(training_data: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``label`` from ``amounts`` and ``traits``.

    Both classes must be present. ``traits`` uses feature hashing, so every value is included
    regardless of cardinality.
    """
    stages = [
        HashingTF(
            numFeatures=_NUM_HASH_FEATURES, inputCol="traits", outputCol="trait_slots"
        ),
        VectorAssembler(inputCols=["amounts", "trait_slots"], outputCol="features"),
        LogisticRegression(regParam=_REGULARISATION),
    ]
    *encoders, classifier = Pipeline(stages=stages).fit(training_data).stages
    # Save and reload: a newly fitted model references its session, which tasks cannot serialize.
    classifier.save(path := new_scratch_path(training_data.sparkSession, "risk-model"))
    return PipelineModel([*encoders, LogisticRegressionModel.load(path)])


def predict_health_risk(fetches: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Predict how likely each pipeline created at or after ``training_cutoff`` is to be unhealthy.

    The model is trained on the pipelines created earlier. Only settings are used as features: a
    scored pipeline's health and status message do not affect its score.
    """
    latest_settings = get_latest_settings(
        fetches,
        *_CATEGORICAL_FEATURES,
        "health",
        "created_at",
        processors=["cores", "memory_mb"],
    )
    is_before_cutoff = col("created_at") < training_cutoff
    label = (
        when(is_before_cutoff, col("health") != "HEALTHY").cast("double").alias("label")
    )
    examples, label_stats = checkpoint_with(
        latest_settings.select(
            "pipeline_name",
            is_before_cutoff.alias("is_older"),
            label,
            *_build_feature_columns(),
        ),
        bad_share=avg("label"),
    )
    scoring_data = examples.filter("NOT is_older")
    if label_stats["bad_share"] in (None, 0, 1):
        return scoring_data.select("pipeline_name", lit(_DEFAULT_RISK).alias("risk"))
    predictions = fit_risk_model(examples.filter("label IS NOT NULL")).transform(
        scoring_data
    )
    risk = F.round(vector_to_array("probability")[1], _DECIMALS)
    return predictions.select("pipeline_name", risk.alias("risk"))


def _build_feature_columns() -> tuple[Column, Column]:
    """Build log-scaled numeric features (``amounts``) and categorical tokens (``traits``)."""
    memory_per_core = transform(
        "processors", lambda p: try_divide(p["memory_mb"], p["cores"])
    )
    numeric_features = {
        "processor_count": size("processors"),
        "cores": sum_processor_setting("cores"),
        "memory_gb": sum_processor_setting("memory_mb") / 1024,
        "least_gb_per_core": array_min(memory_per_core) / 1024,
    }
    categorical_tokens = [
        concat_ws("=", lit(name), lower(name)) for name in _CATEGORICAL_FEATURES
    ]
    log_features = []
    for name, value in numeric_features.items():
        is_valid = ((value > 0) & (value < math.inf)).eqNullSafe(True)
        log_features.append(when(is_valid, log2(value)).otherwise(0.0))
        categorical_tokens.append(when(~is_valid, f"no {name}"))
    numeric_vector = array_to_vector(array(log_features))
    return numeric_vector.alias("amounts"), array_compact(
        array(categorical_tokens)
    ).alias("traits")
