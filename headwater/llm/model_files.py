"""JSON persistence for fitted models, so that one job can train them and later jobs reuse them."""

import json
from typing import Any

from pyspark.sql import SparkSession

from headwater.sources import filesystem

_MODEL_FILE = "model.json"


def write_model(spark: SparkSession, model_dir: str, kind: str, **fields: Any) -> None:
    """Write the model file atomically, raising ``FileExistsError`` if it already exists."""
    if filesystem.exists(spark, path := f"{model_dir}/{_MODEL_FILE}"):
        raise FileExistsError(f"{model_dir} already holds a model")
    filesystem.write_text(spark, path, json.dumps({"kind": kind, **fields}))


def read_model(spark: SparkSession, model_dir: str, kind: str) -> dict[str, Any]:
    """Return the fields of the model in ``model_dir``, which must be of the given ``kind``."""
    fields = json.loads(filesystem.read_text(spark, f"{model_dir}/{_MODEL_FILE}"))
    if (actual_kind := fields.pop("kind")) != kind:
        raise ValueError(
            f"{model_dir} holds a model of the kind {actual_kind}, not {kind}"
        )
    return fields
