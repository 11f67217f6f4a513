"""Validate fetched documents, select the latest version and extract its settings.

A fetch is valid if it succeeded and its body is a JSON object with the requested pipeline's name.
Each body is parsed once, in the scan stage, and only the requested settings are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from headwater.configs.responses import (
    FETCH_ORDER,
    failure_reason,
    parse_body,
    is_successful,
)
from headwater.configs.settings import (
    PIPELINE_SETTINGS,
    PROCESSOR_LIST,
    PROCESSOR_SETTINGS,
)
from headwater.functions import json_values
from headwater.functions.json_documents import value_digest
from headwater.operators.checkpoints import measure
from headwater.operators.latest import get_latest_records
from headwater.operators.rows import ensure_min_parallelism, with_columns_evaluated_once
from headwater.operators.skew import lookup_join

PIPELINE_NAME_SCHEMA = json_values.build_string_schema("pipelineName")
DIGEST_SCHEMA = (
    "pipeline_name string, fetched_at timestamp, fetch_id bigint, digest binary"
)


def with_failure_reason(
    fetches: DataFrame, schema: StructType = PIPELINE_NAME_SCHEMA
) -> DataFrame:
    """Add the parsed ``document`` and a failure ``reason``, which is null for valid fetches."""
    name = col("document.pipelineName")
    reason = (
        failure_reason(col("document"))
        .when(name.isNull(), "NO_NAME")
        .when(name != col("pipeline_name"), "WRONG_NAME")
    )
    return with_columns_evaluated_once(fetches, document=parse_body(schema)).withColumn(
        "reason", reason
    )


def usable_fetches(
    fetches: DataFrame, schema: StructType = PIPELINE_NAME_SCHEMA
) -> DataFrame:
    """Filter to valid fetches and add the parsed ``document``, without deduplicating."""
    return (
        with_failure_reason(fetches.filter(is_successful()), schema)
        .filter("reason IS NULL")
        .drop("reason")
    )


def compute_document_digests(fetches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct valid fetches, replacing each body with a ``digest`` of its JSON value."""
    digest = value_digest("body").alias("digest")
    valid = usable_fetches(ensure_min_parallelism(fetches))
    return valid.select("pipeline_name", *FETCH_ORDER, *extra_cols, digest).distinct()


def get_latest_bodies(fetches: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the raw ``body`` of the latest valid fetch for each ``per`` group."""
    return get_latest_records(
        usable_fetches(fetches).select(*per, *FETCH_ORDER, "body"), per, FETCH_ORDER
    )


def get_latest_fetch_ids(valid: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the ``fetch_id`` of the latest fetch in ``valid`` for each ``per`` group."""
    return valid.groupBy(*per).agg(
        F.max(struct(*FETCH_ORDER))["fetch_id"].alias("fetch_id")
    )


def with_bodies(selected_fetches: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each row's ``body`` by joining on ``fetch_id``.

    Fetches are selected on a narrow projection first, to avoid reparsing or sorting other bodies.
    """
    selected = measure(selected_fetches).join_side
    bodies = (
        fetches.select("fetch_id", "body").join(selected, "fetch_id", "semi").distinct()
    )
    return lookup_join(selected, bodies, ["fetch_id"])


def extract_settings(
    fetches: DataFrame, *names: str, processors: Sequence[str] = ()
) -> DataFrame:
    """Extract the named settings from every valid fetch, without deduplicating.

    Settings listed in ``processors`` are returned as an array of structs named ``processors``.
    """
    return _cast_settings(
        _parse_documents(fetches, names, processors), names, processors
    )


def get_latest_settings(
    fetches: DataFrame, *names: str, processors: Sequence[str] = ()
) -> DataFrame:
    """Like ``extract_settings``, but only for the latest valid fetch of each pipeline."""
    latest = get_latest_records(
        _parse_documents(fetches, names, processors), ["pipeline_name"], FETCH_ORDER
    )
    return _cast_settings(latest, names, processors)


def sum_processor_setting(setting: str) -> Column:
    """Sum a numeric setting over a pipeline's ``processors``, ignoring nulls."""
    values = array_compact(f"processors.{setting}")
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _parse_documents(
    fetches: DataFrame, names: Sequence[str], processors: Sequence[str]
) -> DataFrame:
    schema = json_values.build_string_schema(
        "pipelineName", *(PIPELINE_SETTINGS[n].path for n in names)
    )
    document = col("document")
    if processors:
        settings = (PROCESSOR_SETTINGS[name] for name in processors)
        element_schema = json_values.build_nested_schema(
            {setting.path: setting.kind for setting in settings}
        )
        schema.add(PROCESSOR_LIST, ArrayType(element_schema))
        # A non-object element makes the whole typed array null, so fall back to per-element parsing.
        entries = json_values.extract_list_entries(col("body"), PROCESSOR_LIST)
        fallback = json_values.parse_objects(
            entries, element_schema, col("body"), PROCESSOR_LIST
        )
        document = document.withField(
            PROCESSOR_LIST, coalesce(document[PROCESSOR_LIST], fallback)
        )
    return usable_fetches(fetches, schema).select(
        "pipeline_name", *FETCH_ORDER, document.alias("document")
    )


def _cast_settings(
    parsed: DataFrame, names: Sequence[str], processors: Sequence[str]
) -> DataFrame:
    def cast_processor(element: Column) -> Column:
        return struct(
            *(PROCESSOR_SETTINGS[n].read(element).alias(n) for n in processors)
        )

    document = col("document")
    columns = [PIPELINE_SETTINGS[name].read(document).alias(name) for name in names]
    if processors:
        typed_processors = transform(document[PROCESSOR_LIST], cast_processor)
        columns.append(coalesce(typed_processors, array()).alias("processors"))
    return parsed.select("pipeline_name", *FETCH_ORDER, *columns)
