"""Column expressions for parsing dataset references and normalizing table names."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    transform,
)

from headwater.functions import json_values

# SQL LIKE patterns for the sandbox and staging databases; "_" matches any single character.
TEMPORARY_DATABASES = ("finance_sandbox%", "finance_stg%")

# Schema of the JSON dataset references in run metadata.
DATASET_REFERENCE_SCHEMA = json_values.build_string_schema(
    "qualifiedName", "guid", "type"
)

_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
_STANDARD_REFERENCE_PATTERN = (
    rf'^\{{"qualifiedName":"({_UNESCAPED_TEXT_PATTERN})",'
    rf'"guid":(?:"{_UNESCAPED_TEXT_PATTERN}"|null),"type":"{_UNESCAPED_TEXT_PATTERN}"\}}\z'
)


def dataset_name(reference: Column) -> Column:
    """Return the top-level ``qualifiedName`` of a dataset reference, or null if it has none.

    Name extraction dominates the cost of a lineage job. Nearly all references share one format,
    which a regex fast path handles in half the time of JSON parsing; the rest fall back to parsing.
    """
    fast_path_name = get(
        regexp_extract_all(reference, lit(_STANDARD_REFERENCE_PATTERN), 1), 0
    )
    return coalesce(
        fast_path_name,
        json_values.parse(reference, DATASET_REFERENCE_SCHEMA)["qualifiedName"],
    )


def distinct_names(names: Column | str) -> Column:
    """Return the distinct non-null elements of an array of names; empty if the array is null."""
    return coalesce(array_distinct(array_compact(names)), array())


def lowercase_names(names: Column | str) -> Column:
    """Lowercase and deduplicate an array of names."""
    return distinct_names(transform(names, lambda name: lower(name)))


def database_of(name: Column | str) -> Column:
    """Return the lowercased text before the first dot, or the whole name if there is no dot."""
    return lower(substring_index(name, ".", 1))


def in_databases(name: Column | str, patterns: Sequence[str]) -> Column:
    """Check whether a table's database matches any of the SQL LIKE ``patterns``."""
    database = database_of(name)
    return reduce(or_, (database.like(pattern) for pattern in patterns), lit(False))
