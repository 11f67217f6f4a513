"""Expand cron expression fields into arrays of matching values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    flatten,
    least,
    lit,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    when,
)

_TERM_PATTERN = r"^(?:\d+|(?:\*|\d+-\d+)(?:/\d+)?)\z"


def expand_cron_field(field: Column, min_value: int, max_value: int) -> Column:
    """Expand comma-separated ``*``, ``n``, ``a-b``, ``*/s`` and ``a-b/s`` into distinct values.

    Return null if any term is malformed, is a descending range or falls outside
    ``min_value..max_value``.
    """

    def extract_number(term: Column, pattern: str, default: int) -> Column:
        # All values above the range behave the same, so clamp before casting to avoid overflow.
        number = coalesce(
            regexp_extract(term, pattern, 1).try_cast("double"), lit(default)
        )
        return least(number, lit(max_value + 1)).cast("int")

    def parse_range(term: Column) -> Column:
        first = extract_number(term, r"^(\d+)", min_value).alias("first")
        last = extract_number(term, r"^(?:\d+-)?(\d+)", max_value).alias("last")
        step = extract_number(term, r"/(\d+)", 1).alias("step")
        return when(term.rlike(_TERM_PATTERN), struct(first, last, step))

    def expand_range(bounds: Column) -> Column:
        first = bounds["first"]
        last = bounds["last"]
        step = bounds["step"]
        is_valid = (
            (first >= min_value) & (first <= last) & (last <= max_value) & (step > 0)
        )
        return when(is_valid, sequence(first, last, step))

    return array_distinct(
        flatten(transform(transform(split(field, ","), parse_range), expand_range))
    )
