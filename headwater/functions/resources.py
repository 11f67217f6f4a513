"""Column expressions for parsing processor memory requests and artifact URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index, when

_MEMORY_PATTERN = r"(?i)^(\d+(?:\.\d+)?)[MG]i?\z"
_MEGABYTES_PER_GIGABYTE = 1024


def memory_mb(text: Column) -> Column:
    """Convert a request such as ``512M``, ``0.5Gi`` or ``4g`` to megabytes; null if invalid."""
    amount = regexp_extract(text, _MEMORY_PATTERN, 1).try_cast("double")
    return amount * when(text.rlike("[gG]"), _MEGABYTES_PER_GIGABYTE).otherwise(1)


def artifact_tag(url: Column) -> Column:
    """Return the tag after the last colon in the final path segment, ignoring registry ports."""
    return when(
        substring_index(url, "/", -1).contains(":"), substring_index(url, ":", -1)
    )


def artifact_image(url: Column) -> Column:
    """Return the artifact URL without its tag."""
    return regexp_replace(url, r":[^:/]*\z", "")
