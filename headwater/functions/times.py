"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Time zone and format of the timestamp used to name a crawl.
RUN_TIMESTAMP_ZONE = "Asia/Kolkata"
RUN_TIMESTAMP_FORMAT = "yyyy_MM_dd_HH_mm_ss"


def time_bucket_index(instant: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing ``instant``, counted from the epoch."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(
        time_bucket_index(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def run_stamp(instant: Column | str, zone: str = RUN_TIMESTAMP_ZONE) -> Column:
    """Format the local time of an instant for use in names, as in ``2025_03_07_00_45_09``."""
    return to_csv(
        struct(instant), {"timestampFormat": RUN_TIMESTAMP_FORMAT, "timeZone": zone}
    )
