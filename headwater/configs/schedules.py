"""Pipeline schedules and the cluster load they generate."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    col,
    concat_ws,
    count,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    forall,
    from_utc_timestamp,
    isnotnull,
    lit,
    month,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from headwater.configs.documents import get_latest_settings, sum_processor_setting
from headwater.functions.cron import expand_cron_field
from headwater.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    utc_hour,
)
from headwater.operators.rows import with_columns_evaluated_once

# Calendar fields in cron order, with their minimum and maximum values.
CRON_FIELD_RANGES = {
    "minute": (0, 59),
    "hour": (0, 23),
    "day_of_month": (1, 31),
    "month": (1, 12),
    "day_of_week": (0, 7),
}
CALENDAR_COLUMNS = (*CRON_FIELD_RANGES, "timezone")


def get_schedules(fetches: DataFrame) -> DataFrame:
    """Return each pipeline's trigger settings, with its calendar as a cron expression."""
    trigger_settings = ("execution_base", "concurrency_policy")
    latest_settings = get_latest_settings(
        fetches, *trigger_settings, *CALENDAR_COLUMNS, "suspended", "calendar_suspended"
    )
    has_all_fields = forall(array(*CRON_FIELD_RANGES), lambda field: field != "")
    return latest_settings.select(
        "pipeline_name",
        *trigger_settings,
        when(has_all_fields, concat_ws(" ", *CRON_FIELD_RANGES)).alias("cron"),
        "timezone",
        expr("suspended IS TRUE OR calendar_suspended IS TRUE").alias("suspended"),
    )


def get_active_calendars(
    fetches: DataFrame, *settings: str, processors: Sequence[str] = ()
) -> DataFrame:
    """Return the calendar and given settings of each pipeline that is live and not suspended."""
    latest_settings = get_latest_settings(
        fetches,
        *CALENDAR_COLUMNS,
        "live",
        "suspended",
        *settings,
        processors=processors,
    )
    return latest_settings.filter("live AND suspended IS NOT TRUE")


def explode_fire_times(
    calendars: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Explode each calendar into one row per fire time (``fires_at``) in ``[start, end)``.

    Only matching days, hours and minutes are generated, so cost scales with the number of firings.
    A local time skipped by a DST transition never fires, and a repeated one fires twice.
    Invalid calendars and unknown time zones produce no rows.
    """
    start = start.astimezone(UTC)
    end = end.astimezone(UTC)
    cron_fields = (
        expand_cron_field(col(name), *bounds).alias(name)
        for name, bounds in CRON_FIELD_RANGES.items()
    )
    valid_calendars = with_columns_evaluated_once(
        calendars,
        zone=_validate_timezone(calendars.sparkSession, col("timezone")),
        allowed=struct(*cron_fields),
    )
    for required_column in ("zone", *(f"allowed.{name}" for name in CRON_FIELD_RANGES)):
        valid_calendars = valid_calendars.filter(isnotnull(required_column))

    margin = timedelta(days=1)
    local_days = sequence(lit(start.date() - margin), lit(end.date() + margin))
    matching_days = valid_calendars.withColumn("day", explode(local_days)).filter(
        _day_matches(col("day"))
    )
    midnight = unix_date("day").cast("bigint") * MICROS_PER_DAY
    local_micros = (
        midnight
        + col("at_hour") * MICROS_PER_HOUR
        + col("at_minute").cast("bigint") * MICROS_PER_MINUTE
    )
    utc_micros = local_micros - col("offset")
    # A day near a DST transition has two candidate UTC offsets, so each fire time is validated.
    offsets = array_distinct(
        array(
            _utc_offset_at(midnight - MICROS_PER_DAY),
            _utc_offset_at(midnight + 2 * MICROS_PER_DAY),
        )
    )
    return (
        with_columns_evaluated_once(matching_days, offsets=offsets)
        .withColumn("offset", explode("offsets"))
        .withColumn("at_hour", explode("allowed.hour"))
        .withColumn("at_minute", explode("allowed.minute"))
        .filter((size("offsets") == 1) | (_utc_offset_at(utc_micros) == col("offset")))
        .select(*calendars.columns, timestamp_micros(utc_micros).alias("fires_at"))
        .filter((col("fires_at") >= start) & (col("fires_at") < end))
    )


def forecast_cluster_load(
    fetches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Forecast firings, requested cores and peak per-minute cores for each cluster and UTC hour."""
    # Most pipelines share a calendar, so aggregate first to expand each calendar only once.
    calendars = (
        get_active_calendars(fetches, "cluster_name", processors=["cores"])
        .groupBy("cluster_name", *CALENDAR_COLUMNS)
        .agg(
            count("*").alias("firings"),
            F.sum(sum_processor_setting("cores")).alias("cores"),
        )
    )
    totals = F.sum("firings").alias("firings"), F.sum("cores").alias("cores")
    return (
        explode_fire_times(calendars, start, end)
        .groupBy("cluster_name", "fires_at")
        .agg(*totals)
        .groupBy("cluster_name", utc_hour("fires_at").alias("hour_start"))
        .agg(*totals, F.max("cores").alias("peak_minute_cores"))
    )


def _validate_timezone(spark: SparkSession, zone: Column) -> Column:
    """Null out non-IANA zones; Spark fails on unknown ones and also accepts offsets and aliases."""
    jvm = spark._jvm
    zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    # Add the three IANA names that Java lists as aliases rather than zone ids.
    valid_zones = split(lit(f"{zone_ids},EST,MST,HST"), ",")
    return when(array_contains(valid_zones, zone), zone)


def _utc_offset_at(micros: Column) -> Column:
    return (
        unix_micros(from_utc_timestamp(timestamp_micros(micros), col("zone"))) - micros
    )


def _day_matches(day: Column) -> Column:
    matches_date = array_contains("allowed.day_of_month", dayofmonth(day))
    # Cron accepts both 0 and 7 for Sunday.
    weekday_numbers = array(dayofweek(day) - 1, weekday(day) + 1)
    matches_weekday = arrays_overlap("allowed.day_of_week", weekday_numbers)
    both_restricted = (col("day_of_month") != "*") & (col("day_of_week") != "*")
    matches_day = when(both_restricted, matches_date | matches_weekday).otherwise(
        matches_date & matches_weekday
    )
    return array_contains("allowed.month", month(day)) & matches_day
