"""Tests for cron fire times across DST transitions, against a brute-force standard library reference."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from headwater.configs.schedules import CALENDAR_COLUMNS, explode_fire_times
from tests.comparison import assert_rows_equal
from tests.rows import frame

TIME_ZONES = [
    "America/New_York",
    "America/Havana",
    "Australia/Lord_Howe",
    "Pacific/Kiritimati",
    "UTC",
]
UNKNOWN_TIME_ZONES = ["PST", "+02:00", "europe/berlin", "", None]
CRON_PREDICATES = {
    "*/15 0-3 * * *": lambda local_time: local_time.minute % 15 == 0
    and local_time.hour <= 3,
    "59 23 * * 7": lambda local_time: f"{local_time:%a %H:%M}" == "Sun 23:59",
    "7 * 1-8 * 1": lambda local_time: local_time.minute == 7
    and (local_time.day <= 8 or local_time.isoweekday() == 1),
    "0 0 * 4 *": lambda local_time: f"{local_time:%m %H:%M}" == "04 00:00",
    "0 24 * * *": lambda local_time: False,
}


@pytest.mark.parametrize("month, day", [(3, 7), (4, 4), (10, 31)])
def test_fire_times_across_dst_transitions(spark, month, day):
    start = datetime(2025, month, day, tzinfo=UTC)
    duration = timedelta(days=4)
    timestamps = [
        start + timedelta(minutes=n) for n in range(duration // timedelta(minutes=1))
    ]
    expected = [
        (*cron.split(), zone, timestamp)
        for cron, matches in CRON_PREDICATES.items()
        for zone in TIME_ZONES
        for timestamp in timestamps
        if matches(timestamp.astimezone(ZoneInfo(zone)))
    ]
    rows = [
        (*cron.split(), zone)
        for cron in CRON_PREDICATES
        for zone in TIME_ZONES + UNKNOWN_TIME_ZONES
    ]
    schedules = frame(", ".join(f"{name} string" for name in CALENDAR_COLUMNS), rows)
    assert_rows_equal(explode_fire_times(schedules, start, start + duration), expected)
