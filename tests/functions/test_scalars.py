"""Tests for cron, resource request and timestamp functions."""

from datetime import date, datetime

from headwater.functions import resources, times
from headwater.functions.cron import expand_cron_field
from tests.comparison import assert_column_outputs


def test_expand_cron_field(spark):
    invalid = [
        "",
        "0",
        "13",
        "5-2",
        "*/0",
        "3/2",
        "1,",
        "1, 2",
        "-1",
        "JAN",
        "?",
        "9" * 30,
        None,
    ]
    assert_column_outputs(
        lambda field: expand_cron_field(field, 1, 12),
        {
            "*": tuple(range(1, 13)),
            "*/5": (1, 6, 11),
            "*/" + "9" * 30: (1,),
            "2-9/3,5,012": (2, 5, 8, 12),
            "4-4": (4,),
            **dict.fromkeys(invalid),
        },
    )


def test_memory_requests_are_converted_to_mb(spark):
    invalid = dict.fromkeys(["2 G", "2GB", "1T", "8", "G", "-1G", "1G\n", "", None])
    valid = {"512M": 512, "64mI": 64, "0.5Gi": 512, "4g": 4096}
    assert_column_outputs(resources.memory_mb, valid | invalid)


def test_registry_port_is_not_parsed_as_image_tag(spark):
    expected = {
        "host:5000/tool": ("host:5000/tool", None),
        "host:5000/tool:v1": ("host:5000/tool", "v1"),
        "tool:a:b": ("tool:a", "b"),
        "tool:": ("tool", ""),
    }
    assert_column_outputs(
        resources.artifact_image, {url: image for url, (image, _) in expected.items()}
    )
    assert_column_outputs(
        resources.artifact_tag, {url: tag for url, (_, tag) in expected.items()}
    )


def test_time_functions_ignore_session_time_zone(spark):
    def with_timestamp_cast(func):
        return lambda text: func(text.cast("timestamp"))

    utc_evening = "2025-03-06T19:15:09.999Z"
    before_epoch = "1969-12-31T23:59:59.5Z"
    assert_column_outputs(
        with_timestamp_cast(times.run_stamp), {utc_evening: "2025_03_07_00_45_09"}
    )
    assert_column_outputs(
        with_timestamp_cast(times.utc_date),
        {utc_evening: date(2025, 3, 6), before_epoch: date(1969, 12, 31)},
    )
    assert_column_outputs(
        with_timestamp_cast(times.utc_hour),
        {utc_evening: datetime(2025, 3, 6, 19), None: None},
    )
