"""Tests for strict JSON parsing and lenient type conversion. Malformed inputs are synthetic."""

from datetime import datetime

from pyspark.sql.functions import to_json

from headwater.functions import json_values
from headwater.functions.names import (
    TEMPORARY_DATABASES,
    database_of,
    dataset_name,
    in_databases,
)
from tests.awkward_tables import MALFORMED_REFERENCES
from tests.comparison import assert_column_outputs


def test_parse_accepts_only_a_single_valid_json_object(spark):
    schema = json_values.build_string_schema("a")
    invalid = [
        '{"a":1',
        '{"a":1,"b":[',
        '{"a":1}}',
        '{"a":1}{}',
        '{"a":1,}',
        '{"a":1,"b":NaN}',
    ]
    non_objects = ['[{"a":1}]', '"a"', "1", "null", "", " ", None]
    valid = {' {"a" : 1}\n': "1", '{"b":{"a":1},"a":"\\u00e9"}': "é"}
    assert_column_outputs(
        lambda text: json_values.parse(text, schema)["a"],
        valid | dict.fromkeys(invalid + non_objects),
    )


def test_struct_type_mismatch_does_not_affect_other_fields(spark):
    schema = json_values.build_string_schema("before", "section.inner", "after")
    assert_column_outputs(
        lambda text: to_json(json_values.parse(text, schema)),
        {
            f'{{"before":"x","section":{section},"after":"y"}}': '{"before":"x","after":"y"}'
            for section in ("5", '"text"', '""', '[{"inner":1}]', "null")
        },
    )


def test_large_ids_are_parsed_without_precision_loss(spark):
    schema = json_values.build_string_schema("id")
    digits = "99999999999999999999"
    assert_column_outputs(
        lambda text: json_values.parse(text, schema)["id"],
        {f'{{"id":{digits}}}': digits},
    )


def test_conversions_return_null_for_invalid_input(spark):
    assert_column_outputs(
        json_values.as_boolean, {"true": True, "false": False, "1": None, "yes": None}
    )
    assert_column_outputs(
        json_values.as_number,
        {"2": 2.0, "-5e-1": -0.5, "NaN": None, "2d": None, "": None},
    )
    assert_column_outputs(
        json_values.as_integer,
        {
            "30": 30,
            "30.0": 30,
            "3e1": 30,
            "30.5": None,
            "1e30": None,
            "soon": None,
            None: None,
        },
    )


def test_timestamps_without_offset_default_to_utc(spark):
    assert_column_outputs(
        json_values.as_instant,
        {
            "2025-03-04T05:06:07.250Z": datetime(2025, 3, 4, 5, 6, 7, 250_000),
            "2025-03-04T05:30:00+05:30": datetime(2025, 3, 4),
            "2025-03-04T05:06": datetime(2025, 3, 4, 5, 6),
            "2025-03-04": datetime(2025, 3, 4),
            **dict.fromkeys(
                ["2025-02-30T00:00:00Z", "2025", "now", "04/03/2025", "", None]
            ),
        },
    )


def test_dataset_name_is_extracted_regardless_of_json_formatting(spark):
    assert_column_outputs(
        dataset_name,
        {
            '{"qualifiedName":"a.b","guid":"1","type":"t"}': "a.b",
            '{"qualifiedName":"","guid":null,"type":"t"}': "",
            '{"qualifiedName":"a.\\"b\\u00e9","guid":"1","type":"t"}': 'a."bé',
            '{ "type": "t", "x": {"qualifiedName": "no"}, "qualifiedName": "a.b" }': "a.b",
            '{"qualifiedName":"a.b","guid":"1","type":"t"}x': None,
            **dict.fromkeys([*MALFORMED_REFERENCES, None]),
        },
    )


def test_database_name_extraction_and_matching(spark):
    assert_column_outputs(
        database_of, {"Mart.T.x": "mart", "NoDot": "nodot", ".t": "", None: None}
    )
    assert_column_outputs(
        lambda name: in_databases(name, TEMPORARY_DATABASES),
        {
            "FINANCE_STG_2.t": True,
            "financeXsandbox": True,
            "finance.stg": False,
            "a.b": False,
        },
    )
