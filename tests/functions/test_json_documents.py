"""Tests for indenting, hashing and diffing JSON documents."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import collect_list, inline

from headwater.functions.json_documents import leaf_differences, value_digest
from headwater.functions.json_layout import indent
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.rows import to_compact_json, frame, make_text_df

# Exclude DEL, which the standard library escapes even though JSON does not require it.
JSON_STRINGS = st.text(
    st.characters(codec="utf-8", exclude_characters="\x7f"), max_size=6
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | JSON_STRINGS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_STRINGS, inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(JSON_STRINGS, JSON_VALUES, max_size=3))
def test_indent_matches_standard_library(document):
    for serialized in (to_compact_json(document), json.dumps(document, indent="\t")):
        assert indent(serialized) == json.dumps(document, indent=4)


def test_indent_preserves_key_order_nulls_and_number_format():
    source = '{"z" :1.50,"a":[ ],"m":{\n},"e":[1E+2,null],"s":"\\u0041\\/\\u00C9{,}"}'
    lines = [
        '"z": 1.50,',
        '"a": [],',
        '"m": {},',
        '"e": [',
        "    1E+2,",
        "    null",
        "],",
    ]
    lines.append('"s": "A/\\u00c9{,}"')
    assert indent(source) == "\n    ".join(["{", *lines]) + "\n}"


def test_digests_match_if_and_only_if_values_are_equal(spark):
    groups = [
        ('{"a":2,"b":"é"}', '{ "b": "\\u00e9", "a": 2.0 }', '{"a":0.2e1,"b":"é"}'),
        ('{"a":0}', '{"a":-0.0}'),
        ('{"a":1e99999999999}', '{"a":10e99999999998}'),
        ('{"a":"2","b":"é"}',),
        ('{"a":9007199254740992}',),
        ('{"a":9007199254740993}',),
        ('{"a":[1,2]}',),
        ('{"a":[2,1]}',),
        ('{"a":false}',),
        ('{"a":null}',),
        ('{"a":[]}',),
        ('{"a":{}}',),
        ("{}",),
    ]
    documents_df = make_text_df(text for group in groups for text in group)
    grouped_df = documents_df.groupBy(value_digest("text")).agg(collect_list("text"))
    assert {frozenset(group) for _, group in collect_sorted_rows(grouped_df)} == set(
        map(frozenset, groups)
    )


def test_leaf_differences(spark):
    old = '{"same":2,"number":1.50,"kind":1,"gone":null,"list":[],"deep":[{"a":true}]}'
    new = '{"same":2.0,"number":1e3,"kind":"1","list":["x"],"deep":[{"a":{}}]}'
    pairs_df = frame("old string, new string", [(old, new)])
    assert_rows_equal(
        pairs_df.select(inline(leaf_differences("old", "new"))),
        [
            ("number", "1.5", "1000"),
            ("kind", "1", "1"),
            ("gone", "null", None),
            ("list", "[]", None),
            ("list[0]", None, "x"),
            ("deep[0].a", "true", "{}"),
        ],
    )


def diff_documents(old: str, new: str):
    pairs_df = frame("old string, new string", [(old, new)])
    return pairs_df.select(inline(leaf_differences("old", "new")))


def test_diff_distinguishes_dotted_keys_from_nested_keys(spark):
    old = '{"x.y":1,"x":{"y":2}}'
    assert_rows_equal(diff_documents(old, '{"x.y":3,"x":{"y":2}}'), [("x.y", "1", "3")])
    both_changed_df = diff_documents(old, '{"x.y":3,"x":{"y":4}}')
    assert_rows_equal(both_changed_df, [('["x.y"]', "1", "3"), ("x.y", "2", "4")])


def test_diff_formats_numbers_as_plain_decimals_and_raises_if_too_long(spark):
    expected = ("a", f"1{'0' * 1000}", f"0.{'0' * 1999}2")
    assert_rows_equal(diff_documents('{"a":1e1000}', '{"a":2e-2000}'), [expected])
    with pytest.raises(PythonException, match="too long to store"):
        diff_documents("{}", '{"a":1e99999999999}').collect()
