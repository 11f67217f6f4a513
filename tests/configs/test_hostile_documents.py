"""Tests that malformed or adversarial response bodies never fail a job. All payloads are synthetic."""

import json
import random

import pytest

from headwater.configs import audits, changes, export, inventory, responses
from headwater.configs.documents import usable_fetches
from tests.comparison import assert_rows_equal
from tests.rows import to_compact_json, fetch, frame, page, make_response

JSON_PREFIX = '{"pipelineName":"p"'
VALID_VALUES = [
    "[" * 900 + "]" * 900,
    '"\\ud800"',
    '{"\\udc00":"\\u0000"}',
    "1e9999",
    "-0",
]
INVALID_BODIES = [
    "\ufeff" + JSON_PREFIX + "}",
    JSON_PREFIX + ',"a":"raw\ttab"}',
    JSON_PREFIX + ',"a":"\\x"}',
    JSON_PREFIX + ',"a":01}',
    JSON_PREFIX + '},"other":{"a":1}',
    JSON_PREFIX + "}," + JSON_PREFIX + "}",
    JSON_PREFIX + '}],"x":[1',
    JSON_PREFIX + '}],"complete":true} <html>',
    JSON_PREFIX + '}],"values":[' + JSON_PREFIX + "}",
    JSON_PREFIX + '}]},"x":{"values":[1',
    JSON_PREFIX + "}]}}",
]


@pytest.fixture
def fetches(spark):
    bodies = [
        f'\n {JSON_PREFIX},"a":{value}}}' for value in VALID_VALUES
    ] + INVALID_BODIES
    return frame(
        "config_fetches", [fetch(n, "p", body=body) for n, body in enumerate(bodies)]
    )


def test_rejects_only_invalid_bodies(fetches):
    rejected = audits.find_invalid_fetches(fetches).select("body", "reason")
    assert_rows_equal(rejected, [(body, "NOT_JSON_OBJECT") for body in INVALID_BODIES])


def test_valid_bodies_are_diffed_profiled_and_saved(fetches, tmp_path):
    valid_count = len(VALID_VALUES)
    assert (
        changes.find_changed_paths(fetches).select("fetch_id").distinct().count()
        == valid_count - 1
    )
    assert (
        audits.profile_schema(fetches).filter("path = 'pipelineName'").first().fetches
        == valid_count
    )
    documents = usable_fetches(fetches).selectExpr("string(fetch_id) AS name", "body")
    export.save_documents(documents, str(tmp_path), "name").collect()
    assert len(list(tmp_path.glob("*.json"))) == valid_count


def is_valid_document(body: str, name: str) -> bool:
    try:
        # parse_constant=int makes the parser reject NaN and Infinity.
        return json.loads(body, parse_constant=int)["pipelineName"] == name
    except (ValueError, KeyError, TypeError):
        return False


def test_fuzzed_body_validation_matches_strict_parser_regardless_of_schema(spark):
    rng = random.Random(0)
    fragments = [
        *'{}[]",:\\ 1e-',
        "null",
        "NaN",
        '"x":1,',
        '],"x":[',
        "}]}",
        '"owner":[],',
    ]
    settings = {
        "x": 1.5,
        "assetConfiguration": {"tier": "1"},
        "processorsList": [{"order": 1}, 2],
    }
    base_configs = [
        settings,
        settings | {"assetConfiguration": "oops", "runtimeConfiguration": [{}]},
    ]
    bodies = []
    for index in range(3000):
        body = to_compact_json({"pipelineName": f"p{index}"} | base_configs[index % 2])
        for _ in range(1 + index % 3):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(["", *fragments])
                + body[offset + rng.randrange(2) :]
            )
        bodies.append((f"p{index}", body))
    fuzzed_fetches = frame(
        "config_fetches", [fetch(1, name, body=body) for name, body in bodies]
    )
    expected = [(name,) for name, body in bodies if is_valid_document(body, name)]
    assert 200 < len(expected) < 2000
    for transform in (usable_fetches, inventory.flat_inventory):
        assert_rows_equal(transform(fuzzed_fetches).select("pipeline_name"), expected)


def test_uses_latest_document_despite_duplicate_keys_and_type_mismatch(spark):
    latest_body = (
        JSON_PREFIX + ',"x":1,"x":2,"assetConfiguration":"oops","owner":"new"}'
    )
    config_fetches = frame(
        "config_fetches",
        [fetch(1, "p", {"owner": "old"}), fetch(2, "p", body=latest_body)],
    )
    assert_rows_equal(
        inventory.flat_inventory(config_fetches).select("owner"), [("new",)]
    )


def test_double_encoded_json_is_not_parsed_as_array_or_object(spark):
    entry = {"assetId": "7", "pipelineName": "real", "processorName": "real"}
    entries = [to_compact_json(entry), f" {to_compact_json(entry)}", entry]
    payloads = [entries, to_compact_json([entry])]
    documents = [
        fetch(n, f"p{n}", {"processorsList": payload})
        for n, payload in enumerate(payloads)
    ]
    pages = [
        page(
            1,
            "7",
            [],
            body=to_compact_json({"numberOfElements": 3, "content": payload}),
        )
        for payload in payloads
    ]
    projects = [make_response(1, to_compact_json(payload)) for payload in payloads]
    for result in (
        inventory.explode_processors(frame("config_fetches", documents)).filter(
            "processor_name = 'real'"
        ),
        responses.explode_pipelines(frame("listing_pages", pages)),
        responses.explode_projects(frame("project_listings", projects)),
    ):
        assert result.count() == 1
