"""Generate small random input tables that cover edge cases and malformed data.

The data is skewed: one pipeline has a third of the runs and fetches, and one table has a third of
the edges. All content is synthetic, including the addresses and the deliberately corrupted text.
"""

import json
from random import Random
from typing import Any

from tests.rows import (
    RawElement,
    Row,
    at,
    to_compact_json,
    crawl,
    fetch,
    make_response,
    run,
)

MINUTES_PER_DAY = 24 * 60
HUB_TABLE = "raw.calendar"
TABLES = [
    *(f"mart.t{number}" for number in range(12)),
    "MART.t3",
    "finance_stg.a",
    "FinanceXsandbox2.b",
    "finance_stg",
    "finance.stg",
    "no_dot",
    "two.dots.here",
    'wh.it\'s "quoted", really',
    " wh.padded ",
    "wh.back\\slash",
    "wh.line\nbreak",
    "wh.Übergröße",
    "wh.～",
    "wh.\U0001f4c8",
    "",
    HUB_TABLE,
]
MALFORMED_REFERENCES = [
    "",
    "null",
    "plain text",
    '"mart.t1"',
    "{}",
    '{"qualifiedName":"mart.t1"',
    '{"qualifiedName":"mart.t1","guid":"cut',
    '{"qualifiedName":"mart.t1"} trailing',
    '[{"qualifiedName":"mart.t1"}]',
    '{"qualifiedName":null}',
    '{"QualifiedName":"mart.t1"}',
    '{"inner":{"qualifiedName":"mart.t1"}}',
    "{'qualifiedName':'mart.t1'}",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "7",
    "{}",
    '{"error":"gone"}',
    '{"content":[',
]
PIPELINES = [
    *(f"load-{number}" for number in range(12)),
    "Load-1",
    "../escape",
    "_hidden",
    'a "b" #c',
    "café*",
]
PROJECTS = {
    "9223372036854775808": "books",
    "11": "books",
    "2": "a/b=c:d%",
    "3": "..",
    "4": "_é ",
}
CRON_EXPRESSIONS = [
    "0 * * * *",
    "30 2 * * *",
    "*/20 1-3 9 3 *",
    "15,15,45 0-23/7 6 * 0",
    "0 12 */2 * 7",
    "0 0 * * 5-7",
    "60 0 * * *",
    "0 5-1 * * *",
    "*/0 0 * * *",
    "0 0 ? * MON",
    "0  * * *",
]
TIME_ZONES = [
    "UTC",
    "America/New_York",
    "America/Havana",
    "Asia/Kathmandu",
    "Mars/Base",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return shuffled rows for every input table, including some duplicates."""
    rng = Random(seed)
    tables = {
        "run_metadata": _runs(rng) + _generate_incident_runs(),
        "edge_export": _generate_edge_export(rng),
        "start_tables": [
            (name,) for name in [*TABLES[:8], *TABLES[10:-3], "retired", "mart.t9 "]
        ],
        "project_listings": _generate_project_listings(rng),
        "listing_pages": _generate_listing_pages(rng),
        "config_fetches": _generate_config_fetches(rng),
        "collection_fetches": _generate_collection_fetches(rng),
        "job_catalog": _generate_job_catalog(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return tables | {"crawls": [crawl(3, 0), crawl(1, 3), crawl(2, 6), crawl(4, 6)]}


def _pick_upstream_tables(rng: Random, table_index: int) -> list[str]:
    upstream_tables = rng.sample(
        TABLES[table_index + 1 : table_index + 4] + [HUB_TABLE, HUB_TABLE],
        rng.randint(1, 2),
    )
    return upstream_tables + ([rng.choice(TABLES)] if rng.random() < 0.04 else [])


def _runs(rng: Random) -> list[Row]:
    def make_reference(name: str) -> str | None:
        random_value = rng.random()
        if random_value < 0.1:
            return rng.choice([None, *map(RawElement, MALFORMED_REFERENCES)])
        if random_value < 0.2:
            guid = rng.choice(["", None, f"guid-{rng.randrange(40)}"])
            entity_type = rng.choice(["view", "Table", None])
            return RawElement(
                json.dumps(
                    {
                        "type": entity_type,
                        "more": [1],
                        "guid": guid,
                        "qualifiedName": name,
                    }
                )
            )
        return name

    def make_references(tables: list[str]) -> list[str | None] | None:
        return (
            rng.choice([None, []])
            if rng.random() < 0.1
            else list(map(make_reference, tables))
        )

    rows = []
    for run_id in range(300):
        table_index = 0 if run_id % 3 == 0 else rng.randrange(len(TABLES) - 1)
        minute = rng.randrange(0, 14 * MINUTES_PER_DAY, 90)
        outputs = [TABLES[table_index], *rng.sample(TABLES, rng.random() < 0.1)]
        row = run(
            run_id,
            make_references(outputs),
            make_references(_pick_upstream_tables(rng, table_index)),
            (
                make_references([rng.choice(outputs + [HUB_TABLE.upper()])])
                if table_index % 2
                else None
            ),
            pipeline_name=(
                None if run_id % 29 == 1 else PIPELINES[table_index % len(PIPELINES)]
            ),
            started_at=None if run_id % 31 == 1 else at(minute),
            landed_at=at(minute + rng.choice([1, 1, 1, 360, 361, 3 * MINUTES_PER_DAY])),
        )
        rows.append(row)
    return [
        *rows,
        run(300, ["scratch.unread"], [HUB_TABLE], pipeline_name="undocumented"),
    ]


def _generate_incident_runs() -> list[Row]:
    minutes = [
        11 * MINUTES_PER_DAY - 1,
        11 * MINUTES_PER_DAY,
        12 * MINUTES_PER_DAY - 90,
        12 * MINUTES_PER_DAY,
    ]
    return [run(minute, TABLES[1:9], ["Core_Raw.feed"]) for minute in minutes]


def _generate_edge_export(rng: Random) -> list[tuple]:
    rows = [(TABLES[index], TABLES[index + 1]) for index in range(len(TABLES) - 1)]
    rows += [
        (TABLES[index], name)
        for index in range(20)
        for name in _pick_upstream_tables(rng, index)
    ]
    rows += [(f"sheet.s{number}", HUB_TABLE) for number in range(24)]
    rows += [(f"sheet.s{n}", name) for n in range(6) for name in TABLES[: 2 + n % 3]]
    rows += [("mart.t7", "mart.t5"), ("FinanceXsandbox2.b", "finance_stg.a")]
    rows += [("island.a", "island.b"), ("island.b", "island.a")]
    return rows + [
        ("mart.t2", None),
        (None, HUB_TABLE),
        ("mart.t2", ""),
        (HUB_TABLE, HUB_TABLE),
    ]


def _inject_random_failure(rng: Random, row: Row) -> Row:
    random_value = rng.random()
    if random_value < 0.08:
        return row | {"http_status": rng.choice([None, 400, 503])}
    if random_value < 0.16:
        return row | {
            "body": rng.choice([*MALFORMED_BODIES, row["body"][:-1], row["body"] + "}"])
        }
    return row | {"http_status": rng.choice([200, 200, 399])}


def _pick_crawl_and_time(rng: Random) -> Row:
    """Pick a possibly unknown crawl ID and a timestamp that often ties or falls on a boundary."""
    crawl_id = rng.choice([1, 2, 3, 4, 4, 5])
    minute = crawl_id * 2 * MINUTES_PER_DAY + rng.randrange(0, 90, 15)
    return {"crawl_id": crawl_id, "fetched_at": at(minute)}


def _generate_project_listings(rng: Random) -> list[Row]:
    def make_project(asset_id: str) -> Row | None:
        name = rng.choice([PROJECTS[asset_id]] * 5 + ["renamed", None])
        organisation = rng.choice(
            ["data-finance"] * 5 + ["Data-Finance", "tools", None]
        )
        project = {"assetId": asset_id, "name": name, "gitOrg": organisation}
        return rng.choice([project] * 8 + [None, {"name": name}])

    rows = []
    for fetch_id in range(24):
        body = to_compact_json(
            [make_project(asset_id) for asset_id in rng.choices(list(PROJECTS), k=4)]
        )
        rows.append(
            _inject_random_failure(
                rng, make_response(fetch_id, body, **_pick_crawl_and_time(rng))
            )
        )
    return rows


def _generate_listing_pages(rng: Random) -> list[Row]:
    entries = [
        {"pipelineName": name} for name in [*PIPELINES, "never-fetched", None]
    ] + [None, {}]
    rows = []
    for fetch_id in range(70):
        element_count = rng.choice([4] * 8 + [0, None])
        row = make_response(
            fetch_id,
            to_compact_json(
                {
                    "content": rng.choices(entries, k=4),
                    "numberOfElements": element_count,
                }
            ),
            project_asset_id=rng.choice(list(PROJECTS)),
            environment=rng.choice(["PRD", "PRD", "PRD", "DEV", "prd"]),
            page_number=rng.choice([0, 0, 1]),
            **_pick_crawl_and_time(rng),
        )
        rows.append(_inject_random_failure(rng, row))
    return rows


def _generate_settings(rng: Random) -> Row:
    def pick(*values: Any) -> Any:
        return rng.choice(values)

    def make_processor() -> Row | None:
        processor = {
            "processorName": pick("copy", "merge", None),
            "artifactUrl": pick(
                "host:5000/tool", "host:5000/tool:v1", "tool:a:b", "tool:", None
            ),
            "order": pick(1, 2, "first", None),
            "runtimeConfiguration": pick({"executionEngine": "SCRIPT"}, None),
            "podContext": {
                "requestCores": pick(0.5, 1, 2.0, 16, 0, "many", None),
                "requestMemory": pick(
                    "512M", "1.5Gi", "4g", "64mi", "2 G", "1T", "8", None
                ),
            },
        }
        return pick(*[processor] * 8, None, {})

    cron_fields = ("minute", "hour", "dayOfMonth", "month", "dayOfWeek")
    scheduler = {
        "calendar": dict(
            zip(cron_fields, pick(*CRON_EXPRESSIONS, *CRON_EXPRESSIONS[:6]).split(" "))
        ),
        "timezone": pick(*TIME_ZONES, *TIME_ZONES[:4]),
        "scheduleSuspended": pick(True, False, None),
    }
    settings = {
        "owner": pick("team one", "équipe \U0001f4c8", 'tab\t"quote"', None),
        "ownerEmail": pick("owner@example.com", ""),
        "projectAssetID": pick(*PROJECTS),
        "pipelineAssetID": pick("70", "71"),
        "clusterName": pick("north", "North"),
        "health": pick("HEALTHY", "DEGRADED", "UNHEALTHY", None),
        "live": pick(True, True, True, True, False, None),
        "archived": pick(False, False, False, True),
        "scheduleSuspended": pick(False, False, False, True, None),
        "soxPipeline": pick(True, False, "unsure"),
        "slaDuration": pick(0, 30, "45", "soon"),
        "createdDatetime": pick(
            "2023-01-01T00:00:00.000Z", "2024-07-01T00:00:00Z", "last spring"
        ),
        "lastUpdatedDatetime": pick(
            "2025-03-08T05:30:00.250+05:30", "2025-02-30T00:00:00Z"
        ),
        "assetConfiguration": {"assetId": "70", "projectName": pick("books", None)},
        "runtimeConfiguration": {
            "environment": pick("PRD", "DEV", None),
            "clusterName": "north",
        },
        "executionContext": {"schedulerInfo": pick(*[scheduler] * 6, None)},
        "processorsList": [make_processor() for _ in range(rng.randrange(4))],
        "pipelineNotificationInfo": {
            "errorEmail": pick("alerts@example.com", "", None)
        },
        "collectionConfiguration": {
            "collectionName": pick("set-0", "set-1", "SET-1", None)
        },
        "unknown": pick([], {}, None, [[1, {"deep": True}], []], "1", 1),
    }
    return {key: value for key, value in settings.items() if rng.random() < 0.95}


def _generate_config_fetches(rng: Random) -> list[Row]:
    versions = {
        name: [_generate_settings(rng) for _ in range(3)]
        for name in [*PIPELINES, "idle"]
    }
    rows = []
    for fetch_id in range(180):
        name = PIPELINES[0] if fetch_id % 3 == 0 else rng.choice(list(versions))
        row = fetch(
            fetch_id,
            name,
            rng.choices(versions[name], [6, 2, 1])[0],
            **_pick_crawl_and_time(rng),
        )
        if fetch_id % 5 == 0:
            row["body"] = json.dumps(json.loads(row["body"]), sort_keys=True, indent=1)
        if fetch_id % 23 == 1:
            row["pipeline_name"] = rng.choice(PIPELINES)
        row["project_name"] = rng.choice(["books", "books", "tools", None])
        row["landed_at"] = max(
            row["fetched_at"], at(rng.randrange(-20, 14) * MINUTES_PER_DAY)
        )
        rows.append(_inject_random_failure(rng, row))
    return rows


def _generate_collection_fetches(rng: Random) -> list[Row]:
    rows = []
    for fetch_id in range(20):
        body = to_compact_json(
            {"assetConfiguration": {"assetId": rng.choice(["5", "06", 7, None])}}
        )
        row = make_response(
            fetch_id,
            body,
            collection_name=f"set-{fetch_id % 2}",
            **_pick_crawl_and_time(rng),
        )
        rows.append(_inject_random_failure(rng, row))
    return rows


def _generate_job_catalog(rng: Random) -> list[tuple]:
    def make_entity() -> Row | None:
        pipelines = rng.choices([*PIPELINES, "undocumented", None], k=3)
        name = rng.choice(["set-0", "set-1", "a/b", "～", "\U0001f4c8", None])
        entity = {"entity": name, "pipelines": rng.choice([pipelines] * 6 + [[], None])}
        return rng.choice([entity] * 8 + [None])

    jobs = ["close", "close", "close", "Close", "year end", "..", "audit", "audit"]
    return [(job, [make_entity() for _ in range(3)]) for job in jobs] + [
        ("bare", []),
        ("void", None),
    ]
