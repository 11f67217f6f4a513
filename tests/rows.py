"""Helpers for building input table rows in tests. All names and documents are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headwater.lineage.runs import DECLARED, OBSERVED_INPUTS, OBSERVED_OUTPUTS
from headwater.sources.schemas import SCHEMAS

Row = dict[str, Any]

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


class RawElement(str):
    """An array element stored verbatim instead of being serialized as a table reference."""


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def to_compact_json(value: Any) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_references(
    table_names: Iterable[str | None] | None,
) -> list[str | None] | None:
    def to_reference(name: str | None) -> str | None:
        if name is None or isinstance(name, RawElement):
            return name
        return to_compact_json({"qualifiedName": name, "guid": None, "type": "table"})

    return None if table_names is None else list(map(to_reference, table_names))


def run(run_id: int, outputs, inputs, declared=None, **columns: Any) -> Row:
    return {
        "run_id": run_id,
        "pipeline_name": "loader",
        "started_at": at(run_id),
        "landed_at": at(run_id + 1),
        OBSERVED_OUTPUTS: make_references(outputs),
        OBSERVED_INPUTS: make_references(inputs),
        DECLARED: make_references(declared),
    } | columns


def make_response(fetch_id: int, body: str | None, /, **columns: Any) -> Row:
    defaults = {
        "fetch_id": fetch_id,
        "crawl_id": 1,
        "fetched_at": at(fetch_id),
        "http_status": 200,
    }
    return defaults | {"body": body} | columns


def make_project_listing(
    fetch_id: int, names_by_id: dict[str, str], organisation="data-finance", **columns
):
    entries = [
        {"assetId": asset_id, "name": names_by_id[asset_id], "gitOrg": organisation}
        for asset_id in names_by_id
    ]
    return make_response(fetch_id, to_compact_json(entries), **columns)


def page(
    fetch_id: int, project_id: str, pipelines: Sequence[str], **columns: Any
) -> Row:
    content = [{"pipelineName": name} for name in pipelines]
    body = to_compact_json({"numberOfElements": len(content), "content": content})
    request = {"project_asset_id": project_id, "environment": "PRD", "page_number": 0}
    return make_response(fetch_id, body, **request | columns)


def fetch(
    fetch_id: int, pipeline: str, settings: Row | None = None, **columns: Any
) -> Row:
    body = to_compact_json({"pipelineName": pipeline} | (settings or {}))
    request = {
        "project_name": "books",
        "pipeline_name": pipeline,
        "landed_at": at(fetch_id + 1),
    }
    return make_response(fetch_id, body, **request | columns)


def crawl(crawl_id: int, day: int) -> Row:
    return {"crawl_id": crawl_id, "started_at": START_TIME + timedelta(days=day)}


def make_arrow_table(schema: str, rows: Iterable[Row | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is DDL or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(schema: str, rows: Iterable[Row | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def make_text_df(values: Iterable[str | None]) -> DataFrame:
    return frame("text string", [(value,) for value in values])


def names(*table_names: str) -> DataFrame:
    return frame("start_tables", [(name,) for name in table_names])


def edges(pairs: Iterable[Sequence[str | None]]) -> DataFrame:
    return frame("table_name string, upstream_table_name string", map(tuple, pairs))


def append_table_file(folder: Path, table: str, rows: Iterable[Row | tuple]) -> None:
    """Append rows to an input table under ``folder`` as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder: Path, **tables: Iterable[Row | tuple]) -> str:
    """Write all input tables and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)
