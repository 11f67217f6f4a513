"""Helpers for order-independent row comparisons and for running the plans' SQL statements."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from headwater.sources.schemas import SCHEMAS
from tests.rows import make_text_df

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: Rows) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_normalize_value, row)) for row in result]
    return sorted(rows, key=lambda row: repr(_mask_floats(row)))


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats approximately."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual_rows, expected_rows)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        pytest.fail(
            f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}\n"
            f"{missing.total()} missing rows, such as {list(missing)[:3]}"
        )
    assert _extract_floats(actual_rows) == pytest.approx(
        _extract_floats(expected_rows), rel=1e-9, abs=1e-15
    )


def assert_column_outputs(
    column_fn: Callable[[Column], Column], cases: Mapping[str | None, Any]
) -> None:
    """Assert that a column function maps each input string to its expected value."""
    assert (
        dict(
            collect_sorted_rows(
                make_text_df(cases).select("text", column_fn(col("text")))
            )
        )
        == cases
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows: list[tuple]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]
