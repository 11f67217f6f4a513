"""Independent DuckDB reference queries that define each plan's expected result.

``sql/<plan>.sql`` reads the input tables as views. A ``{{name}}`` placeholder expands to a subquery
from ``sql/shared`` or another plan's file. The tests compare each plan with its reference query.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_plans_with_sql() -> list[str]:
    """Return the names of the plans that have an exact SQL reference query."""
    names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_plan_sql(name: str) -> str:
    """Load the named query and recursively expand its subquery placeholders."""
    plan_file = _SQL_FOLDER / f"{name}.sql"
    sql_file = (
        plan_file if plan_file.is_file() else _SQL_FOLDER / "shared" / plan_file.name
    )
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plan_sql(match[1])})", template
    )
