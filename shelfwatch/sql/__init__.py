"""DuckDB reference SQL that defines each query's expected result independently of Spark. Only run by tests.

Each query's SQL is stored next to its code, in `sql/<query name>.sql`. The `{{name}}` placeholder expands to a
shared definition in this directory, and `{{package/query}}` expands to another query's SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# DuckDB hashes names differently, so the reference SQL only defines which values in these columns are equal.
KEY_COLUMNS = ("id_autor", "id_editorial", "member_id")

_SHARED = Path(__file__).parent


def equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand(path.read_text(encoding="utf-8")) if path.exists() else None


def expand(statement: str) -> str:
    """Recursively expand the placeholders in a SQL statement."""

    def resolve_placeholder(match: re.Match) -> str:
        package, name = match.groups()
        sql_dir = _SHARED.parent / package / "sql" if package else _SHARED
        return expand((sql_dir / f"{name}.sql").read_text(encoding="utf-8").strip())

    return re.sub(r"\{\{(?:(\w+)/)?(\w+)\}\}", resolve_placeholder, statement)
