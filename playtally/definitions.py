"""Plain SQL statements of what the named queries return, in DuckDB's dialect.

Each is a file ``sql/<name>.sql`` in the package of its query, written for clarity rather than for
scale; the tests compare the two. A first line ``-- uses: a, b`` makes other files available as
tables, and ``a = b`` there lets ``b`` stand in wherever ``a`` is used.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """One self-contained statement over the input tables."""
    tables: dict[str, str] = {}
    body = _resolve(name, tables)
    steps = ",\n".join(f"{table} AS (\n{sql})" for table, sql in tables.items())
    return f"WITH {steps}\nSELECT * FROM (\n{body})" if tables else body


def _resolve(name: str, tables: dict[str, str]) -> str:
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line = text.partition("\n")[0]
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for use in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            table, _, source = (part.strip() for part in use.partition("="))
            if table not in tables:
                tables[table] = (
                    build_sql_definition(source) if source else _resolve(table, tables)
                )
    return text
