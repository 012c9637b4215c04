"""Load the reference SQL statements that the queries are tested against."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependency_list in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependency_list.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def expected_sql(name: str) -> str:
    """Build a single DuckDB statement for ``name``, over views named after the input tables.

    A file can select from the results of other files by listing them in a ``-- uses:`` line.
    """
    ctes = [
        f"{cte} AS MATERIALIZED (\n{sql})"
        for cte, sql in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
