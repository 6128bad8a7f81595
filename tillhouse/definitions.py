"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package has a ``sql`` folder that defines the expected results of its queries, without
optimising for performance. The tests compare the Spark jobs against them. A definition can
reference another by file name, as if it were a view.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_SQL_FILES)


def get_sql_definition(name: str) -> str:
    """Return a single statement that computes the named result from a data folder's tables."""
    return prepend_definitions(_SQL_FILES[name].read_text())


def prepend_definitions(statement: str) -> str:
    """Prepend the definitions that a statement references as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text()
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"
