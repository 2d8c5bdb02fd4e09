"""DuckDB SQL versions of the reports, used by the tests as an independent reference for the Spark results.

A statement declares its dependencies in a first line of the form `-- uses: one, another`.
"""

from __future__ import annotations

from pathlib import Path

STATEMENT_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}

_USES_DIRECTIVE = "-- uses:"


def statement(name: str) -> str:
    """Load the named SQL statement, ready to run against views named after the source tables."""
    return inline_dependencies(STATEMENT_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statement(name)})" for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
