"""Simple DuckDB reference queries that define the expected output of the built-in jobs.

`sql/<job>.sql` holds the query for that job. A `-- uses: a, b` line declares dependencies on other
files in the same directory or in `sql/shared`, which the query reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def has_statement(job: str) -> bool:
    """Return whether the job has a reference query."""
    return (_SQL_DIR / f"{job}.sql").is_file()


def statement(job: str) -> str:
    """Build a self-contained query for the job, with its dependencies as CTEs."""
    *dependencies, (_, main_query) = load_statement_with_dependencies(job).items()
    if not dependencies:
        return main_query
    ctes = ",\n".join(f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{main_query})"


def load_statement_with_dependencies(name: str) -> dict[str, str]:
    """Load a query and its transitive dependencies, keyed by name, dependencies first."""
    sql_dir = _SQL_DIR if has_statement(name) else _SQL_DIR / "shared"
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    queries = {}
    for dependency_list in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependency_list.split(", "):
            queries |= load_statement_with_dependencies(dependency)
    return queries | {name: sql}
