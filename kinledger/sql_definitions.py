"""Reference SQL for each job's output, written in DuckDB's dialect against views of the source tables.

The queries live in the `sql` folder next to each job's code. They favor clarity, using correlated subqueries and
pairwise joins that would not scale. Tests validate the Spark jobs against them. Their as-of time is 2025-01-01 00:00.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition(name: str) -> str:
    """Return the full query for a job or shared definition, including its dependencies."""
    return with_definitions(f"SELECT * FROM {_SQL_FILES[name].stem}")


def with_definitions(statement: str) -> str:
    """Prepend a CTE for every definition that the statement references, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(statement)
    clauses = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement}\n)" if ctes else statement
