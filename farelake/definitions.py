"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each is stored in the ``sql`` directory next to its query's code. They are independent of the Spark jobs and are not
optimized for scale; the tests compare the results of both. A definition can reference another one as a table.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_definitions())


def sql(name: str) -> str:
    """Return a definition's SQL with its dependencies inlined as CTEs, so it requires only the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    references = [
        table
        for table in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[name]
        )
        if table in _load_sql_definitions()
    ]
    return [
        *(
            dependency
            for table in references
            for dependency in _resolve_dependencies(table)
        ),
        name,
    ]
