"""Reference SQL definitions used to validate query results against DuckDB.

Each definition lives in the ``sql`` directory next to the query's code and favours clarity over
performance. A line such as ``-- needs: feed_ticks, market_runners`` declares dependencies on other
definitions.
"""

from __future__ import annotations

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, including intermediate ones."""
    return sorted(_find_sql_files())


def build_sql_definition(name: str) -> str:
    """Build the full SQL statement for a definition, with its dependencies as CTEs.

    The statement reads from views named after the input tables.
    """
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependencies in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
