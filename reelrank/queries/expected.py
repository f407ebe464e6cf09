"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

The statements in ``sql/`` favor clarity over scalability: they use all-pairs comparisons and full-table sorts.
Tests compare the Spark results with theirs. A statement depends on another by referencing it as a table. A ``$name``
reference is inlined as a subquery instead, so that an enclosing ``WITH`` can override one of its source tables.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def stated_in_sql() -> dict[str, str]:
    """Load the text of every SQL statement, keyed by file name without the extension."""
    sql_files = (
        path
        for path in (files(__package__) / "sql").iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def expected_sql(name: str) -> str:
    """Build the full SQL query for ``name``, with its dependencies as CTEs."""
    ctes = []
    for cte_name in _resolve_dependencies(name):
        sql = re.sub(
            r"\$([a-z_]+)",
            lambda match: f"({expected_sql(match[1])})",
            stated_in_sql()[cte_name],
        )
        ctes.append(f"{cte_name} AS MATERIALIZED (\n{sql})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name`` itself."""
    tables = re.findall(r"(?:FROM|JOIN)\s+(\w+)", stated_in_sql()[name])
    deps = [
        dep
        for table in dict.fromkeys(tables)
        if table in stated_in_sql()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*deps, name]))
