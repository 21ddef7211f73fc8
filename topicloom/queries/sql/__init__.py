"""DuckDB reference SQL that the tests compare with the results of the exact queries.

``<name>.sql`` corresponds to the query of the same name. A ``-- uses: a, b as c`` directive lists
files in ``parts`` to include as common table expressions (CTEs), along with their transitive
dependencies. Shared CTEs read from ``texts`` and ``models``, aliases that each statement binds.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    body = (files(__name__) / f"{query_name}.sql").read_text("utf-8")
    ctes: dict[str, str] = {}
    _collect_dependencies(body, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the CTEs that ``sql`` uses to ``ctes``, in dependency order."""
    for entry in (
        entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        name, alias = entry.split()[0], entry.split()[-1]
        if alias not in ctes:
            cte_sql = (files(__name__) / "parts" / f"{name}.sql").read_text("utf-8")
            _collect_dependencies(cte_sql, ctes)
            ctes[alias] = cte_sql
