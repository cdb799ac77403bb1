"""Reference SQL definitions of the query results.

Each package stores its definitions in a ``sql`` directory, one DuckDB SQL file per result. They
document the business rules independently, and the tests validate the Spark jobs against them. A
statement can reference the input tables and any other statement by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    statements = _load_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        for relation in _RELATION.findall(statements[cte_name]):
            if relation in statements:
                add_cte(relation)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
