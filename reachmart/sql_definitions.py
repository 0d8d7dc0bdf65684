"""Reference queries in DuckDB SQL, used to validate the Spark results independently.

Each ``sql/<name>.sql`` file next to a query's code is a single SELECT over the raw tables and other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _find_dependencies(query: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)) & _load_definitions().keys()
    )


def build_standalone_sql(query: str) -> str:
    """Prepend a query's transitive dependencies as CTEs, so that it needs only the raw tables."""
    graph: dict[str, list[str]] = {}
    pending = _find_dependencies(query)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _find_dependencies(_load_definitions()[name])
            pending += graph[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_definitions()[name]})"
        for name in TopologicalSorter(graph).static_order()
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)" if ctes else query
    )


def get_sql(name: str) -> str:
    """Return the standalone SQL for the named definition."""
    return build_standalone_sql(_load_definitions()[name])
