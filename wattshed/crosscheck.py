"""Reference SQL for validating job results on a sample of the data.

Each statement is a DuckDB query in a ``sql`` directory next to its job, named after what it computes.
It uses brute force for clarity and shares no logic with the Spark plan. A statement reads the raw
tables by name and declares its dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import cache
from pathlib import Path

from wattshed.sources.schemas import ARRIVAL_TIME_COLUMNS

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Load the SQL text of every statement, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str) -> str:
    """Combine the named statement and its dependencies into one query over the raw tables."""
    return prepend_dependencies(f"-- uses: {name}\nSELECT * FROM {name}")


def build_as_of_sql(name: str, cutoff: datetime) -> str:
    """Build the named query over only the billing lines and readings that arrived before ``cutoff``."""
    filter_ctes = (
        f"{table} AS (FROM {table} WHERE {column} < '{cutoff}')"
        for table, column in ARRIVAL_TIME_COLUMNS.items()
    )
    return (
        f"WITH {', '.join(filter_ctes)}\nSELECT * FROM ({build_standalone_sql(name)})"
    )


def prepend_dependencies(sql: str) -> str:
    """Prepend a query's transitive dependencies as materialized CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\n{sql}"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(statements()[dep]), dep)
        )
    )
