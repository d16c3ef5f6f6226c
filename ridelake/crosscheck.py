"""DuckDB reference queries that compute each report's expected output from the raw tables, independently of Spark.

A report's query is stored in ``sql/<report>.sql`` next to its module. Queries build on the shared CTEs in
``ridelake/sql``, which define type casting, deduplication, extracts and geometries in one place.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

# The load date that the reference queries assign to their output rows.
FIXED_LOAD_DATE = date(2026, 6, 5)

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_SHARED_SQL_FILES = (
    "typed_rows.sql",
    "settled_rows.sql",
    "extract_records.sql",
    "area_shapes.sql",
)


def get_equivalent_sql(report: Callable) -> str | None:
    """Return a report function's self-contained reference query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query depends on, directly or transitively."""
    shared_sql = "\n".join(
        (_SHARED_SQL_DIR / name).read_text(encoding="utf-8")
        for name in _SHARED_SQL_FILES
    )
    required_ctes: list[str] = []
    for cte_match in reversed(
        list(re.finditer(r"^(\w+) AS \($.*?^\)", shared_sql, re.MULTILINE | re.DOTALL))
    ):
        if any(
            re.search(rf"\b{cte_match[1]}\b", sql) for sql in (query, *required_ctes)
        ):
            required_ctes.insert(0, cte_match[0])
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query.strip()}\n)"
        if required_ctes
        else query
    )
