"""DuckDB reference queries that define each job's expected output independently of Spark.

A job's query is stored in ``<job name>.sql`` next to its module. It can use ``${name}`` placeholders to reference
the subqueries in ``plans/subqueries``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERIES_DIR = Path(__file__).parent / "plans" / "subqueries"


def load_expected_sql(job: Callable) -> str | None:
    """Load a job's reference query, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        expand_subqueries(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its subquery."""

    def load_subquery(match: re.Match[str]) -> str:
        return (
            "("
            + expand_subqueries(
                (_SUBQUERIES_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
            )
            + ")"
        )

    return re.sub(r"\$\{(\w+)\}", load_subquery, sql)
