"""Helpers for running DuckDB SQL against a data directory and comparing result sets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb


def run_sql(
    sql: str, data_dir: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Query the Parquet tables in ``data_dir`` and return the rows, checking the column names if given."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        assert columns is None or result.columns == list(columns)
        return result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_values = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_is_same, got, want)
        ), f"{got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
