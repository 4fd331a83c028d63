"""Helpers for selecting, validating, renaming and adding columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when
from pyspark.sql.types import ArrayType, CharType, StringType, StructType, VarcharType

UNNAMED_PREFIX = "Unnamed:"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")
        self.missing = missing


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that it can contain dots, slashes and spaces."""
    return "`" + name.replace("`", "``") + "`"


def array_of(names: Iterable[str], template: str = "{}") -> Column:
    """Build an array of columns, each wrapped in the SQL ``template``, in a single call regardless of table width."""
    return expr(f"array({', '.join(template.format(quoted(name)) for name in names)})")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(inline(array().cast(ArrayType(StructType.fromDDL(schema)))))
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def require_columns(
    df: DataFrame, required: Iterable[str], table: str = "The table"
) -> None:
    """Raise ``MissingColumnsError`` with the sorted names of any missing columns. Matching is case-sensitive."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise MissingColumnsError(table, missing)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that fully match a regex."""
    return [name for name in df.columns if re.fullmatch(pattern, name)]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string, varchar and char columns."""
    text_types = (StringType, VarcharType, CharType)
    return [field.name for field in df.schema if isinstance(field.dataType, text_types)]


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names, raising ``ValueError`` if the result has duplicates."""
    names = [name.strip() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide once trimmed: {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_empty_unnamed(df: DataFrame) -> DataFrame:
    """Drop the unnamed, all-null columns that spreadsheet exports produce."""
    unnamed_cols = [name for name in df.columns if name.startswith(UNNAMED_PREFIX)]
    if not unnamed_cols:
        return df
    non_null_counts = df.agg(array_of(unnamed_cols, "count({})")).first()[0]
    return df.drop(
        *[name for name, count in zip(unnamed_cols, non_null_counts) if count == 0]
    )


def add_column_if_missing(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add an all-null column unless one with that name already exists."""
    return df if name in df.columns else df.withColumn(name, lit(None).cast(dtype))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to the rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(quoted(name)))
            for name, value in assignments.items()
        }
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated only once per row.

    The optimizer inlines an ordinary projection into the filters and lambdas that reference it. A generator
    acts as an optimization barrier, and this one emits exactly one row per input row.
    """
    row_struct = struct(*[value.alias(name) for name, value in columns.items()])
    replaced_cols = ", ".join(quoted(name) for name in df.columns if name in columns)
    return df.select(
        expr(f"* EXCEPT ({replaced_cols})") if replaced_cols else "*",
        inline(array(row_struct)),
    )
