"""Deduplication helpers that select one row or value per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit in each map task, so even a hot key shuffles few rows.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key and its count as ``freq``. Ties go to the lowest value."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("freq"))
    )
    return first_per_key(counts, keys, [desc("freq"), value_col])
