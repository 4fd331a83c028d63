"""Skew-tolerant joins and join-based merge operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    width_bucket,
)

from farebox.operators.columns import update_where
from farebox.operators.partitioning import fits_broadcast, full_parallelism
from farebox.operators.survivors import first_per_key

ROWS_PER_SALT = 100_000
_MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` with few rows per key. Supports inner, left, left_semi and left_anti.

    The lookup is broadcast if it is within the session's broadcast threshold. Otherwise the hottest keys are salted
    into buckets of about ``rows_per_salt`` rows, and only their lookup rows are replicated.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)

    # Struct equality is null-safe per field, so skewed null keys are salted like any other key.
    join_key = struct(*keys).alias("_key")
    row_count = col("_size")
    key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
    top_keys = (
        key_counts.filter(row_count > rows_per_salt)
        .orderBy(row_count.desc(), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    required_salts = least(
        ceil(row_count / rows_per_salt), lit(4 * full_parallelism(df.sparkSession))
    )
    hot_keys = broadcast(
        top_keys.select(join_key, required_salts.cast("int").alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", join_key)
            .join(hot_keys, "_key", "left")
            .withColumn("_salt", salt)
            .drop("_key", "_salts")
        )

    left = add_salt(df, spark_partition_id() % num_salts)
    right = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def key_range_filter(keys: DataFrame, pieces: int = 1) -> Column:
    """Build a min/max predicate on each column of ``keys``, to apply before joining with it.

    Unlike the join, the predicate is pushed down to the Parquet scan, which skips out-of-range files and pages.
    An integer first column is split into ``pieces`` buckets, and gaps at least one bucket wide are also excluded,
    so that a few outlier keys do not force a scan of everything between them and the rest.
    """
    ranges = [array(F.min(name), F.max(name)).alias(name) for name in keys.columns]
    bounds = keys.agg(*ranges).first()
    conditions = [col(name).between(*bounds[name]) for name in keys.columns]
    first_key, (low, high) = col(keys.columns[0]), bounds[0]
    if pieces > 1 and isinstance(low, int) and low < high:
        bucket = width_bucket(first_key, lit(low), lit(high), pieces)
        spans = sorted(
            span
            for _, span in keys.filter(first_key.isNotNull())
            .groupBy(bucket)
            .agg(ranges[0])
            .collect()
        )
        # Each excluded gap adds two comparisons per row, which is not worth it for narrower gaps.
        gaps = [
            (end, start)
            for (_, end), (start, _) in pairwise(spans)
            if (start - end) * pieces >= high - low
        ]
        conditions += [(first_key <= end) | (first_key >= start) for end, start in gaps]
    return reduce(and_, conditions)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matching target rows with source values, including nulls, and flag them in ``matched``."""
    value_cols = [name for name in source.columns if name not in keys]
    joined = target.join(
        source.select(*keys, struct(*value_cols).alias("_new")), list(keys), "left"
    )
    is_matched = col("_new").isNotNull()
    updated = update_where(
        joined, is_matched, {name: col("_new")[name] for name in value_cols}
    )
    return updated.select(*target.columns, is_matched.alias("matched"))


def find_rows_to_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Deduplicate the batch by key and return the rows whose key is not already in the target."""
    return first_per_key(batch, keys, order or keys).join(
        target.select(*keys), list(keys), "left_anti"
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a source into a target, both unique by key. Columns missing from the source keep their target values.

    The ``action`` column is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if there is no matching source row.
    """
    value_cols = [name for name in source.columns if name not in keys]
    old, new = col("_old"), col("_new")
    joined = target.withColumn("_old", struct(*value_cols)).join(
        source.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = update_where(
        joined, new.isNotNull(), {name: new[name] for name in value_cols}
    )
    return merged.select(*target.columns, action.alias("action"))
