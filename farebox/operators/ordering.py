"""Row numbers, running totals, lagged values and medians that scale to groups of any size.

A window function processes a whole group in one task. These operators split each group into *blocks* of
consecutive rows. The window runs within each block, and one summary row per block carries totals or last
values forward to later blocks.

A block ID can be any column that is non-decreasing in the sort order. Use a natural one where available, such
as the date of a timestamp, and ``with_range_blocks`` otherwise. There is one range block per shuffle
partition, which bounds the number of summary rows that are sorted in a single task or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from farebox.operators.partitioning import cluster_by, partition_by_range
from farebox.sinks.scratch import checkpoint

BLOCK_COLUMN = "_block"
Order = Sequence[Column | str]


def nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in names]


def with_range_blocks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` into evenly sized blocks and add the block ID as ``BLOCK_COLUMN``.

    Range bounds are sampled, so the result is checkpointed to ensure that every consumer sees the same blocks.
    """
    return checkpoint(
        partition_by_range(df, order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_row_numbers(
    df: DataFrame, order: Order, output_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Sort with a single shuffle and number the rows 1..N. The result stays sorted."""
    sorted_df = checkpoint(
        cluster_by(df, order, num_partitions).withColumns(
            {
                BLOCK_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    preceding = Window.orderBy(BLOCK_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        sorted_df.groupBy(BLOCK_COLUMN)
        .agg(count("*").alias("rows"), F.min("_serial").alias("first"))
        .select(
            BLOCK_COLUMN,
            (coalesce(F.sum("rows").over(preceding), lit(0)) - col("first")).alias(
                "_shift"
            ),
        )
    )
    joined_df = sorted_df.join(broadcast(partition_offsets), BLOCK_COLUMN)
    return joined_df.withColumn(output_col, expr("_serial + _shift + 1")).drop(
        BLOCK_COLUMN, "_serial", "_shift"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    Amounts must not be null. Range blocks are generated if ``block`` is omitted.
    """
    if block is None:
        blocked_df = with_range_blocks(df, [*keys, *order])
        return with_running_totals(
            blocked_df, keys, order, col(BLOCK_COLUMN), **amounts
        ).drop(BLOCK_COLUMN)

    # Packing the keys and block into one struct makes the join null-safe and lets the window reuse its shuffle.
    keyed_df = df.withColumn("_cell", struct(*keys, block.alias(BLOCK_COLUMN)))
    group_window = Window.partitionBy(*[col("_cell")[key] for key in keys]).orderBy(
        col("_cell")[BLOCK_COLUMN]
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        keyed_df.groupBy("_cell")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            "_cell",
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
            ).alias("_carried"),
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(amount).over(running_window)
        + coalesce(col("_carried")[name], lit(0))
        for name, amount in amounts.items()
    }
    return (
        keyed_df.join(block_offsets, "_cell")
        .withColumns(running_totals)
        .drop("_cell", "_carried")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add the struct ``previous`` with ``value_cols`` from the key's preceding row in ascending order, or null.

    The result is partitioned by ``BLOCK_COLUMN``, for downstream steps that use the same ordering.
    """
    sort_keys = [*keys, *order]
    blocked_df = with_range_blocks(df, sort_keys)
    entry = struct(struct(*keys).alias("key"), struct(*value_cols).alias("values"))
    boundary_entries = (
        blocked_df.groupBy(BLOCK_COLUMN)
        .agg(max_by(entry, struct(*sort_keys)).alias("last"))
        .select(
            BLOCK_COLUMN,
            lag("last").over(Window.orderBy(BLOCK_COLUMN)).alias("_carried"),
        )
    )
    prev_entry = coalesce(
        lag(entry).over(Window.partitionBy(BLOCK_COLUMN).orderBy(*sort_keys)),
        "_carried",
    )
    prev_values = when(col("_before.key") == struct(*keys), col("_before.values"))
    # Hash partitioning would put several blocks in some partitions and leave others empty.
    partitioned_df = blocked_df.repartitionById(
        max(blocked_df.rdd.getNumPartitions(), 1), BLOCK_COLUMN
    )
    joined_df = partitioned_df.join(
        broadcast(boundary_entries), BLOCK_COLUMN
    ).withColumn("_before", prev_entry)
    return joined_df.withColumn("previous", prev_values).drop("_carried", "_before")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of non-null values without buffering the whole group as ``percentile`` does."""
    non_null_df = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    ranked_df = with_running_totals(non_null_df, keys, [value_col], place=lit(1))
    middle_rows = ranked_df.filter("2 * place BETWEEN place_total AND place_total + 2")
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))
