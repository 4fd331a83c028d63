"""Shards that each mirror the corpus's mixture of sources. Built-in functions only.

Each source is shuffled by a seeded hash and its rows are spaced evenly over the interval from 0 to 1. Sorting
by that fractional rank interleaves the sources in proportion, so any stretch of the order, and thus any shard
and any training batch read from one, has the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)

from farebox.llm.corpus import document_key, deterministic_uniform, unique_column_name
from farebox.operators.ordering import with_running_totals
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize

# Both rankings run in this many blocks per partition, which evens out the hashing of blocks to partitions.
_BLOCKS_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's gapless place in it from 0.

    The shards' row counts are at most one apart. The result depends on the rows and the seed, and not on their
    order or partitioning. No source, however large, is ranked in one task, and texts are shuffled once.

    A null ``stratum`` is a source like any other. Null ids and texts get a slot, and so does every delivery of a
    repeated row. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    key = unique_column_name(docs, "key")
    places = unique_column_name(docs, "places")
    keyed = docs.withColumn(key, document_key(col(stratum).alias("stratum")))
    ordered = _interleave(materialize(keyed.select(col(key).alias("key"))), seed)
    cut = ordered.withColumn(
        "shard", expr(f"(position - 1) * {shards} DIV position_total")
    )
    slot = expr(f"position - 1 - (shard * position_total + {shards - 1}) DIV {shards}")
    place = struct(col("shard").cast("int").alias("shard"), slot.alias("slot"))
    plan = cut.groupBy(col("key").alias(key)).agg(
        sort_array(collect_list(place)).alias(places)
    )

    delivery = row_number().over(Window.partitionBy(key).orderBy(key))
    # With the stored key on the left, the window reuses the join's partitioning.
    placed = plan.join(keyed, key).withColumn(places, element_at(places, delivery))
    return placed.withColumns(
        {name: col(places)[name] for name in ("shard", "slot")}
    ).drop(key, places)


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write a result of ``assign_shards`` into a new folder as ``shard=S/part=P`` Parquet files in slot order."""
    part = unique_column_name(sharded, "part")
    parts = sharded.withColumn(part, expr(f"slot DIV {rows_per_file}")).repartition(
        "shard", part
    )
    parts.sortWithinPartitions("shard", part, "slot").write.partitionBy(
        "shard", part
    ).parquet(folder)


def _interleave(keys: DataFrame, seed: int) -> DataFrame:
    """Each row's ``position`` from 1 in the order of fractional ranks, and the ``position_total``."""
    blocks = _BLOCKS_PER_PARTITION * full_parallelism(keys.sparkSession)
    shuffled = keys.select(
        "key",
        "key.stratum",
        deterministic_uniform(seed, "shuffle", "key").alias("draw"),
    )
    ranked = with_running_totals(
        shuffled, ["stratum"], ["draw", "key"], floor(col("draw") * blocks), rank=lit(1)
    )
    # With one phase for all, every source of a single row would land in the middle shard.
    fraction = (col("rank") - deterministic_uniform(seed, "phase", "stratum")) / col(
        "rank_total"
    )
    spaced = materialize(ranked.select("key", fraction.alias("fraction")))
    return with_running_totals(
        spaced,
        [],
        ["fraction", "key"],
        floor(col("fraction") * blocks),
        position=lit(1),
    )
