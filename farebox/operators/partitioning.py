"""Helpers for partitioning rows across tasks and files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id

from farebox.sinks import filesystem

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 64 << 10
_MIN_TASK_FILL = 1 / 32
_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to plan broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small, so that the other side of the join keeps its partitioning."""
    return broadcast(df) if fits_broadcast(df) else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan or micro-batch across all cores before expensive per-row work.

    A Parquet file cannot be split below row-group granularity, so a few small files would leave most cores
    idle. Inputs that are large or already have enough splits are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    size_bytes = estimated_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes >= num_cores * _ROW_GROUP_BYTES
        or 2 * len(files := df.inputFiles()) >= num_tasks
    ):
        return df
    num_splits = df._jdf.queryExecution().toRdd().getNumPartitions()
    row_groups = sum(
        filesystem.count_row_groups(spark, unquote(file))
        for file in files
        if file.endswith(".parquet")
    )
    return (
        df
        if 2 * min(num_splits, row_groups or num_splits) >= num_tasks
        else df.repartition(num_tasks)
    )


def full_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-bound work, which adaptive execution would otherwise coalesce by size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_count_for(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a partition count that scales with ``total_size``, keeping each task within ``max_per_task``.

    Smaller workloads are still spread across cores, down to a minimum task size. If partition coalescing is
    disabled, the count is at least ``spark.sql.shuffle.partitions``, like the session's other shuffles.
    """
    coalescing_enabled = all(
        spark.conf.get(key).lower() == "true" for key in _COALESCING_SETTINGS
    )
    min_partitions = (
        1 if coalescing_enabled else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    required_tasks = total_size / max_per_task
    usable_cores = min(
        spark.sparkContext.defaultParallelism, int(required_tasks / _MIN_TASK_FILL)
    )
    return max(math.ceil(required_tasks), usable_cores, min_partitions)


def partition_by_range(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order``, spreading heavily skewed values across multiple partitions.

    The input partition ID is the last range key. Unlike a random salt, it is stable across task retries,
    and it limits any one key to the size of an input partition. If ``num_partitions`` is omitted,
    Spark chooses the count from its configuration and the shuffle size.
    """
    salted_df = df.withColumn("_origin", spark_partition_id())
    partition_args = [] if num_partitions is None else [num_partitions]
    return salted_df.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )


def cluster_by(
    df: DataFrame, keys: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally by ``keys``, so that lookups can skip most data using Parquet min/max statistics."""
    return partition_by_range(df, keys, num_partitions).sortWithinPartitions(*keys)
