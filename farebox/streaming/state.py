"""Track the latest versions of each report in Spark's keyed state.

A batch costs one state lookup per affected report, regardless of how long the stream has run or how late
its records arrive. A table lookup would scan more data with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    current_timestamp,
    isnull,
    size,
    struct,
    when,
)
from pyspark.sql.internal import InternalFunction

from farebox.plans.feed.records import VERSION_ORDER


def with_earlier_versions(records: DataFrame, max_records: int) -> DataFrame:
    """Return one row per report in a batch, with the distinct versions among its latest ``max_records`` records so far.

    The ``earlier`` array holds versions from previous batches and ``new`` holds the rest, both newest first.
    ``is_full`` means the report has received at least ``max_records`` records, including duplicates, so older versions
    may be missing from either array. This bounds the state size. Each task pre-aggregates its records the same way,
    so a skewed report does not overload one task. A batch's records with a null ``report_id`` count as one new report.
    """
    # In a streaming query this is the batch's planning time, which stays the same if the batch is replayed.
    batch_timestamp = current_timestamp()
    version = struct(*VERSION_ORDER, *records.drop("report_id", *VERSION_ORDER).columns)
    deliveries = records.select(
        "report_id", version.alias("version"), batch_timestamp.alias("batch")
    )
    # Spark 4.1 has no public API for its top-k aggregate, and ``collect_set`` would grow without bound.
    top_k = InternalFunction.collect_top_k(
        struct("version", "batch"), max_records, reverse=False
    )
    reports = deliveries.groupBy(
        "report_id", when(isnull("report_id"), col("batch"))
    ).agg(top_k.alias("kept"))
    earlier_versions = F.filter(
        "kept", lambda delivery: delivery.batch != col("this_batch")
    ).version
    return (
        reports.withColumn("this_batch", batch_timestamp)
        .withColumn("earlier", array_distinct(earlier_versions))
        .select(
            "report_id",
            "earlier",
            array_except("kept.version", "earlier").alias("new"),
            (size("kept") == max_records).alias("is_full"),
        )
    )
