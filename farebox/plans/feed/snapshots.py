"""Select reusable CSV snapshots and diff snapshots, given a table with the ``snapshot_files`` schema."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, isnull, struct, when

from farebox.functions.periods import utc_literal
from farebox.operators.layout import identity_layout
from farebox.operators.partitioning import broadcast_if_small
from farebox.operators.survivors import top_per_key
from farebox.plans.feed.downloads import RECORD_FIELDS
from farebox.sinks.scratch import materialize
from farebox.sources.csv_parts import parse_in_parts
from farebox.sources.csv_text import explode_csv_records

# How long a snapshot is reused before its feed is downloaded again.
MAX_AGE = timedelta(days=60)


def _is_snapshot() -> Column:
    return col("file_name").endswith(".csv")


def is_fresh(now: datetime, max_age: timedelta) -> Column:
    """Return a predicate matching snapshot files no older than ``max_age``."""
    return _is_snapshot() & (col("modified_at") >= utc_literal(now - max_age))


def summarize_freshness(
    files: DataFrame, feeds: DataFrame, now: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return snapshot counts and the snapshot to reuse, if any, for each feed in ``files`` or ``feeds``."""
    file_metadata = files.select("feed_id", "file_id", "file_name", "modified_at")
    fresh = is_fresh(now, max_age)
    return (
        file_metadata.unionByName(
            feeds.select("feed_id").distinct(), allowMissingColumns=True
        )
        .groupBy("feed_id")
        .agg(
            count_if(_is_snapshot()).alias("snapshots"),
            count_if(fresh).alias("fresh_snapshots"),
            F.max(when(_is_snapshot(), col("modified_at"))).alias("newest_at"),
            F.max(when(fresh, struct("modified_at", "file_id"))).file_id.alias(
                "chosen_file_id"
            ),
        )
        .withColumn("needs_download", isnull("chosen_file_id"))
    )


def get_latest_files(files: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` files per feed, with a 1-based ``recency`` rank."""
    return top_per_key(
        files, ["feed_id"], [desc("modified_at"), desc("file_id")], count, "recency"
    )


def get_latest_fresh_snapshots(
    files: DataFrame, now: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Return each feed's latest fresh snapshot, selected from metadata before any content is read."""
    fresh_files = files.filter(is_fresh(now, max_age))
    latest_ids = materialize(get_latest_files(fresh_files, 1).select("file_id"))
    return fresh_files.join(broadcast_if_small(latest_ids), "file_id", "left_semi")


def snapshot_changes(files: DataFrame) -> DataFrame:
    """Return the reports added, removed or changed between each feed's two latest snapshots."""
    snapshots = files.filter(_is_snapshot())
    latest = materialize(
        get_latest_files(snapshots, 2).select("feed_id", "file_id", "recency")
    )
    comparable = latest.join(
        latest.filter("recency = 2").select("feed_id"), "feed_id", "left_semi"
    )
    csv_texts = snapshots.select("file_id", "csv_text").join(
        broadcast_if_small(comparable), "file_id"
    )

    diff_columns = [name for name in RECORD_FIELDS if name != "footnote"]
    records = explode_csv_records(
        parse_in_parts(csv_texts), ["feed_id", "recency"], identity_layout(diff_columns)
    )
    record_counts = (
        records.filter("report_id IS NOT NULL")
        .groupBy("feed_id", *diff_columns)
        .agg(expr("count_if(recency = 2) AS old"), expr("count_if(recency = 1) AS new"))
    )
    reports = record_counts.groupBy("feed_id", "report_id").agg(
        F.sum("old").alias("old_records"),
        F.sum("new").alias("new_records"),
        expr("bool_or(old = 0 OR new = 0) AS differs"),
    )
    change_type = (
        when(col("old_records") == 0, "added")
        .when(col("new_records") == 0, "removed")
        .otherwise("changed")
    )
    return reports.filter("differs").select(
        "feed_id",
        "report_id",
        change_type.alias("change"),
        "old_records",
        "new_records",
    )
