"""Save downloads as CSV snapshots in per-feed folders and find the snapshot each feed can reuse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from farebox.functions.arrays import constant_array
from farebox.functions.periods import format_local_timestamp, utc_literal
from farebox.operators.columns import empty_dataframe, union_all
from farebox.operators.joins import lookup_join
from farebox.operators.partitioning import (
    broadcast_if_small,
    full_parallelism,
    partition_count_for,
)
from farebox.plans.feed.downloads import RECORD_FIELDS, Downloads
from farebox.plans.feed.snapshots import MAX_AGE, is_fresh, get_latest_files
from farebox.sinks import filesystem
from farebox.sinks.incremental import AppendTable
from farebox.sinks.scratch import materialize, unique_suffix
from farebox.sinks.text_files import write_text_files
from farebox.sources.csv_files import list_files
from farebox.sources.csv_parts import LARGE_FILE_BYTES
from farebox.sources.csv_text import to_csv_line
from farebox.sources.paged_feed import DOWNLOAD_KEY
from farebox.sources.tables import SCHEMAS

# A snapshot's name is this prefix followed by the download's end time in this time zone.
SNAPSHOT_PREFIX = "monthly_ridership_"
SNAPSHOT_ZONE = "America/Chicago"

_MANIFEST_SCHEMA = (
    "feed_id bigint, download_id bigint, file_name string, records_kept bigint, snapshot string, "
    "modified_at timestamp_ntz"
)
_SNAPSHOT_KEY = [*DOWNLOAD_KEY, "file_name", "records_kept"]
_PAGE_POSITION_COLUMNS = [
    *DOWNLOAD_KEY,
    "page_no",
    "page_id",
    "records_before",
    "bytes_before",
]
_RESPONSE_BYTES_PER_TASK = 128 << 20
_PARTS_SCHEMA = "feed_id bigint, part_no bigint, csv_text string"
_PART_PATH_PATTERN = r"/feed_id=(-?[0-9]+)/snapshot=[^/]+/part_no=([0-9]+)/[^/]+\z"
_PLAIN_PATH_PATTERN = r"/feed_id=(-?[0-9]+)/([^/]+)\z"


@dataclass(frozen=True)
class SavedSnapshots:
    """The outcome of each download, plus the ``feed_id`` and ``snapshot`` folder of each saved one."""

    outcomes: DataFrame
    snapshots: DataFrame


@dataclass(frozen=True)
class FreshSnapshots:
    """The ``feeds`` with a fresh snapshot, and the ``parts`` (``feed_id``, ``csv_text``) of each feed's latest one."""

    feeds: DataFrame
    parts: DataFrame


@dataclass(frozen=True)
class SnapshotFolder:
    """Snapshot storage for all feeds, with an optional archive of older files in the ``snapshot_files`` schema.

    ``<root>/feed_id=<id>`` may contain plain CSV files. Each download is saved to
    ``<root>/downloads/feed_id=<id>/snapshot=<download>-<tag>_<name>`` as ``part_no=<n>`` parts, which each have a
    header and sort in record order. It is committed to the ``<root>/manifest`` table once all parts are written.
    Readers open only the snapshots they select from the manifest, so they never list historical snapshots or
    see a partial write.
    """

    spark: SparkSession
    root: str
    archive: DataFrame | None = None
    bytes_per_part: int = LARGE_FILE_BYTES

    @property
    def manifest(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/manifest")

    def freshest(self, now: datetime, max_age: timedelta = MAX_AGE) -> FreshSnapshots:
        """Return each feed's latest fresh snapshot, selected from metadata before any content is read."""
        files = self._plain_files(is_fresh(now, max_age))
        saved = (
            self.manifest.read(_MANIFEST_SCHEMA)
            .filter(is_fresh(now, max_age))
            .withColumn("file_id", col("download_id"))
        )
        candidates = files.drop("csv_text").unionByName(saved, allowMissingColumns=True)
        latest = materialize(
            get_latest_files(candidates, 1).select("feed_id", "file_id", "snapshot")
        )
        plain_files = files.join(
            broadcast_if_small(latest.filter("snapshot IS NULL")),
            "file_id",
            "left_semi",
        )
        parts = plain_files.unionByName(
            self.open(latest.filter("snapshot IS NOT NULL")), allowMissingColumns=True
        )
        return FreshSnapshots(
            latest.select("feed_id"), parts.select("feed_id", "csv_text")
        )

    def open(self, snapshots: DataFrame) -> DataFrame:
        """Read saved snapshots by path, returning ``feed_id``, ``part_no`` and ``csv_text`` for each part."""
        folders = snapshots.select("feed_id", "snapshot").collect()
        if not folders:
            return empty_dataframe(self.spark, _PARTS_SCHEMA)
        paths = [
            f"{self.root}/downloads/feed_id={feed_id}/snapshot={snapshot}"
            for feed_id, snapshot in folders
        ]
        feed_id, part_no = (
            regexp_extract("path", _PART_PATH_PATTERN, group).cast("bigint")
            for group in (1, 2)
        )
        return list_files(self.spark, paths).select(
            feed_id.alias("feed_id"), part_no.alias("part_no"), "csv_text"
        )

    def save(self, downloads: Downloads) -> SavedSnapshots:
        """Write a snapshot for each complete, non-empty download that has not already been saved."""
        existing = self.manifest.read(_MANIFEST_SCHEMA).select(
            *_SNAPSHOT_KEY, col("snapshot").alias("earlier")
        )
        folder_name = concat(
            col("download_id"), lit(f"-{unique_suffix()}_"), "file_name"
        )
        plan = materialize(
            _with_name_and_header(downloads.summary)
            .join(existing, _SNAPSHOT_KEY, "left")
            .withColumn("snapshot", coalesce("earlier", folder_name))
        )
        pending = plan.filter("snapshot IS NOT NULL AND earlier IS NULL")
        if not pending.isEmpty():
            non_empty_pages = downloads.kept_pages.filter("record_count > 0")
            pages = downloads.with_records(
                non_empty_pages.select(*_PAGE_POSITION_COLUMNS)
            )
            pages_to_write = lookup_join(
                pages, pending.select(*DOWNLOAD_KEY, "snapshot", "header"), DOWNLOAD_KEY
            )
            self._write_parts(
                pages_to_write,
                response_bytes=non_empty_pages.agg(F.sum("byte_count")).first()[0] or 0,
            )
            entries = pending.select(
                *_SNAPSHOT_KEY,
                "snapshot",
                utc_literal(datetime.now(UTC)).alias("modified_at"),
            )
            self.manifest.append(entries, self.manifest.next_batch())
        return SavedSnapshots(
            _summarize_outcomes(plan),
            plan.filter("snapshot IS NOT NULL").select("feed_id", "snapshot"),
        )

    def _write_parts(self, pages: DataFrame, response_bytes: int) -> None:
        def to_row(record: Column) -> Column:
            return to_csv_line(
                transform("header", lambda key: try_element_at(record, key))
            )

        # Group by part so each group stays around ``bytes_per_part``, regardless of download size.
        part_key = ["feed_id", "snapshot", "part_no"]
        part_no = expr(f"bytes_before DIV {self.bytes_per_part}")
        # Serialize pages to CSV before the shuffle to avoid repeating every key in every record.
        serialized = pages.withColumn(
            "part_no", format_string("%010d", part_no)
        ).select(
            *part_key,
            to_csv_line(col("header")).alias("first_line"),
            struct(
                "records_before",
                array_join(transform("records", to_row), "\n").alias("text"),
            ).alias("page"),
        )
        text = concat_ws("\n", "first_line", sort_array(collect_list("page")).text)
        num_tasks = max(
            full_parallelism(self.spark),
            partition_count_for(self.spark, response_bytes, _RESPONSE_BYTES_PER_TASK),
        )
        parts = (
            serialized.repartition(num_tasks, *part_key)
            .groupBy(*part_key, "first_line")
            .agg(text.alias("value"))
        )
        write_text_files(parts, f"{self.root}/downloads", part_key)

    def _plain_files(self, predicate: Column) -> DataFrame:
        sources = [
            (
                empty_dataframe(self.spark, SCHEMAS["snapshot_files"])
                if self.archive is None
                else self.archive
            )
        ]
        if filesystem.glob(self.spark, self.root, "feed_id=*"):
            feed_id, file_name = (
                regexp_extract("path", _PLAIN_PATH_PATTERN, group) for group in (1, 2)
            )
            files = list_files(self.spark, f"{self.root}/feed_id=*").withColumns(
                {
                    "file_id": xxhash64("path"),
                    "feed_id": feed_id.try_cast("bigint"),
                    "file_name": file_name,
                }
            )
            sources.append(files.select(*sources[0].columns))
        return union_all(sources).filter(predicate)


def _with_name_and_header(summary: DataFrame) -> DataFrame:
    """Add a ``header`` to every download and a ``file_name`` to the complete, non-empty ones."""
    known_fields = constant_array(RECORD_FIELDS)
    header = concat(
        array_intersect(known_fields, "keys"),
        sort_array(array_except("keys", known_fields)),
    )
    name = concat(
        lit(SNAPSHOT_PREFIX),
        format_local_timestamp(col("fetched_at"), SNAPSHOT_ZONE),
        lit(".csv"),
    )
    return summary.withColumns(
        {
            "header": header,
            "file_name": when(expr("complete AND records_kept > 0"), name),
        }
    )


def _summarize_outcomes(plan: DataFrame) -> DataFrame:
    is_complete = col("complete")
    return plan.select(
        *DOWNLOAD_KEY,
        when(~is_complete, "failed")
        .when(col("records_kept") == 0, "empty")
        .otherwise("saved")
        .alias("outcome"),
        when(is_complete, col("records_kept")).alias("record_count"),
        when(is_complete, size("header")).alias("field_count"),
        col("file_name").alias("snapshot_name"),
    )
