"""Load the records of each feed's current snapshot into the raw table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, when

from farebox.functions.periods import utc_literal
from farebox.functions.text import matches_regex
from farebox.operators.columns import UNNAMED_PREFIX
from farebox.operators.layout import build_layout, identity_layout
from farebox.operators.ordering import with_running_totals
from farebox.operators.partitioning import broadcast_if_small
from farebox.plans.feed.downloads import (
    POSITIONS_TABLE,
    RECORD_FIELDS,
    STAGED_TABLE,
    Downloads,
)
from farebox.plans.feed.snapshot_folder import SavedSnapshots, SnapshotFolder
from farebox.plans.feed.snapshots import MAX_AGE
from farebox.sinks.database import Database, StoredTable
from farebox.sinks.scratch import materialize, run_concurrently
from farebox.sources.csv_parts import parse_in_parts
from farebox.sources.csv_tables import infer_column_types, build_typed_table
from farebox.sources.csv_text import count_records, explode_csv_records, parse_csv
from farebox.sources.paged_feed import DOWNLOAD_KEY, PageSource

log = logging.getLogger(__name__)

RAW_TABLE = "raw_feed"

_INTEGER_FIELDS = ("report_id", "ntd_id", "riders", "vehicle_miles", "vehicle_hours")
_PARTS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class RawTable:
    """The result of a refresh: the stored table and its records with their original string values."""

    stored: StoredTable
    as_written: DataFrame


class SnapshotRecords:
    """Records parsed from snapshot files, with one column per named header found in any file.

    The files are read and parsed once, on construction.
    """

    def __init__(self, parts: DataFrame, keep: Sequence[str]):
        self._parsed = materialize(parse_in_parts(parts.select(*keep, "csv_text")))
        self._keep = keep
        inferred = infer_column_types(self._parsed)
        self._types = {
            header: dtype
            for header, dtype in inferred.items()
            if not header.startswith(UNNAMED_PREFIX)
        }
        self._layout = build_layout(self._types, RECORD_FIELDS, keep)

    def as_written(self) -> DataFrame:
        """Return all values as strings. Known fields missing from every file are null."""
        return explode_csv_records(self._parsed, self._keep, self._layout)

    def with_inferred_types(self) -> DataFrame:
        """Cast each column to the type inferred from all of its values."""
        return build_typed_table(self._parsed, self._keep, self._layout, self._types)

    def with_declared_types(self) -> DataFrame:
        """Cast the count, ID and date columns. Values that are not strict integers or ``yyyy-MM-dd`` become null."""

        def strict_cast(name: str, pattern: str, dtype: str) -> Column:
            return when(matches_regex(col(name), pattern), col(name).try_cast(dtype))

        integer_columns = {
            name: strict_cast(name, "[+-]?[0-9]+", "bigint") for name in _INTEGER_FIELDS
        }
        report_date = strict_cast("report_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")
        return self.as_written().withColumns(
            {**integer_columns, "report_date": report_date}
        )


def parse_numbered_records(parts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse the parts of one saved snapshot per feed into ``feed_id``, a 1-based ``record_no`` and string ``fields``.

    A first pass only counts the records in each part, so the parsed values are never materialized or shuffled.
    """
    counts = materialize(
        parts.select("feed_id", "part_no", count_records(col("csv_text")).alias("size"))
    )
    block = floor(col("part_no") / _PARTS_PER_BLOCK)
    running_totals = with_running_totals(
        counts, ["feed_id"], ["part_no"], block, end=col("size")
    )
    offsets = materialize(
        running_totals.selectExpr("feed_id", "part_no", "end - size AS start")
    )
    parsed = parse_csv(parts.join(broadcast_if_small(offsets), ["feed_id", "part_no"]))
    records = explode_csv_records(
        parsed, ["feed_id", "start"], identity_layout(fields), place="place"
    )
    return records.select("feed_id", expr("start + place + 1 AS record_no"), *fields)


def replace_raw_table(records: DataFrame, target: Database) -> StoredTable:
    """Replace the raw table, which is separate from the curated master, and log its row count."""
    stored = target.replace_table(RAW_TABLE, records)
    log.info("Loaded %d rows into %s", stored.row_count, target.qualified(RAW_TABLE))
    return stored


def download_snapshots(
    folder: SnapshotFolder,
    source: PageSource,
    now: datetime,
    target: Database,
    skip_feeds: DataFrame | None = None,
    max_age: timedelta = MAX_AGE,
) -> SavedSnapshots:
    """Download every feed whose ``feed_id`` is not in ``skip_feeds`` and save the complete downloads.

    A failed download publishes nothing. Its pages are staged in ``target``, and the next call resumes from the
    first missing page, unless the staged pages are older than ``max_age``.
    """
    resume_positions = staged = None
    if target.has_table(POSITIONS_TABLE):
        is_recent = col("staged_at") >= utc_literal(now - max_age)
        resume_positions, staged = (
            df.filter(is_recent)
            for df in target.tables(POSITIONS_TABLE, STAGED_TABLE).values()
        )
    positions = source.positions(resume_positions)
    if skip_feeds is not None:
        positions = positions.join(skip_feeds, "feed_id", "left_anti")
    pages = source.page_from(positions)
    if staged is not None:
        fetched_page_no = explode(sequence(lit(0), col("resume_page") - 1)).alias(
            "page_no"
        )
        fetched_keys = positions.filter("resume_page > 0").select(
            *DOWNLOAD_KEY, fetched_page_no
        )
        pages = pages.unionByName(
            staged.join(fetched_keys, fetched_keys.columns, "left_semi").drop(
                "staged_at"
            )
        )
    downloads = Downloads(pages)
    saved, _ = run_concurrently(
        target.spark,
        lambda: folder.save(downloads),
        lambda: downloads.stage_unfinished(target, now),
    )
    return saved


def refresh_raw_table(
    folder: SnapshotFolder,
    source: PageSource,
    now: datetime,
    target: Database,
    max_age: timedelta = MAX_AGE,
) -> RawTable:
    """Reuse each feed's fresh snapshot or download a new one, and load them all into the typed raw table.

    A failed or empty download produces no snapshot and loads no rows.
    """
    fresh = folder.freshest(now, max_age)
    saved = download_snapshots(folder, source, now, target, fresh.feeds, max_age)
    downloaded = (
        folder.open(saved.snapshots)
        .drop("part_no")
        .withColumn("origin", lit("downloaded"))
    )
    parts = fresh.parts.withColumn("origin", lit("reused")).unionByName(downloaded)
    records = SnapshotRecords(parts, ["feed_id", "origin"])
    return RawTable(
        replace_raw_table(records.with_inferred_types(), target), records.as_written()
    )
