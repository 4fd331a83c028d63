"""Jobs that process the raw feed's recorded pages, snapshot files and record log."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farebox.functions.periods import YearMonth, month_range
from farebox.plans.feed import records, snapshots
from farebox.plans.feed.downloads import RECORD_FIELDS, Downloads, build_field_inventory
from farebox.plans.feed.raw_table import (
    SnapshotRecords,
    download_snapshots,
    parse_numbered_records,
    refresh_raw_table,
    replace_raw_table,
)
from farebox.plans.feed.snapshot_folder import SnapshotFolder
from farebox.plans.warehouse.master import SERVICE_KEY, sheet_headers
from farebox.sinks.database import Database
from farebox.sinks.scratch import checkpoint
from farebox.sources.paged_feed import DOWNLOAD_KEY, RecordedPages, TablePages
from farebox.sources.tables import read_for_parsing, read_table

log = logging.getLogger(__name__)

# Defaults for replaying the recorded tables: the end of the recording (UTC) and the
# first month of the reporting year they cover.
RECORDED_UNTIL = datetime(2025, 9, 1)
REPORTING_YEAR_START = (2024, 7)


def refresh_raw_feed(
    spark: SparkSession,
    data_dir: str,
    target: Database | None = None,
    now: datetime = RECORDED_UNTIL,
) -> DataFrame:
    """Reuse each feed's fresh snapshot or download a new one, then replace the raw table."""
    target = target or Database.scratch(spark, "raw")
    folder = SnapshotFolder(
        spark, target.folder("snapshots"), read_table(spark, data_dir, "snapshot_files")
    )
    source = RecordedPages(read_table(spark, data_dir, "feed_pages"), latest_only=True)
    output_columns = [name for name in RECORD_FIELDS if not name.startswith("vehicle_")]
    return refresh_raw_table(folder, source, now, target).as_written.select(
        "feed_id", "origin", *output_columns
    )


def download_feed_snapshots(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Save every complete download as a timestamped CSV snapshot and return each download's outcome."""
    target = target or Database.scratch(spark, "raw")
    downloads = Downloads.fetch(
        RecordedPages(read_table(spark, data_dir, "feed_pages"))
    )
    return SnapshotFolder(spark, target.folder("snapshots")).save(downloads).outcomes


def page_through_feed(
    spark: SparkSession,
    data_dir: str,
    target: Database | None = None,
    page_size: int = 1000,
) -> DataFrame:
    """Download the record log as one paginated feed of unknown length, save it in order and read it back."""
    target = target or Database.scratch(spark, "raw")
    # Use a separate namespace so this feed's staged pages cannot collide with those of the regional feeds.
    feed_db = Database(
        spark, f"{target.name}_record_feed", target.folder("record_feed")
    )
    table = read_table(spark, data_dir, "feed_records")
    now = datetime.now(UTC)
    folder = SnapshotFolder(spark, feed_db.folder("snapshots"))
    saved = download_snapshots(
        folder, TablePages(table, "record_id", now, page_size), now, feed_db
    )
    (download,) = saved.outcomes.collect()
    log.info(
        "The download ended as %s, with %d rows saved",
        download.outcome,
        download.record_count or 0,
    )
    typed_columns = [col(name).cast(dtype) for name, dtype in table.dtypes]
    return parse_numbered_records(folder.open(saved.snapshots), table.columns).select(
        "record_no", *typed_columns
    )


def resume_feed_download(
    spark: SparkSession,
    data_dir: str,
    target: Database | None = None,
    now: datetime = RECORDED_UNTIL,
) -> DataFrame:
    """Stage the pages of incomplete downloads separately from snapshots and store their resume positions."""
    downloads = Downloads.of_responses(read_for_parsing(spark, data_dir, "feed_pages"))
    return downloads.stage_unfinished(target or Database.scratch(spark, "raw"), now)


def flatten_feed_pages(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Store the records of all complete downloads as one table with a column per key."""
    target = target or Database.scratch(spark, "raw")
    downloads = Downloads.of_responses(read_for_parsing(spark, data_dir, "feed_pages"))
    stored = target.replace_table("downloaded_records", downloads.record_table())
    return stored.rows.select(
        *DOWNLOAD_KEY, "record_no", *RECORD_FIELDS, "other_fields"
    )


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed field with its coverage and first and last seen times, to detect schema drift."""
    return build_field_inventory(read_for_parsing(spark, data_dir, "feed_pages"))


def snapshot_freshness(
    spark: SparkSession, data_dir: str, now: datetime = RECORDED_UNTIL
) -> DataFrame:
    """Determine from file metadata alone which snapshot each feed would reuse and which feeds need a download."""
    files = read_table(spark, data_dir, "snapshot_files")
    pages = read_table(spark, data_dir, "feed_pages")
    return snapshots.summarize_freshness(files, pages, now)


def load_latest_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: Database | None = None,
    now: datetime = RECORDED_UNTIL,
) -> DataFrame:
    """Replace the raw table with the typed records of each feed's latest fresh snapshot."""
    target = target or Database.scratch(spark, "raw")
    files = snapshots.get_latest_fresh_snapshots(
        read_table(spark, data_dir, "snapshot_files"), now
    )
    stored = replace_raw_table(
        SnapshotRecords(files, ["feed_id", "file_id"]).with_declared_types(), target
    )
    return stored.rows.select("feed_id", "file_id", *RECORD_FIELDS)


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports added, removed or changed between each feed's two latest snapshots."""
    return snapshots.snapshot_changes(read_table(spark, data_dir, "snapshot_files"))


def pivot_feed_to_wide(
    spark: SparkSession,
    data_dir: str,
    target: Database | None = None,
    first_month: YearMonth = REPORTING_YEAR_START,
) -> DataFrame:
    """Export the feed as a wide CSV with one column per month, and return the 12 months from ``first_month``."""
    target = target or Database.scratch(spark, "raw")
    totals = checkpoint(
        records.service_month_totals(read_table(spark, data_dir, "feed_records"))
    )
    periods = sorted(map(tuple, totals.select("year", "month").distinct().collect()))
    sheet = records.pivot_monthly_totals(
        totals, {(year, month): f"{month}/{year:04d}" for year, month in periods}
    )
    target.export_csv(
        "feed_sheet", sheet.withColumnsRenamed(sheet_headers(SERVICE_KEY))
    )
    output_columns = {
        (year, month): f"m_{month}_{year}"
        for year, month in month_range(first_month, 12)
    }
    return records.pivot_monthly_totals(totals, output_columns)


def agency_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each agency's name."""
    return records.build_name_history(read_table(spark, data_dir, "feed_records"))


def ridership_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time monthly totals as of each month end, to show the effect of late-arriving reports."""
    return records.point_in_time_totals(read_table(spark, data_dir, "feed_records"))


def approx_reporting_agencies(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Store HLL sketches of reporting agencies per state and month, and roll them up into approximate counts."""
    target = target or Database.scratch(spark, "raw")
    summaries = records.build_filing_summaries(
        read_table(spark, data_dir, "feed_records")
    )
    return records.estimate_reporting_agencies(
        target.replace_table("filing_summaries", summaries).rows
    )
