"""Jobs that stream an input table and stop once all available data is processed.

``root`` holds a job's tables and checkpoint. Rerunning a job with the same root processes only the files
added since the last run. Without a root, the job starts from the beginning in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.layout import identity_layout, records_to_table
from farebox.sinks.scratch import new_scratch_path
from farebox.sources.tables import read_table, stream_table
from farebox.streaming.ingest import (
    PageIngest,
    RecordDeduplicator,
    RecordValidator,
    SheetLoader,
)
from farebox.streaming.reports import (
    CurrentReports,
    DailyArrivals,
    MonthlyTotals,
    RevisionAlerts,
)


def stream_ingest_feed_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse incoming feed responses into a raw record table and quarantine failed responses."""
    job = PageIngest(spark, root or new_scratch_path(spark, "page_ingest"))
    records = job.catch_up(stream_table(spark, data_dir, "feed_pages"))
    return records_to_table(
        records, identity_layout(["report_id", "ntd_id", "report_date", "riders"])
    )


def stream_load_sheets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load curated sheets as they land, keeping a ledger of loaded and rejected files."""
    job = SheetLoader(spark, root or new_scratch_path(spark, "sheet_loader"))
    return job.catch_up(stream_table(spark, data_dir, "master_files"))


def stream_dedupe_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate feed records so that each version of a report is stored once."""
    job = RecordDeduplicator(spark, root or new_scratch_path(spark, "distinct_records"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_validate_feed(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate incoming records against the stored dimensions, enrich them, and quarantine invalid ones."""
    dimensions = [
        read_table(spark, data_dir, name)
        for name in ("stored_agencies", "stored_org_types")
    ]
    job = RecordValidator(
        spark, root or new_scratch_path(spark, "validated_records"), *dimensions
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_upsert_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest version of each monthly report as revisions arrive."""
    job = CurrentReports(spark, root or new_scratch_path(spark, "current_reports"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate monthly riders and riders per vehicle hour by state and mode, with revisions applied."""
    job = MonthlyTotals(spark, root or new_scratch_path(spark, "monthly_totals"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_daily_arrivals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Monitor the feed's volume and lateness in daily event-time windows."""
    job = DailyArrivals(spark, root or new_scratch_path(spark, "daily_arrivals"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Raise an alert whenever a revision changes a report's riders by more than 50%."""
    job = RevisionAlerts(spark, root or new_scratch_path(spark, "revision_alerts"))
    return job.catch_up(stream_table(spark, data_dir, "feed_records"))
