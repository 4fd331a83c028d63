"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.partitioning import repartition_small_scan
from farebox.sinks import filesystem
from farebox.sinks.database import Database

# The master table is omitted because it gains a column every month; its schema is read from its files.
SCHEMAS = {
    "master_files": "file_id bigint, file_name string, modified_at timestamp_ntz, csv_text string",
    "snapshot_files": (
        "file_id bigint, feed_id bigint, file_name string, modified_at timestamp_ntz, csv_text string"
    ),
    "feed_pages": (
        "page_id bigint, feed_id bigint, download_id bigint, page_no int, page_limit int, "
        "http_status int, fetched_at timestamp_ntz, response_text string"
    ),
    "feed_records": (
        "record_id bigint, report_id bigint, ntd_id bigint, agency string, hq_state string, "
        "mode_code string, tos string, report_date date, riders bigint, vehicle_miles bigint, "
        "vehicle_hours bigint, updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "large_sheet": "piece_id bigint, piece_text string",
    "stored_agencies": "agency_id bigint, agency string, city string, state string, org_type_id bigint",
    "stored_org_types": "org_type_id bigint, org_type string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table or, if ``data_dir`` is a database root, the table published under that name."""
    path = f"{data_dir}/{name}.parquet"
    if not filesystem.exists(spark, path):
        return Database(spark, name=data_dir, root=data_dir).table(name)
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for expensive per-row processing, repartitioning small inputs to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
