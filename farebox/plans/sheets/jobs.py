"""Ingestion and validation jobs for incoming curated sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from farebox.plans.sheets import facts, inspection
from farebox.plans.sheets.loading import (
    load_master,
    load_master_from_chunks,
    get_rejected_sheets,
)
from farebox.plans.warehouse import dimensions
from farebox.plans.warehouse.facts import (
    METRIC_RATIOS,
    build_cost_fact,
    partition_for_lookups,
    repartition_by_agency_range,
    publish_metrics_view,
)
from farebox.plans.warehouse.master import agency_key
from farebox.sinks.database import Database
from farebox.sources.csv_parts import parse_in_parts
from farebox.sources.tables import read_table


def load_curated_master(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Overwrite the master with the accepted sheets and return their raw required cells and extra cell counts."""
    target = target or Database.scratch(spark, "curated")
    return load_master(
        spark, read_table(spark, data_dir, "master_files"), target, allow_empty=True
    ).as_written()


def load_one_large_sheet(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Overwrite the master with a single sheet of any size, inferring types, and return its cost fact table."""
    target = target or Database.scratch(spark, "curated")
    chunks = read_table(spark, data_dir, "large_sheet")
    return build_cost_fact(
        load_master_from_chunks(chunks, target, allow_empty=True).rows
    )


def sheets_to_cost_metrics(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Load the sheets, build the agency dimension and cost fact table, and query the metrics view."""
    target = target or Database.scratch(spark, "curated")
    files = read_table(spark, data_dir, "master_files")
    # Load as strings, since ids and amounts could lose precision as doubles.
    master = load_master(
        spark, files, target, typed=False, allow_empty=True
    ).master.rows
    target.replace_tables(
        agencies=dimensions.agencies(master),
        costs_and_trips=build_cost_fact(master, keep=["file_id"]),
        records_without_agency=master.filter(agency_key(master).isNull()),
    )
    measure_cols = ("fares_fy", "ops_exps_fy", "rider_miles_fy")
    return publish_metrics_view(target).select(
        "file_id", "agency_id", *measure_cols, *METRIC_RATIOS
    )


def sheets_to_monthly_ridership(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Rebuild the monthly fact table from sheets with varying month columns, recording invalid cells and sheets."""
    target = target or Database.scratch(spark, "curated")
    sheets = inspection.validate_sheets(read_table(spark, data_dir, "master_files"))
    records = facts.extract_record_months(sheets)
    repartitioned = repartition_by_agency_range(records, ["cells"], array_size("cells"))
    stored_tables = target.replace_tables(
        ridership_unpivoted=partition_for_lookups(
            facts.build_monthly_fact(repartitioned)
        ),
        unusable_cells=facts.find_unparseable_cells(records),
        rejected_sheets=get_rejected_sheets(sheets),
    )
    return stored_tables["ridership_unpivoted"].rows


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sheet before loading and report any missing required columns."""
    parts = parse_in_parts(
        read_table(spark, data_dir, "master_files").drop("modified_at")
    )
    return inspection.summarize_validation(inspection.validate_parts(parts)).drop(
        "file_name"
    )


def tidy_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sheet's columns are renamed and which empty unnamed columns are dropped."""
    return inspection.report_header_changes(read_table(spark, data_dir, "master_files"))


def infer_sheet_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each sheet's columns from all of their cells."""
    return inspection.profile_column_types(read_table(spark, data_dir, "master_files"))


def cast_agency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each distinct raw agency id to an integer key and look it up in the stored agency dimension."""
    sheets = inspection.validate_sheets(read_table(spark, data_dir, "master_files"))
    return facts.map_raw_agency_ids(
        sheets, read_table(spark, data_dir, "stored_agencies")
    )
