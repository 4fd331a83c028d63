"""Data quality jobs for the master, the feed and the stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size, when

from farebox.operators import constraints, number_checks, profile
from farebox.operators.columns import evaluate_once
from farebox.operators.reshape import melt_text_columns
from farebox.plans.quality import audits, reconciliation
from farebox.plans.warehouse.build import MODE_NAME_LENGTH
from farebox.plans.warehouse.master import MASTER_TABLE, SERVICE_KEY, number_formats
from farebox.sinks.database import Database
from farebox.sources.tables import read_for_parsing, read_table

# Master columns used as dimension keys or names, and those with a length limit in the warehouse.
DIMENSION_COLUMNS = ("ntd_id", "agency", "organization_type", "three_mode", "tos")
MAX_LENGTHS = {"three_mode": MODE_NAME_LENGTH, "mode_code": 2, "hq_state": 2}


def profile_non_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-numeric values in each string column of the master, highest count first."""
    return profile.non_numeric_profile(read_for_parsing(spark, data_dir, MASTER_TABLE))


def profile_month_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each month column to detect empty or partially populated months."""
    return audits.compute_month_coverage(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def melt_text_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all string columns of the master into long format for profiling and search."""
    return melt_text_columns(read_table(spark, data_dir, MASTER_TABLE), ["ntd_id"])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each master column to identify candidate keys and dimensions."""
    return profile.column_cardinality(read_for_parsing(spark, data_dir, MASTER_TABLE))


def frequent_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that make up more than 1% of a string column, such as placeholders and defaults."""
    return profile.frequent_values(read_for_parsing(spark, data_dir, MASTER_TABLE))


def check_unique_service_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the master's primary key (agency, mode and type of service)."""
    return constraints.check_unique(
        read_for_parsing(spark, data_dir, MASTER_TABLE), SERVICE_KEY, primary=True
    )


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master rows with a null in a column used as a dimension key or name."""
    df = read_table(spark, data_dir, MASTER_TABLE).select(*DIMENSION_COLUMNS)
    return constraints.check_not_null(df, DIMENSION_COLUMNS)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the master, the feed and the agency dimension."""
    table_names = (MASTER_TABLE, "feed_records", "stored_agencies", "stored_org_types")
    return audits.find_orphaned_keys(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def check_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the maximum length of their warehouse columns."""
    return constraints.check_max_length(
        read_table(spark, data_dir, MASTER_TABLE), MAX_LENGTHS
    )


def uncastable_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose service area or population is still non-numeric after stripping."""
    return audits.find_unparseable_service_areas(
        read_table(spark, data_dir, MASTER_TABLE)
    )


def quarantine_malformed_numbers(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Split the master into rows valid for a strict build and quarantined rows, and return the malformed cells."""
    target = target or Database.scratch(spark, "quality")
    master_df = read_for_parsing(spark, data_dir, MASTER_TABLE)
    checked_df = evaluate_once(
        master_df,
        _faults=number_checks.row_faults(master_df, number_formats(master_df)),
    )
    destination = when(size("_faults") > 0, "quarantined_master").otherwise(
        "accepted_master"
    )
    output_tables = target.split_into_tables(
        checked_df,
        destination,
        {
            "accepted_master": master_df.columns,
            "quarantined_master": checked_df.columns,
        },
    )
    return output_tables["quarantined_master"].rows.select(
        *SERVICE_KEY, inline("_faults")
    )


def audit_lossy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that parse but change meaning: accounting negatives, exponents and fractional counts."""
    master_df = read_for_parsing(spark, data_dir, MASTER_TABLE)
    return number_checks.lossy_cells(master_df, number_formats(master_df), ["ntd_id"])


def org_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each row's organization type within its agency."""
    return audits.compute_org_type_support(read_table(spark, data_dir, MASTER_TABLE))


def sample_services_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of services, stratified by mode, for a manual audit."""
    return audits.draw_stratified_sample(read_table(spark, data_dir, MASTER_TABLE))


def reconcile_annual_totals(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return the master rows whose reported annual total differs from the sum of their monthly values."""
    return reconciliation.find_annual_total_mismatches(
        read_for_parsing(spark, data_dir, MASTER_TABLE), year
    )


def reconcile_feed_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and master ridership by agency for the months present in both sources."""
    master_df = read_table(spark, data_dir, MASTER_TABLE)
    feed_df = read_table(spark, data_dir, "feed_records")
    return reconciliation.compare_feed_with_master(master_df, feed_df)
