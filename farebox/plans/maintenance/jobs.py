"""Maintenance jobs for stored tables.

Dimensions are merged into the existing target table, so changes accumulate across runs. If the target table does
not exist yet, it is seeded from the input table ``stored_<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.constraints import check_foreign_key
from farebox.operators.joins import upsert
from farebox.operators.profile import column_statistics
from farebox.plans.feed.jobs import refresh_raw_feed
from farebox.plans.feed.raw_table import RAW_TABLE
from farebox.plans.feed.records import agency_month_totals
from farebox.plans.maintenance import ridership
from farebox.plans.maintenance.dimensions import (
    with_new_org_types,
    with_majority_org_types,
)
from farebox.plans.maintenance.master import (
    EXPORT_ORDER,
    analyze_table,
    compact_and_analyze,
    describe_loaded_columns,
    sort_for_export,
)
from farebox.plans.sheets.loading import load_master
from farebox.plans.warehouse.dimensions import agencies
from farebox.plans.warehouse.master import MASTER_TABLE, SERVICE_KEY
from farebox.sinks.database import Database
from farebox.sinks.scratch import checkpoint
from farebox.sources.tables import read_for_parsing, read_table


def insert_new_org_types(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Insert new organization types from the master into the stored dimension, preserving existing IDs."""
    target = target or Database.scratch(spark, "warehouse")
    existing_df = _load_dimension(target, data_dir, "org_types")
    updated_df = with_new_org_types(
        existing_df, read_table(spark, data_dir, MASTER_TABLE)
    )
    written_df = target.replace_table("org_types", updated_df).rows
    return written_df.join(
        existing_df.withColumnRenamed("org_type_id", "prior_id"), "org_type", "left"
    )


def update_agency_org_types(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Update the stored agencies' organization type IDs from the master and report orphaned foreign keys."""
    target = target or Database.scratch(spark, "warehouse")
    existing_df, org_types_df = (
        _load_dimension(target, data_dir, name) for name in ("agencies", "org_types")
    )
    updated_df = checkpoint(
        with_majority_org_types(
            existing_df, org_types_df, read_table(spark, data_dir, MASTER_TABLE)
        )
    )
    target.replace_tables(
        agencies=updated_df.select(*existing_df.columns),
        orphaned_org_type_ids=check_foreign_key(
            updated_df, "org_type_id", org_types_df, "org_type_id"
        ),
    )
    return updated_df


def upsert_agencies(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Upsert the master's agencies into the stored dimension, quarantining those with a null name."""
    target = target or Database.scratch(spark, "warehouse")
    source_df = checkpoint(agencies(read_table(spark, data_dir, MASTER_TABLE)))
    existing_df = _load_dimension(target, data_dir, "agencies")
    merged_df = checkpoint(
        upsert(existing_df, source_df.filter("agency IS NOT NULL"), ["agency_id"])
    )
    target.replace_tables(
        agencies=merged_df.drop("action"),
        nameless_agencies=source_df.filter("agency IS NULL"),
    )
    return merged_df


def merge_feed_into_ridership(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Insert missing master totals into the agency-month table, then upsert the feed's current totals."""
    table = ridership.agency_totals_table(
        target or Database.scratch(spark, "warehouse")
    )
    ridership.insert_missing_master_totals(
        table, read_for_parsing(spark, data_dir, MASTER_TABLE)
    )
    return ridership.merge_totals(
        table, agency_month_totals(read_table(spark, data_dir, "feed_records"))
    )


def extend_monthly_ridership(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Append the master's new months to the monthly fact table and return a summary per period."""
    fact_table = ridership.monthly_fact_table(
        target or Database.scratch(spark, "warehouse")
    )
    ridership.append_missing_periods(
        fact_table,
        read_for_parsing(spark, data_dir, MASTER_TABLE),
        fact_table.next_commit(),
    )
    return ridership.summarize_periods(fact_table)


def compact_and_analyze_master(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Compact the master into evenly sized files and refresh its table and column statistics."""
    target = target or Database.scratch(spark, "curated")
    return compact_and_analyze(
        read_table(spark, data_dir, MASTER_TABLE), target, MASTER_TABLE, SERVICE_KEY
    )


def analyze_typed_loads(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Load the master and raw tables with schema inference, refresh their statistics, and profile each column."""
    target = target or Database.scratch(spark, "typed")

    def describe_master() -> DataFrame:
        master = load_master(
            spark, read_table(spark, data_dir, "master_files"), target, allow_empty=True
        ).master
        stats_df = (
            analyze_table(target, MASTER_TABLE, SERVICE_KEY)
            if master.row_count
            else column_statistics(master.rows)
        )
        return describe_loaded_columns(master.rows, stats_df, "master")

    def describe_raw() -> DataFrame:
        refresh_raw_feed(spark, data_dir, target)
        return describe_loaded_columns(
            target.table(RAW_TABLE),
            analyze_table(target, RAW_TABLE, ["feed_id"]),
            "raw",
        )

    return describe_master().unionByName(describe_raw())


def export_sorted_master(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Export all master columns as globally sorted CSV files and return each row's position and sort keys."""
    target = target or Database.scratch(spark, "curated")
    sorted_df = sort_for_export(read_table(spark, data_dir, MASTER_TABLE))
    target.export_csv("sorted_master", sorted_df.drop("priority"))
    return sorted_df.select("position", *EXPORT_ORDER)


def _load_dimension(target: Database, data_dir: str, name: str) -> DataFrame:
    return (
        target.table(name)
        if target.has_table(name)
        else read_table(target.spark, data_dir, f"stored_{name}")
    )
