"""Incremental loads for the month-partitioned ridership tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from farebox.functions.periods import YearMonth
from farebox.operators.joins import upsert
from farebox.plans.warehouse.facts import LOOKUP_KEY, unpivot_month_cells, ridership
from farebox.plans.warehouse.master import get_agency_rows, month_columns
from farebox.plans.warehouse.riders import MonthlyRiders
from farebox.sinks.database import Database
from farebox.sinks.incremental import PartitionedTable
from farebox.sinks.scratch import checkpoint

_PERIOD_COLUMNS = ("year", "month")


def monthly_fact_table(database: Database) -> PartitionedTable:
    """Return the monthly fact table, where ``load_no`` identifies the load that wrote each row.

    Each partition maps to one master column; ``digits`` distinguishes ``m_1_2024`` from ``m_01_2024``.
    """
    schema = (
        "agency_id bigint, rider bigint, load_no int, year int, month int, digits int"
    )
    return PartitionedTable(
        database.spark,
        database.folder("ridership_by_period"),
        schema,
        (*_PERIOD_COLUMNS, "digits"),
    )


def agency_totals_table(database: Database) -> PartitionedTable:
    """Return the table of ridership totals by agency and month."""
    schema = "agency_id bigint, riders bigint, year int, month int"
    return PartitionedTable(
        database.spark, database.folder("agency_ridership"), schema, _PERIOD_COLUMNS
    )


def append_missing_periods(
    fact_table: PartitionedTable, master_df: DataFrame, load_no: int
) -> list[YearMonth]:
    """Read and append only the master month columns missing from the fact table, and return their periods."""
    partitions = fact_table.partitions()
    base_length = len("m__YYYY")
    new_columns = [
        col
        for col in month_columns(master_df)
        if (col.year, col.month, len(col.name) - base_length) not in partitions
    ]
    if new_columns:
        metadata_columns = [
            lit(load_no).alias("load_no"),
            (length("column_name") - base_length).alias("digits"),
        ]
        fact_table.replace_partitions(
            unpivot_month_cells(ridership(master_df), new_columns).select(
                *LOOKUP_KEY, "rider", *metadata_columns
            )
        )
    return sorted({(col.year, col.month) for col in new_columns})


def summarize_periods(fact_table: PartitionedTable) -> DataFrame:
    """Return the first load number, total and non-null row counts, and ridership for each stored period."""
    return (
        fact_table.read()
        .groupBy(*_PERIOD_COLUMNS)
        .agg(
            F.min("load_no").alias("load_no"),
            count("*").alias("fact_rows"),
            count("rider").alias("filled_rows"),
            F.sum("rider").alias("riders"),
        )
    )


def insert_missing_master_totals(table: PartitionedTable, master_df: DataFrame) -> None:
    """Insert missing agency totals from the master. Existing rows are preserved because they may come from the feed."""
    totals_df = (
        MonthlyRiders(get_agency_rows(master_df)).by_month(["agency_id"]).drop("period")
    )
    if not table.partitions():
        table.replace_partitions(totals_df)
        return
    existing_df = table.read()
    missing_df = checkpoint(totals_df.join(existing_df, list(LOOKUP_KEY), "left_anti"))
    if periods := _collect_periods(missing_df):
        table.replace_partitions(
            existing_df.filter(table.is_in(periods)).unionByName(missing_df)
        )


def merge_totals(table: PartitionedTable, totals_df: DataFrame) -> DataFrame:
    """Upsert agency totals, overwriting only changed partitions. Return every row with its merge ``action``."""
    totals_df = checkpoint(totals_df)
    existing_df = table.read()
    partition_filter = table.is_in(_collect_periods(totals_df))
    merged_df = checkpoint(
        upsert(existing_df.filter(partition_filter), totals_df, LOOKUP_KEY)
    )
    if changed_periods := _collect_periods(
        merged_df.filter("action IN ('inserted', 'updated')")
    ):
        table.replace_partitions(
            merged_df.filter(table.is_in(changed_periods)).drop("action")
        )
    unaffected_df = existing_df.filter(~partition_filter).withColumn(
        "action", lit("kept")
    )
    return merged_df.unionByName(unaffected_df).select(*LOOKUP_KEY, "riders", "action")


def _collect_periods(df: DataFrame) -> list[YearMonth]:
    return [tuple(row) for row in df.select(*_PERIOD_COLUMNS).distinct().collect()]
