"""Compaction, statistics collection and export for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from farebox.functions.arrays import constant_array
from farebox.operators.columns import UNNAMED_PREFIX, quoted
from farebox.operators.ordering import nulls_last, with_row_numbers
from farebox.operators.profile import column_statistics, non_numeric_profile
from farebox.plans.warehouse.master import agency_key, status_priority
from farebox.sinks.database import Database
from farebox.sinks.scratch import run_concurrently
from farebox.sources.csv_tables import get_source_headers

_WITHIN_AGENCY_ORDER = ("priority", "agency", "hq_city", "hq_state", "mode_code", "tos")
EXPORT_ORDER = ("ntd_id", *_WITHIN_AGENCY_ORDER)


def compact_and_analyze(
    df: DataFrame, target: Database, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Compact a table into evenly sized files and run ``analyze_table`` on it."""
    target.replace_table(table_name, df.hint("rebalance"))
    return analyze_table(target, table_name, key_columns)


def analyze_table(
    target: Database, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Refresh a table's statistics and return the column statistics.

    Optimizer statistics cover the table size and the ``key_columns`` used in joins and filters.
    Statistics for all columns are written to a separate ``<table_name>_statistics`` table.
    """
    version = target.current_version(table_name)
    columns_sql = ", ".join(map(quoted, key_columns))
    stats_df, _ = run_concurrently(
        target.spark,
        lambda: target.replace_table(
            f"{table_name}_statistics", column_statistics(target.table(table_name))
        ).rows,
        lambda: target.spark.sql(
            f"ANALYZE TABLE {version} COMPUTE STATISTICS FOR COLUMNS {columns_sql}"
        ),
    )
    return stats_df


def describe_loaded_columns(
    df: DataFrame, stats_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the data type, statistics and non-numeric string count for each column with a named source header."""
    dtypes = dict(df.dtypes)
    named_columns = [
        {"column_name": name, "header": header, "stored_type": dtypes[name]}
        for name, header in get_source_headers(df).items()
        if not header.startswith(UNNAMED_PREFIX)
    ]
    columns_df = df.sparkSession.tvf.inline(
        constant_array(
            named_columns,
            "struct<column_name: string, header: string, stored_type: string>",
        )
    )
    profile_df = columns_df.join(stats_df, "column_name").join(
        non_numeric_profile(df), "column_name", "left"
    )
    return profile_df.select(
        lit(table_name).alias("table_name"),
        col("header").alias("column_name"),
        "stored_type",
        "row_count",
        col("null_count").alias("null_cells"),
        "min_value",
        "max_value",
        when(col("stored_type") == "string", coalesce("bad_rows", lit(0))).alias(
            "bad_rows"
        ),
    )


def sort_for_export(master_df: DataFrame) -> DataFrame:
    """Sort the master by agency, then status priority, and add the row number as ``position``."""
    keyed_df = master_df.withColumns(
        {"_agency_id": agency_key(master_df), "priority": status_priority()}
    )
    return with_row_numbers(
        keyed_df, nulls_last("_agency_id", *_WITHIN_AGENCY_ORDER, "ntd_id"), "position"
    ).drop("_agency_id")
