"""Build the wide staging table, the ridership and cost fact tables, and the metrics view."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from farebox.functions.arrays import constant_at
from farebox.functions.numbers import to_plain_text
from farebox.operators.joins import key_range_filter
from farebox.operators.partitioning import partition_by_range, partition_count_for
from farebox.operators.reshape import unpivot_parsed
from farebox.plans.warehouse.master import (
    FISCAL_FORMATS,
    RIDERS_FORMAT,
    SERVICE_KEY,
    MonthColumn,
    agency_key,
    parse_fiscal_measure,
    get_agency_rows,
    month_columns,
)
from farebox.sinks.database import Database, Partitioned, StoredTable
from farebox.sinks.scratch import checkpoint

LOOKUP_KEY = ("agency_id", "year", "month")
_AGENCY_RANGES = 16
# Approximate upper bound on the number of monthly fact rows sorted per task.
CELLS_PER_TASK = 2_000_000

COSTS_TABLE = "costs_and_trips"
METRICS_VIEW = "costs_and_trips_metrics"

# Fiscal-year measures that are renamed in the cost fact table (master name -> fact name).
_FACT_NAMES = {
    "operating_expenses_fy": "ops_exps_fy",
    "passenger_miles_fy": "rider_miles_fy",
}

# The metrics view's ratios as (numerator, denominator), and the amounts it also formats as currency.
METRIC_RATIOS = {
    "cost_recovery_ratio": ("fares_fy", "ops_exps_fy"),
    "fare_per_mile": ("fares_fy", "rider_miles_fy"),
    "cost_per_mile": ("ops_exps_fy", "rider_miles_fy"),
}
FORMATTED_AMOUNTS = (
    "fares_fy",
    "ops_exps_fy",
    "avg_cost_per_trip_fy",
    "avg_fares_per_trip_fy",
)


def ridership(cleaned_df: DataFrame) -> DataFrame:
    """Build the wide staging table by appending ``agency_id`` to the cleaned master."""
    return cleaned_df.withColumn("agency_id", agency_key(cleaned_df))


def unpivot_ridership(
    wide_df: DataFrame,
    months: Sequence[MonthColumn] | None = None,
    ids: Sequence[str] = ("agency_id",),
) -> DataFrame:
    """Unpivot to one fact row per input row and month column, keeping nulls and duplicates without aggregating."""
    return unpivot_month_cells(wide_df, months, ids).drop("column_name", "fault")


def unpivot_month_cells(
    wide_df: DataFrame,
    months: Sequence[MonthColumn] | None = None,
    ids: Sequence[str] = ("agency_id",),
) -> DataFrame:
    """Unpivot to monthly fact rows, including the source ``column_name`` and any parse error in ``fault``."""
    months_by_name = {
        column.name: column
        for column in (month_columns(wide_df) if months is None else months)
    }

    def build_parse_error(cell: Column, cell_type: str) -> Column:
        raw_value = to_plain_text(cell, cell_type)
        reason = RIDERS_FORMAT.reason_for_null(cell, cell_type)
        return struct(raw_value.alias("raw_value"), reason.alias("reason"))

    long_df, column_order = unpivot_parsed(
        wide_df, ids, list(months_by_name), RIDERS_FORMAT.parse, build_parse_error
    )
    return long_df.select(
        *ids,
        constant_at(
            [months_by_name[name].month for name in column_order], "slot", "int"
        ).alias("month"),
        constant_at(
            [months_by_name[name].year for name in column_order], "slot", "int"
        ).alias("year"),
        col("val").alias("rider"),
        constant_at(column_order, "slot").alias("column_name"),
        "fault",
    )


def repartition_by_agency_range(
    df: DataFrame, cell_columns: Sequence[str], cells_per_row: Column
) -> DataFrame:
    """Range-partition by agency before unpivoting, deriving the partition count from the unpivoted row count.

    Spark would size the partitions by input bytes, which are a fraction of the data sorted after the unpivot.
    Salting with a hash of the cells lets a skewed agency span several partitions even if its rows are colocated.
    """
    cell_count = df.agg(F.sum(cells_per_row)).first()[0] or 0
    range_keys = ["agency_id", xxhash64("agency_id", *cell_columns)]
    return partition_by_range(
        df, range_keys, partition_count_for(df.sparkSession, cell_count, CELLS_PER_TASK)
    )


def repartition_wide_by_agency_range(wide_df: DataFrame) -> DataFrame:
    """Apply ``repartition_by_agency_range`` to a wide table with month columns."""
    month_cols = [column.name for column in month_columns(wide_df)]
    return repartition_by_agency_range(wide_df, month_cols, lit(len(month_cols)))


def partition_for_lookups(fact_df: DataFrame) -> Partitioned:
    """Partition monthly facts by year, sorted by agency and month. Expects input range-partitioned by agency."""
    return Partitioned(
        fact_df.sortWithinPartitions("year", "agency_id", "month"), ["year"]
    )


def build_clustered_ridership(wide_df: DataFrame) -> Partitioned:
    """Build the monthly fact table clustered for lookups, with a ``fault`` column for ``split_fact_and_errors``.

    The shuffle runs before the unpivot, which multiplies the row count by the number of months.
    """
    long_df = unpivot_month_cells(
        repartition_wide_by_agency_range(wide_df), ids=["agency_id", *SERVICE_KEY]
    )
    error_details = struct(
        *SERVICE_KEY, "column_name", "fault.raw_value", "fault.reason"
    )
    parse_error = when(isnotnull("fault.reason"), error_details)
    return partition_for_lookups(
        long_df.withColumn("fault", parse_error).drop(*SERVICE_KEY, "column_name")
    )


def split_fact_and_errors(stored: StoredTable) -> tuple[StoredTable, DataFrame]:
    """Split stored ``build_clustered_ridership`` output into the fact table and parse errors without reparsing."""
    errors_df = stored.rows.filter("fault.reason IS NOT NULL").select("fault.*")
    return replace(stored, rows=stored.rows.drop("fault")), errors_df


def look_up_ridership(fact_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return ``fact_rows`` and ``riders`` from the fact table for each distinct requested agency, year and month."""
    keys_df = checkpoint(lookups_df.select(*LOOKUP_KEY).distinct())
    # Years in the fact table have four digits, which bounds the number of rows collected to the driver.
    periods = (
        keys_df.filter(col("year").between(0, 9999))
        .groupBy("year")
        .agg(collect_set("month"))
        .collect()
    )
    in_years = col("year").isin([year for year, _ in periods])
    in_periods = expr("year * 100 + month").isin(
        [year * 100 + month for year, months in periods for month in months]
    )
    in_agency_ranges = key_range_filter(keys_df.select("agency_id"), _AGENCY_RANGES)
    grouped = fact_df.filter(in_years & in_periods & in_agency_ranges).groupBy(
        *LOOKUP_KEY
    )
    totals_df = grouped.agg(
        count("*").alias("fact_rows"), F.sum("rider").alias("riders")
    )
    return keys_df.join(totals_df, list(LOOKUP_KEY), "left").fillna(0, "fact_rows")


def build_cost_fact(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the cost fact table from the parsed fiscal-year measures of every row with an agency ID.

    The agency dimension contains every ID in the master, so referential integrity holds without a join.
    """
    measures = [
        parse_fiscal_measure(master, name).alias(_FACT_NAMES.get(name, name))
        for name in FISCAL_FORMATS
    ]
    return get_agency_rows(master).select(*keep, "agency_id", *measures)


def _metric_expressions() -> list[str]:
    """Return the view's derived columns as SQL expressions, since the catalog stores view definitions as text."""
    return [
        *[
            f"try_divide(double({numerator}), double({denominator})) AS {name}"
            for name, (numerator, denominator) in METRIC_RATIOS.items()
        ],
        "avg_cost_per_trip_fy - avg_fares_per_trip_fy AS avg_net_cost_per_trip",
        *[
            f"concat('$', format_number({amount}, 2)) AS {amount}_fmt"
            for amount in FORMATTED_AMOUNTS
        ],
    ]


def add_cost_metrics(costs_df: DataFrame) -> DataFrame:
    """Add fare recovery, fares and cost per passenger mile, net cost per trip and formatted amounts."""
    return costs_df.selectExpr("*", *_metric_expressions())


def publish_metrics_view(target: Database) -> DataFrame:
    """Create or replace the metrics view over the target database's cost fact table and return it."""
    query = f"SELECT *, {', '.join(_metric_expressions())} FROM {target.qualified(COSTS_TABLE)}"
    return target.replace_view(METRICS_VIEW, query)
