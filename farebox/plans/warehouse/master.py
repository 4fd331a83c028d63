"""Schema of the curated master table: required columns, month columns and number formats."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from farebox.functions.numbers import NumberFormat, to_int_key
from farebox.functions.text import (
    fill_blank,
    match_priority,
    normalize_text,
    prefix_code,
)
from farebox.operators.columns import evaluate_once, require_columns

MASTER_TABLE = "curated_master"

# Maps each required sheet header to its column name in the master.
REQUIRED_HEADERS = {
    "NTD ID": "ntd_id",
    "Agency": "agency",
    "Status": "service_status",
    "HQ City": "hq_city",
    "HQ State": "hq_state",
    "Organization Type": "organization_type",
    "3 Mode": "three_mode",
    "Mode": "mode_code",
    "TOS": "tos",
    "Service Area SQ Miles": "service_area_sq_miles",
    "Service Area Population": "service_area_population",
    "Avg Trip Length FY": "avg_trip_length_fy",
    "Fares FY": "fares_fy",
    "Operating Expenses FY": "operating_expenses_fy",
    "Avg Cost Per Trip FY": "avg_cost_per_trip_fy",
    "Avg Fares Per Trip FY": "avg_fares_per_trip_fy",
    "Passenger Miles FY": "passenger_miles_fy",
}

# Composite key of a service: agency, mode and type of service.
SERVICE_KEY = ("ntd_id", "mode_code", "tos")

# The sheet header M/YYYY is stored as m_M_YYYY.
MONTH_COLUMN = r"m_([0-9]{1,2})_([0-9]{4})"

# Number formats for parsing the month columns and the six fiscal-year measures.
RIDERS_FORMAT = NumberFormat.integer(keep_plus=False)
FISCAL_FORMATS = {
    "avg_trip_length_fy": NumberFormat.decimal(10, 2),
    "fares_fy": NumberFormat.decimal(14, 2),
    "operating_expenses_fy": NumberFormat.decimal(14, 2),
    "avg_cost_per_trip_fy": NumberFormat.decimal(10, 2),
    "avg_fares_per_trip_fy": NumberFormat.decimal(10, 2),
    "passenger_miles_fy": NumberFormat.integer(keep_plus=True),
}


@dataclass(frozen=True, order=True)
class MonthColumn:
    """A master column containing ridership for one period. Month 13 is an adjustment period."""

    year: int
    month: int
    name: str


def month_columns(master: DataFrame) -> list[MonthColumn]:
    """Return the columns whose names match ``MONTH_COLUMN``, in chronological order."""
    matches = (re.fullmatch(MONTH_COLUMN, name) for name in master.columns)
    return sorted(
        MonthColumn(int(match[2]), int(match[1]), match[0])
        for match in matches
        if match
    )


def calendar_columns(master: DataFrame) -> list[MonthColumn]:
    """Return the month columns for January to December, excluding adjustment periods."""
    return [column for column in month_columns(master) if 1 <= column.month <= 12]


def month_formats(master: DataFrame) -> dict[str, NumberFormat]:
    """Map each month column to its number format."""
    return {column.name: RIDERS_FORMAT for column in month_columns(master)}


def number_formats(master: DataFrame) -> dict[str, NumberFormat]:
    """Map each measure column loaded into a fact table to its number format."""
    return {**FISCAL_FORMATS, **month_formats(master)}


def sheet_headers(columns: Collection[str]) -> dict[str, str]:
    """Map the given required columns to their source sheet headers."""
    return {
        name: header for header, name in REQUIRED_HEADERS.items() if name in columns
    }


def validate_master_schema(master: DataFrame) -> None:
    """Raise if any required column is missing, e.g. because a raw feed was loaded by mistake."""
    require_columns(master, REQUIRED_HEADERS.values(), "The master")


def agency_key(master: DataFrame) -> Column:
    """Convert ``ntd_id`` to the integer ``agency_id``, regardless of its source type."""
    return to_int_key(col("ntd_id"), dict(master.dtypes)["ntd_id"]).alias("agency_id")


def get_agency_rows(master: DataFrame) -> DataFrame:
    """Add ``agency_id`` and drop rows where it is null."""
    return master.withColumn("agency_id", agency_key(master)).filter(
        "agency_id IS NOT NULL"
    )


def get_service_rows(master: DataFrame) -> DataFrame:
    """Return rows with a complete service key, with ``ntd_id`` normalized to an integer."""
    normalized_df = master.withColumn("ntd_id", agency_key(master))
    return normalized_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in SERVICE_KEY)
    )


def parse_fiscal_measure(master: DataFrame, name: str) -> Column:
    """Parse a fiscal-year column as a number, returning null for malformed or out-of-range values."""
    return FISCAL_FORMATS[name].parse(col(name), dict(master.dtypes)[name])


def with_fiscal_measures(master: DataFrame, *names: str) -> DataFrame:
    """Add the requested parsed measures: any of ``fares``, ``expenses`` and ``miles``."""
    source_columns = {
        "fares": "fares_fy",
        "expenses": "operating_expenses_fy",
        "miles": "passenger_miles_fy",
    }
    return evaluate_once(
        master,
        **{name: parse_fiscal_measure(master, source_columns[name]) for name in names},
    )


def status_priority() -> Column:
    """Return a sort priority of 0 for active services and 1 otherwise."""
    return match_priority(col("service_status"), "active%", ignore_case=True)


def state_label(state_column: str = "hq_state") -> Column:
    """Return the normalized state for reports, or ``UNKNOWN`` if it is missing."""
    return fill_blank(normalize_text(state_column), "UNKNOWN")


def mode_label() -> Column:
    """Return the mode ID for reports, or ``?`` if it is missing."""
    return fill_blank(prefix_code("three_mode"), "?")


def normalized_location_columns() -> dict[str, Column]:
    """Map each location column to the expression that normalizes it."""
    return {name: normalize_text(name) for name in ("hq_city", "hq_state")}


def normalize_locations(master: DataFrame) -> DataFrame:
    """Normalize headquarters city and state, preserving all rows and all other columns."""
    return master.withColumns(normalized_location_columns())
