"""Conversions between month headers, (year, month) pairs and a sequential month index."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    floor,
    lit,
    make_date,
    pmod,
    substring_index,
    translate,
)

# Matches a sheet's month header, such as 1/2024 or 01/2024. Also matches the adjustment period 13/2024.
MONTH_HEADER_PATTERN = r"[0-9]{1,2}/[0-9]{4}"

YearMonth = tuple[int, int]


def month_range(start: YearMonth, count: int) -> list[YearMonth]:
    """Return ``count`` consecutive calendar months beginning with ``start``."""
    year, month = start
    return [
        (year + index // 12, index % 12 + 1)
        for index in range(month - 1, month - 1 + count)
    ]


def parse_period(header: Column | str) -> tuple[Column, Column]:
    """Parse an ``M/YYYY`` header into ``month`` and ``year`` columns."""
    return (
        substring_index(header, "/", 1).try_cast("int").alias("month"),
        substring_index(header, "/", -1).try_cast("int").alias("year"),
    )


def month_index(year: Column, month: Column) -> Column:
    """Return the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return year * 12 + month - 1


def year_from_index(index: Column) -> Column:
    """Extract the year from a month index."""
    return floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    """Extract the calendar month (1 to 12) from a month index."""
    return (pmod(index, 12) + 1).cast("int")


def month_start(index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(year_from_index(index), month_from_index(index), lit(1))


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    utc_time = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return lit(utc_time.isoformat()).cast("timestamp_ntz")


def format_local_timestamp(utc_time: Column, time_zone: str) -> Column:
    """Format a UTC ``timestamp_ntz`` as ``yyyyMMdd_HHmmss`` in ``time_zone``, regardless of the session time zone."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), utc_time).cast("string")
    return translate(substring_index(local_time, ".", 1), " -:", "_")
