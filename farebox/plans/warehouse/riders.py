"""Aggregations over the master's month columns, shared by all ridership reports.

The table is aggregated in wide format and then unpivoted. This costs one hash lookup per row instead of
one per cell, and partial aggregation reduces a skewed agency to one row per map task. The long-format result
stays partitioned by its keys, so window functions over an agency's or service's months avoid a second shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    inline_outer,
    posexplode_outer,
    struct,
    transform,
)

from farebox.functions.arrays import constant_at
from farebox.functions.periods import YearMonth, month_index
from farebox.operators.columns import evaluate_once
from farebox.operators.reshape import parse_columns
from farebox.plans.warehouse.master import RIDERS_FORMAT, calendar_columns

# First and last month covered by the master's fiscal-year measures.
FISCAL_YEAR = ((2023, 7), (2024, 6))


def _sum_sql(columns: Iterable[str]) -> str:
    return " + ".join(f"coalesce({name}, 0L)" for name in columns) or "0L"


def _count_sql(columns: Iterable[str]) -> str:
    return " + ".join(f"int({name} IS NOT NULL)" for name in columns) or "0"


class MonthlyRiders:
    """Ridership aggregations for the calendar months ``first`` through ``last``; other months are not read."""

    def __init__(
        self, master: DataFrame, first: YearMonth = (0, 1), last: YearMonth = (9999, 12)
    ):
        months = [
            column
            for column in calendar_columns(master)
            if first <= (column.year, column.month) <= last
        ]
        self._names = [month.name for month in months]
        # A month maps to multiple columns if it appears both with and without a leading zero.
        self._by_month = defaultdict(list)
        self._by_year = defaultdict(list)
        for month in months:
            self._by_month[month.year, month.month].append(month.name)
            self._by_year[month.year].append(month.name)
        self.rows = parse_columns(master, self._names, RIDERS_FORMAT.parse)

    @property
    def months(self) -> list[YearMonth]:
        """The selected months that have a column in the master, in chronological order."""
        return list(self._by_month)

    def row_sum(self) -> Column:
        """Return the row-wise sum of the month columns in ``rows``, treating nulls as 0."""
        return expr(_sum_sql(self._names))

    def row_count(self) -> Column:
        """Return the row-wise count of non-null month values in ``rows``."""
        return expr(_count_sql(self._names))

    def series(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per key with a ``totals`` array aligned with ``months``; missing months are null."""
        totals_sql = ", ".join(f"sum({self._cell_sql(month)})" for month in self.months)
        return self.rows.groupBy(*keys).agg(
            expr(f"array({totals_sql})").cast("array<bigint>").alias("totals")
        )

    def month_of(self, index: Column | str) -> tuple[Column, Column]:
        """Return the ``year`` and ``month`` columns for an index into ``months``."""
        return (
            constant_at([year for year, _ in self.months], index, "int").alias("year"),
            constant_at([month for _, month in self.months], index, "int").alias(
                "month"
            ),
        )

    def by_month(self, keys: Sequence[str]) -> DataFrame:
        """Return non-null ``riders`` totals per key, ``year`` and ``month``, with the month index as ``period``."""
        totals_df = self.series(keys).select(
            *keys, posexplode_outer("totals").alias("slot", "riders")
        )
        monthly_df = totals_df.filter("riders IS NOT NULL").select(
            *keys, *self.month_of("slot"), "riders"
        )
        return monthly_df.withColumn("period", month_index(col("year"), col("month")))

    def reported_series(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per key with ``reported``, an ordered array of (``period``, ``riders``) excluding nulls."""

        def with_period(total: Column, index: Column) -> Column:
            return struct(
                month_index(*self.month_of(index)).alias("period"),
                total.alias("riders"),
            )

        reported = F.filter(
            transform("totals", with_period), lambda month: month.riders.isNotNull()
        )
        return evaluate_once(self.series(keys), reported=reported).drop("totals")

    def by_year(self, keys: Sequence[str], **extra_aggs: Column) -> DataFrame:
        """Return total ``riders`` and the non-null count ``cells`` per key and ``year``, omitting empty years.

        ``extra_aggs`` are additional aggregates over all rows for the key, computed in the same pass.
        """
        years_sql = ", ".join(
            f"struct({year}, sum({_sum_sql(columns)}), sum({_count_sql(columns)}))"
            for year, columns in self._by_year.items()
        )
        totals = expr(f"array({years_sql})").cast(
            "array<struct<year:int, riders:bigint, cells:bigint>>"
        )
        wide_df = self.rows.groupBy(*keys).agg(
            totals.alias("years"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
        return wide_df.select(*keys, inline_outer("years"), *extra_aggs).filter(
            "cells > 0"
        )

    def year_series(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per key and ``year`` with an array of twelve monthly ``totals``; missing months are null."""
        wide_df = self.rows.groupBy(*keys).agg(self._years("sum({})").alias("years"))
        return wide_df.select(*keys, inline("years"))

    def row_years(self, keep_columns: Sequence[str]) -> DataFrame:
        """Like ``year_series``, but return one row per master row and year without grouping."""
        return self.rows.select(*keep_columns, inline(self._years("{}")))

    def named_years(self, keys: Sequence[str], years: Mapping[str, int]) -> DataFrame:
        """Return one row per key with an array column of twelve monthly totals for each entry in ``years``."""
        columns = [
            expr(self._year_sql(year, "sum({})")).alias(name)
            for name, year in years.items()
        ]
        return self.rows.groupBy(*keys).agg(*columns)

    def _years(self, template: str) -> Column:
        years_sql = ", ".join(
            f"struct({year}, {self._year_sql(year, template)})"
            for year in self._by_year
        )
        return expr(f"array({years_sql})").cast(
            "array<struct<year:int, totals:array<bigint>>>"
        )

    def _year_sql(self, year: int, template: str) -> str:
        return f"array({', '.join(template.format(self._cell_sql((year, month))) for month in range(1, 13))})"

    def _cell_sql(self, month: YearMonth) -> str:
        columns = self._by_month.get(month, [])
        return (
            columns[0]
            if len(columns) == 1
            else f"if({_count_sql(columns)} > 0, {_sum_sql(columns)}, NULL)"
        )
