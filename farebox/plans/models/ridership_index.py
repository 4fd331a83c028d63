"""A monthly ridership index that is robust to agencies entering, leaving or skipping months.

The two-way fixed effects model ln(riders) = agency effect + month effect is fitted by least squares.
Demeaning by agency eliminates the agency effects, leaving one linear equation per month. Spark
aggregates the coefficients across agencies, so the system is solved exactly without iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    count,
    expr,
    get,
    lit,
    ln,
    sequence,
    struct,
    transform,
    when,
)

from farebox.functions.arrays import array_count, array_mean, constant_at
from farebox.operators.columns import evaluate_once
from farebox.plans.warehouse.master import get_agency_rows
from farebox.plans.warehouse.riders import MonthlyRiders
from farebox.sinks.scratch import checkpoint


def fit_fixed_effects_index(master_df: DataFrame) -> DataFrame:
    """Return the monthly index (first month = 100); null for months not connected to the first by shared agencies."""
    riders = MonthlyRiders(get_agency_rows(master_df))
    log_series_df = checkpoint(
        riders.series(["agency_id"]).select(transform("totals", ln).alias("logs"))
    )
    monthly_df = checkpoint(_sum_demeaned_logs_by_month(log_series_df))

    demeaned_sums = np.zeros(len(riders.months))
    for row in monthly_df.collect():
        demeaned_sums[row.slot] = row.excess
    effects = _solve_month_effects(
        _build_overlap_matrix(log_series_df, len(riders.months)), demeaned_sums
    )
    index = constant_at(
        [None if np.isnan(effect) else 100 * np.exp(effect) for effect in effects],
        "slot",
        "double",
    )
    return monthly_df.select(
        *riders.month_of("slot"), "agencies", index.alias("ridership_index")
    )


def _sum_demeaned_logs_by_month(log_series_df: DataFrame) -> DataFrame:
    """Return each month's count of reporting ``agencies`` and sum of agency-demeaned log ridership (``excess``)."""
    exploded_df = evaluate_once(log_series_df, mean=array_mean("logs")).selectExpr(
        "mean", "posexplode(logs) AS (slot, value)"
    )
    by_month = exploded_df.filter("value IS NOT NULL").groupBy("slot")
    return by_month.agg(
        count("*").alias("agencies"), expr("sum(value - mean) AS excess")
    )


def _build_overlap_matrix(log_series_df: DataFrame, month_count: int) -> np.ndarray:
    """Count the agencies shared by each pair of months, weighting each agency by 1 / its number of reported months.

    Agencies report in long contiguous runs, so only the run boundaries are paired and aggregated
    into a 2D difference array. Prefix sums along both axes then recover the full matrix.
    """

    def detect_boundary(month_index: Column) -> Column:
        sign = get("logs", month_index).isNotNull().cast("int") - get(
            "logs", month_index - 1
        ).isNotNull().cast("int")
        return when(sign != 0, struct(month_index, sign))

    boundaries = array_compact(
        transform(sequence(lit(0), lit(month_count)), detect_boundary)
    )
    deltas_df = (
        evaluate_once(log_series_df, changes=boundaries, reported=array_count("logs"))
        .selectExpr("reported", "changes", "inline(changes) AS (down, down_sign)")
        .selectExpr("*", "inline(changes) AS (across, across_sign)")
        .groupBy("down", "across")
        .agg(
            expr("sum(down_sign * across_sign)"),
            expr("sum(down_sign * across_sign / reported)"),
        )
    )
    deltas = np.zeros((month_count + 1, month_count + 1, 2))
    for row_index, col_index, *sums in deltas_df.collect():
        deltas[row_index, col_index] = sums
    counts, weighted_counts = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1].T
    # The unweighted counts are exact, so use them to mask floating-point residue where the true value is zero.
    return np.where(counts > 0, weighted_counts, 0)


def _solve_month_effects(overlap: np.ndarray, demeaned_sums: np.ndarray) -> np.ndarray:
    """Solve for the month effects with the first reported month fixed at 0; NaN for months not connected to it."""
    effects = np.full(len(demeaned_sums), np.nan)
    if not overlap.any():
        return effects
    connected = overlap[overlap.any(axis=1).argmax()] > 0
    while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    base_month, *free_months = np.flatnonzero(connected)
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects[base_month] = 0
    effects[free_months] = np.linalg.solve(
        laplacian[np.ix_(free_months, free_months)], demeaned_sums[free_months]
    )
    return effects
