"""Reports on fares and operating expenses. Amounts are summed as exact decimals and divided as doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    when,
)

from farebox.functions.numbers import format_currency, safe_ratio
from farebox.functions.text import label_by_pattern
from farebox.operators.joins import lookup_join
from farebox.operators.ordering import exact_median, with_running_totals
from farebox.plans.warehouse.dimensions import (
    SERVICE_NAMES,
    agencies,
    get_most_frequent_org_types,
)
from farebox.plans.warehouse.master import (
    get_agency_rows,
    mode_label,
    with_fiscal_measures,
)
from farebox.plans.warehouse.riders import FISCAL_YEAR, MonthlyRiders
from farebox.sinks.scratch import checkpoint


def _sum_amount(col_name: str) -> Column:
    return F.sum(col_name).cast("decimal(24,2)").alias(col_name)


def compute_cost_recovery_by_org_type(master: DataFrame) -> DataFrame:
    """Compute the overall and median cost recovery ratio (fares / expenses) per organization type."""
    valid_rows = with_fiscal_measures(
        get_agency_rows(master), "fares", "expenses"
    ).filter("fares IS NOT NULL AND expenses > 0")
    ratios = valid_rows.select(
        "agency_id", "fares", "expenses", safe_ratio("fares", "expenses").alias("ratio")
    )
    rows = checkpoint(
        lookup_join(
            ratios,
            get_most_frequent_org_types(master).drop("freq"),
            ["agency_id"],
            "left",
        )
    )
    totals = rows.groupBy("org_type").agg(
        count_distinct("agency_id").alias("agencies"),
        count("*").alias("row_count"),
        _sum_amount("fares"),
        _sum_amount("expenses"),
    )
    medians = exact_median(
        rows, ["org_type"], "ratio", "median_ratio"
    ).withColumnRenamed("org_type", "of_type")
    return totals.join(medians, expr("org_type <=> of_type")).select(
        *totals.columns,
        safe_ratio("fares", "expenses").alias("recovery_ratio"),
        "median_ratio",
    )


def build_cost_cube(master: DataFrame) -> DataFrame:
    """Build a cube of fares and cost per passenger mile by mode and service type, labeling subtotals ``ALL``."""
    rows = with_fiscal_measures(get_agency_rows(master), "fares", "expenses", "miles")
    suffix_by_pattern = {pattern: pattern.lstrip("%") for pattern in SERVICE_NAMES}
    service = coalesce(label_by_pattern(col("tos"), suffix_by_pattern), lit("OTHER"))
    sums = [
        _sum_amount("fares"),
        _sum_amount("expenses"),
        F.sum("miles").alias("miles"),
    ]
    # Pre-aggregate to the finest grain, since the cube expands each input row into four.
    pre_aggregated = (
        rows.filter("fares IS NOT NULL AND expenses IS NOT NULL AND miles > 0")
        .groupBy(mode_label().alias("mode_id"), service.alias("service"))
        .agg(count("*").alias("row_count"), *sums)
    )
    cube = pre_aggregated.cube("mode_id", "service").agg(
        F.sum("row_count").alias("row_count"), *sums
    )
    return cube.fillna("ALL", ["mode_id", "service"]).withColumns(
        {
            "fare_per_mile": safe_ratio("fares", "miles"),
            "cost_per_mile": safe_ratio("expenses", "miles"),
        }
    )


def rank_by_cost_per_mile(master: DataFrame) -> DataFrame:
    """Rank agencies by cost per passenger mile within each mode."""
    rows = with_fiscal_measures(
        get_agency_rows(master).filter("mode_code IS NOT NULL"), "expenses", "miles"
    )
    costs = checkpoint(
        rows.filter("expenses > 0 AND miles > 0")
        .groupBy("agency_id", "mode_code")
        .agg(safe_ratio(F.sum("expenses"), F.sum("miles")).alias("cost_per_mile"))
    )
    rank_keys = ["mode_code", "cost_per_mile"]
    running_counts = with_running_totals(
        costs.groupBy(*rank_keys).count(),
        ["mode_code"],
        ["cost_per_mile"],
        reached=col("count"),
    )
    ranks = running_counts.selectExpr(
        *rank_keys, "reached_total AS peers", "reached - count + 1 AS cost_rank"
    )
    percentile = coalesce(safe_ratio(col("cost_rank") - 1, col("peers") - 1), lit(0.0))
    return lookup_join(costs, ranks, rank_keys).select(
        *costs.columns, "peers", "cost_rank", percentile.alias("percentile")
    )


def build_scorecards(master: DataFrame) -> DataFrame:
    """Build a human-readable row per agency with its name, type, fares, expenses and cost recovery ratio.

    Only rows with both amounts are included, so the ratio's numerator and denominator cover the same rows.
    """
    rows = with_fiscal_measures(get_agency_rows(master), "fares", "expenses").dropna(
        subset=["fares", "expenses"]
    )
    totals = rows.groupBy("agency_id").agg(
        _sum_amount("fares"), _sum_amount("expenses")
    )
    agency_attributes = agencies(master).join(
        get_most_frequent_org_types(master), "agency_id", "left"
    )
    return agency_attributes.join(totals, "agency_id", "left").select(
        "agency_id",
        "agency",
        "org_type",
        format_currency("fares").alias("fares"),
        format_currency("expenses").alias("expenses"),
        safe_ratio("fares", "expenses").alias("cost_recovery_ratio"),
    )


def compute_subsidies(master: DataFrame) -> DataFrame:
    """Compute each agency's subsidy (expenses minus fares) and subsidy per rider for the fiscal year.

    Subsidy and riders are aggregated in a single pass over the master to avoid double counting from join fan-out.
    """
    riders = MonthlyRiders(
        with_fiscal_measures(get_agency_rows(master), "fares", "expenses"), *FISCAL_YEAR
    )
    subsidy = col("expenses") - col("fares")
    totals = riders.rows.groupBy("agency_id").agg(
        count(subsidy).alias("cost_rows"),
        F.sum(subsidy).alias("subsidy"),
        F.sum(when(riders.row_count() > 0, riders.row_sum())).alias("riders"),
    )
    return totals.withColumn(
        "subsidy_per_rider", when(col("riders") > 0, safe_ratio("subsidy", "riders"))
    )


def compute_expense_concentration(master: DataFrame) -> DataFrame:
    """Rank agencies by descending expenses and compute their cumulative share of total spending."""
    rows = with_fiscal_measures(get_agency_rows(master), "expenses").filter(
        "expenses > 0"
    )
    totals = rows.groupBy("agency_id").agg(_sum_amount("expenses"))
    order_by = [desc("expenses"), asc("agency_id")]
    return with_running_totals(
        totals, [], order_by, position=lit(1), spent=col("expenses")
    ).select(
        "agency_id",
        "expenses",
        "position",
        col("spent").cast("decimal(34,2)").alias("cumulative_expenses"),
        safe_ratio("spent", "spent_total").alias("cumulative_share"),
    )
