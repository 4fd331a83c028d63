"""Report jobs that run on the curated master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.reports import costs, series, totals
from farebox.plans.warehouse.master import MASTER_TABLE
from farebox.sources.tables import read_for_parsing, read_table


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum riders by year, state and mode, with subtotals and a grand total."""
    return totals.rollup(read_for_parsing(spark, data_dir, MASTER_TABLE))


def ridership_by_org_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual riders by organization type and headquarters state."""
    return totals.sum_riders_by_org_type(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def top_agencies_per_state(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the top agencies by ridership in each state and year, with their share of the state total."""
    return totals.rank_top_agencies(
        read_for_parsing(spark, data_dir, MASTER_TABLE), count
    )


def riders_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's annual riders per capita and per square mile of its service area."""
    return totals.compute_riders_per_capita(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def approx_ridership_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of monthly service ridership for each mode and year."""
    return totals.estimate_quantiles(read_for_parsing(spark, data_dir, MASTER_TABLE))


def seasonal_index_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal ridership index for each mode and calendar month."""
    return totals.compute_seasonal_index(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def ridership_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's monthly riders with the same month a year earlier."""
    return series.compute_year_over_year(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def rolling_annual_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's trailing twelve-month and year-to-date riders for every reported month."""
    return series.compute_rolling_annual_totals(
        read_for_parsing(spark, data_dir, MASTER_TABLE)
    )


def ridership_recovery(
    spark: SparkSession, data_dir: str, base_year: int = 2019, recovered_at: float = 0.9
) -> DataFrame:
    """Find each agency's ridership trough relative to a base year, and the month it recovered."""
    return series.compute_ridership_recovery(
        read_for_parsing(spark, data_dir, MASTER_TABLE), base_year, recovered_at
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each service's monthly reporting."""
    return series.find_reporting_gaps(read_for_parsing(spark, data_dir, MASTER_TABLE))


def interpolate_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each service's monthly series by linear interpolation."""
    return series.interpolated(read_for_parsing(spark, data_dir, MASTER_TABLE))


def ridership_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Flag monthly counts far from the service's median for that year, such as data entry errors."""
    return series.find_outliers(
        read_for_parsing(spark, data_dir, MASTER_TABLE), threshold
    )


def cost_recovery_by_org_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of operating cost recovered from fares across organization types."""
    return costs.compute_cost_recovery_by_org_type(
        read_table(spark, data_dir, MASTER_TABLE)
    )


def cost_cube_by_mode_and_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and fares per passenger mile by mode and service type, with subtotals and a grand total."""
    return costs.build_cost_cube(read_for_parsing(spark, data_dir, MASTER_TABLE))


def cost_per_mile_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each agency's cost per passenger mile among all agencies that operate the same mode."""
    return costs.rank_by_cost_per_mile(read_table(spark, data_dir, MASTER_TABLE))


def agency_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agency's name, formatted fare and expense totals, and cost recovery ratio."""
    return costs.build_scorecards(read_table(spark, data_dir, MASTER_TABLE))


def subsidy_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's operating subsidy per rider for the fiscal year."""
    return costs.compute_subsidies(read_for_parsing(spark, data_dir, MASTER_TABLE))


def expense_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all agencies by operating expenses, with their cumulative share of total spending."""
    return costs.compute_expense_concentration(
        read_table(spark, data_dir, MASTER_TABLE)
    )
