"""Reconciliation checks for ridership totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, least, struct, when

from farebox.operators.columns import require_columns
from farebox.plans.feed.records import agency_month_totals
from farebox.plans.warehouse.facts import LOOKUP_KEY
from farebox.plans.warehouse.master import RIDERS_FORMAT, SERVICE_KEY, get_agency_rows
from farebox.plans.warehouse.riders import MonthlyRiders
from farebox.sinks.scratch import checkpoint


def find_annual_total_mismatches(master_df: DataFrame, year: int) -> DataFrame:
    """Return the rows where ``total_<year>`` differs from the sum of that year's month columns."""
    total_column = f"total_{year}"
    require_columns(master_df, [total_column], "The master")
    riders = MonthlyRiders(master_df, (year, 1), (year, 12))
    totals_df = riders.rows.select(
        *SERVICE_KEY,
        RIDERS_FORMAT.parse(
            col(total_column), dict(master_df.dtypes)[total_column]
        ).alias("stated_total"),
        riders.row_sum().alias("month_sum"),
        riders.row_count().alias("months_present"),
    )
    return totals_df.filter("stated_total != month_sum").selectExpr(
        "*", "stated_total - month_sum AS difference"
    )


def compare_feed_with_master(master_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Compare each agency's monthly ridership in the master and the feed for the months present in both."""
    feed_totals_df = checkpoint(
        agency_month_totals(feed_df).withColumnRenamed("riders", "feed_riders")
    )
    # Read and parse only the master columns within the feed's date range.
    period = struct("year", "month")
    start, end = feed_totals_df.agg(F.min(period), F.max(period)).first()
    master_totals_df = MonthlyRiders(
        get_agency_rows(master_df), start or (0, 0), end or (0, 0)
    ).by_month(["agency_id"])
    joined_df = checkpoint(
        master_totals_df.withColumnRenamed("riders", "master_riders").join(
            feed_totals_df, list(LOOKUP_KEY), "full"
        )
    )

    coverage_df = joined_df.groupBy("year", "month").agg(
        least(count("master_riders"), count("feed_riders")).alias("n")
    )
    # Safe to broadcast: there is at most one overlapping month per master column.
    overlap_df = joined_df.join(
        broadcast(coverage_df.filter("n > 0")), ["year", "month"], "left_semi"
    )
    difference = col("feed_riders") - col("master_riders")
    match_status = (
        when(isnull("feed_riders"), "master_only")
        .when(isnull("master_riders"), "feed_only")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return overlap_df.select(
        *LOOKUP_KEY,
        "master_riders",
        "feed_riders",
        difference.alias("difference"),
        match_status.alias("verdict"),
    )
