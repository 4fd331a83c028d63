"""Monthly time series reports for individual agencies and services.

Window functions here run over monthly aggregates, so each window partition has at most one row per month
column, regardless of how many rows the agency has in the master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lag,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from farebox.functions.arrays import array_count, array_median
from farebox.functions.numbers import safe_ratio
from farebox.functions.periods import month_from_index, year_from_index, month_start
from farebox.operators.columns import evaluate_once
from farebox.plans.warehouse.master import (
    SERVICE_KEY,
    get_agency_rows,
    get_service_rows,
)
from farebox.plans.warehouse.riders import MonthlyRiders


def compute_year_over_year(master: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each agency's monthly ridership."""
    totals = (
        MonthlyRiders(get_agency_rows(master)).by_month(["agency_id"]).drop("period")
    )
    month_window = Window.partitionBy("agency_id", "month").orderBy("year")
    lagged_riders = when(
        lag("year").over(month_window) == col("year") - 1,
        lag("riders").over(month_window),
    )
    prior_riders = col("prior_riders")
    growth = when(
        prior_riders > 0,
        safe_ratio(col("riders").cast("double") - prior_riders, prior_riders),
    )
    return totals.withColumn("prior_riders", lagged_riders).withColumn("growth", growth)


def compute_rolling_annual_totals(master: DataFrame) -> DataFrame:
    """Compute each agency's ridership for the trailing twelve calendar months and the year to date."""
    agency_window = Window.partitionBy("agency_id").orderBy("period")
    trailing_window = agency_window.rangeBetween(-11, 0)
    ytd_window = Window.partitionBy("agency_id", "year").orderBy("period")
    rolling_cols = {
        "trailing_riders": F.sum("riders").over(trailing_window),
        "trailing_months": count("*").over(trailing_window).cast("int"),
        "year_to_date": F.sum("riders").over(ytd_window),
    }
    return (
        MonthlyRiders(get_agency_rows(master))
        .by_month(["agency_id"])
        .withColumns(rolling_cols)
        .drop("period")
    )


def compute_ridership_recovery(
    master: DataFrame, base_year: int, recovery_threshold: float
) -> DataFrame:
    """Find each agency's ridership trough and recovery month, relative to the same months of ``base_year``."""
    totals = MonthlyRiders(get_agency_rows(master), first=(base_year, 1)).by_month(
        ["agency_id"]
    )
    year = col("year")
    baseline = F.max(when(year == base_year, col("riders"))).over(
        Window.partitionBy("agency_id", "month")
    )
    ratios = (
        totals.withColumn("base", baseline)
        .filter((year > base_year) & (col("base") > 0))
        .select("agency_id", "period", safe_ratio("riders", "base").alias("ratio"))
    )
    series = ratios.groupBy("agency_id").agg(
        collect_list(struct("ratio", "period")).alias("months")
    )
    troughs = evaluate_once(series, trough=array_min("months"))
    recovered_months = F.filter(
        "months",
        lambda month: (month.period > col("trough.period"))
        & (month.ratio >= recovery_threshold),
    )
    return troughs.select(
        "agency_id",
        month_start(col("trough.period")).alias("trough_month"),
        col("trough.ratio").alias("trough_ratio"),
        month_start(array_min(recovered_months.period)).alias("recovered_month"),
        array_max(arrays_zip("months.period", "months.ratio")).ratio.alias(
            "latest_ratio"
        ),
    )


def _pair_with_next_reported_month(master: DataFrame) -> DataFrame:
    """Return each service's monthly totals with its next total (``next_riders``) and months until it (``step``).

    The next reported month is looked up in the service's array. A window function would sort one row per service
    and month in tasks sized for one row per service.
    """

    def pair_with_next(month: Column, index: Column) -> Column:
        next_month = get("reported", index + 1)
        return struct(
            month.period.alias("period"),
            month.riders.alias("riders"),
            (next_month.period - month.period).alias("step"),
            next_month.riders.alias("next_riders"),
        )

    services = MonthlyRiders(get_service_rows(master)).reported_series(SERVICE_KEY)
    return services.select(*SERVICE_KEY, inline(transform("reported", pair_with_next)))


def find_reporting_gaps(master: DataFrame) -> DataFrame:
    """Find ranges of missing months between two reported months for each service."""
    period, step = col("period"), col("step")
    months_before_gaps = _pair_with_next_reported_month(master).filter(step > 1)
    return months_before_gaps.select(
        *SERVICE_KEY,
        month_start(period + 1).alias("gap_start"),
        month_start(period + step - 1).alias("gap_end"),
        (step - 1).alias("gap_months"),
    )


def interpolated(master: DataFrame) -> DataFrame:
    """Return each service's monthly series with gaps filled by linear interpolation."""
    step = coalesce("step", lit(1))
    offset = col("ahead")
    riders = col("riders").cast("double")
    months = _pair_with_next_reported_month(master).withColumn(
        "ahead", explode(sequence(lit(0), step - 1))
    )
    interpolated_riders = (
        riders * (step - offset) + col("next_riders").cast("double") * offset
    ) / step
    period = col("period") + offset
    return months.select(
        *SERVICE_KEY,
        year_from_index(period).alias("year"),
        month_from_index(period).alias("month"),
        when(offset > 0, interpolated_riders).otherwise(riders).alias("riders"),
        (offset > 0).alias("estimated"),
    )


def find_outliers(
    master: DataFrame, threshold: float, min_months: int = 6
) -> DataFrame:
    """Find months more than ``threshold`` median absolute deviations from the service's median for that year."""
    years = (
        MonthlyRiders(get_service_rows(master))
        .year_series(SERVICE_KEY)
        .filter(array_count("totals") >= min_months)
    )
    median, mad = col("median_riders"), col("mad")
    years = evaluate_once(years, median_riders=array_median("totals"))
    years = evaluate_once(
        years,
        mad=array_median(transform("totals", lambda total: F.abs(total - median))),
    )
    months = years.filter(mad > 0).select(
        "*", posexplode("totals").alias("slot", "riders")
    )
    deviation = col("riders") - median
    outliers = months.filter(F.abs(deviation) > threshold * mad).withColumn(
        "month", col("slot") + 1
    )
    return outliers.select(
        *SERVICE_KEY,
        "year",
        "month",
        "riders",
        median,
        mad,
        (deviation / mad).alias("score"),
    )
