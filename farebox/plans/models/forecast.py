"""Forecast each agency's monthly ridership one year ahead.

A seasonal naive forecast repeats last year's noise and data entry errors, and ignores growth. This model
works in log space: it shifts earlier years to last year's level, takes each month's median across years,
and adds a damped trend based on year-over-year growth in the last six months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    get,
    lit,
    ln,
    posexplode,
    zip_with,
)

from farebox.functions.arrays import array_count, array_median
from farebox.operators.columns import evaluate_once
from farebox.plans.warehouse.master import get_agency_rows
from farebox.plans.warehouse.riders import MonthlyRiders

HISTORY_YEARS = 3
GROWTH_DAMPING = 0.5


def forecast_year(master_df: DataFrame, year: int) -> DataFrame:
    """Return a monthly ``forecast`` for each agency with a complete prior year, using only data before ``year``.

    The result includes prior-year ridership as the ``baseline`` and, where available, the ``actual`` ridership.
    """
    riders = MonthlyRiders(
        get_agency_rows(master_df), (year - HISTORY_YEARS, 1), (year, 12)
    )
    years = {
        "actual": year,
        **{f"back_{lag}": year - lag for lag in range(1, HISTORY_YEARS + 1)},
    }
    agencies_df = riders.named_years(["agency_id"], years).filter(
        array_count("back_1") == 12
    )

    def compute_log_ratios(lag: int) -> Column:
        return zip_with(
            "back_1", f"back_{lag}", lambda recent, earlier: ln(recent) - ln(earlier)
        )

    lags = range(1, HISTORY_YEARS + 1)
    fitted_df = evaluate_once(
        agencies_df,
        lifts=array(*[array_median(compute_log_ratios(lag)) for lag in lags]),
        growth=coalesce(array_median(F.slice(compute_log_ratios(2), 7, 6)), lit(0.0)),
    )
    monthly_df = fitted_df.select("*", posexplode("back_1").alias("slot", "baseline"))
    adjusted_logs = array(
        *[ln(get(f"back_{lag}", "slot")) + get("lifts", lag - 1) for lag in lags]
    )
    forecast = exp(array_median(adjusted_logs) + GROWTH_DAMPING * col("growth"))
    return monthly_df.select(
        "agency_id",
        (col("slot") + 1).alias("month"),
        coalesce(forecast, lit(0.0)).alias("forecast"),
        "baseline",
        get("actual", "slot").alias("actual"),
    )
