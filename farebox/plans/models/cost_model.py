"""Log-log regression of operating expenses on passenger miles and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, ln, sqrt, var_pop, when

from farebox.plans.warehouse.master import with_fiscal_measures
from farebox.plans.warehouse.riders import FISCAL_YEAR, MonthlyRiders

# Treat regressors as collinear if their squared correlation is this close to 1, allowing for floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_cost_elasticities(master_df: DataFrame, min_rows: int) -> DataFrame:
    """Fit an OLS regression of ln(expenses) on ln(miles) and ln(trips) for each mode.

    Estimates are null if there is no unique solution. The closed-form solution needs only means and
    covariances, so all modes are fitted in a single aggregation.
    """
    riders = MonthlyRiders(
        with_fiscal_measures(
            master_df.filter("mode_code IS NOT NULL"), "expenses", "miles"
        ),
        *FISCAL_YEAR,
    )
    train_df = riders.rows.withColumn("trips", riders.row_sum()).filter(
        "expenses > 0 AND miles > 0 AND trips > 0"
    )
    log_cost = ln("expenses")
    log_miles = ln("miles")
    log_trips = ln("trips")
    var_miles = var_pop(log_miles)
    var_trips = var_pop(log_trips)
    cov_miles_trips = covar_pop(log_miles, log_trips)
    cov_cost_miles = covar_pop(log_cost, log_miles)
    cov_cost_trips = covar_pop(log_cost, log_trips)

    determinant = var_miles * var_trips - cov_miles_trips * cov_miles_trips
    # Detect constant regressors with min/max, since their computed variance may not be exactly zero.
    both_vary = (F.min(log_miles) < F.max(log_miles)) & (
        F.min(log_trips) < F.max(log_trips)
    )
    divisor = when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_trips),
        determinant,
    )
    miles_coef = (
        cov_cost_miles * var_trips - cov_cost_trips * cov_miles_trips
    ) / divisor
    trips_coef = (
        cov_cost_trips * var_miles - cov_cost_miles * cov_miles_trips
    ) / divisor
    estimates_df = train_df.groupBy("mode_code").agg(
        count("*").alias("row_count"),
        (
            avg(log_cost) - miles_coef * avg(log_miles) - trips_coef * avg(log_trips)
        ).alias("intercept"),
        miles_coef.alias("miles_coef"),
        trips_coef.alias("trips_coef"),
        sqrt(
            F.abs(
                var_pop(log_cost)
                - miles_coef * cov_cost_miles
                - trips_coef * cov_cost_trips
            )
        ).alias("rmse"),
    )
    return estimates_df.filter(col("row_count") >= min_rows)
