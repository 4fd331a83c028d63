"""Annual ridership by state, mode, agency and organization type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from farebox.functions.numbers import parse_numeric_or_null, safe_ratio
from farebox.operators.survivors import top_per_key
from farebox.plans.warehouse import dimensions
from farebox.plans.warehouse.facts import unpivot_ridership
from farebox.plans.warehouse.master import (
    agency_key,
    calendar_columns,
    get_agency_rows,
    mode_label,
    state_label,
)
from farebox.plans.warehouse.riders import MonthlyRiders

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def rollup(master: DataFrame) -> DataFrame:
    """Sum riders by year, state and mode (``level`` 0), by year and state (1), by year (2) and overall (3)."""
    labelled = master.withColumns(
        {
            "state": state_label(),
            "mode_id": mode_label(),
            "agency_id": agency_key(master),
        }
    )
    annual_riders = MonthlyRiders(labelled).by_year(["state", "mode_id", "agency_id"])
    totals = annual_riders.rollup("year", "state", "mode_id").agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("riders").alias("riders"),
        F.sum("cells").alias("cells"),
        count_distinct("agency_id").alias("agencies"),
    )
    return totals.select(
        "level", "year", "state", "mode_id", "riders", "cells", "agencies"
    )


def sum_riders_by_org_type(master: DataFrame) -> DataFrame:
    """Sum annual riders by each agency's most frequent organization type and its headquarters state."""
    agency_states = dimensions.agencies(master).select(
        "agency_id", state_label("state").alias("state")
    )
    agency_attributes = agency_states.join(
        dimensions.get_most_frequent_org_types(master), "agency_id", "left"
    )
    annual_riders = MonthlyRiders(get_agency_rows(master)).by_year(["agency_id"])
    grouped = annual_riders.join(agency_attributes, "agency_id").groupBy(
        "org_type", "state", "year"
    )
    return grouped.agg(F.sum("riders").alias("riders"), count("*").alias("agencies"))


def rank_top_agencies(master: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` agencies by ridership in each state and year, with their share of the state total."""
    keys = ["state", "year"]
    annual_riders = MonthlyRiders(
        get_agency_rows(master).withColumn("state", state_label())
    ).by_year(["state", "agency_id"])
    top_agencies = top_per_key(
        annual_riders, keys, [desc("riders"), "agency_id"], top_n, "position"
    )
    state_totals = annual_riders.groupBy(*keys).agg(F.sum("riders").alias("total"))
    share = safe_ratio("riders", "total").alias("share")
    return top_agencies.join(state_totals, keys).select(
        *keys, "position", "agency_id", "riders", share
    )


def compute_riders_per_capita(master: DataFrame) -> DataFrame:
    """Compute annual riders per capita and per square mile, using each agency's maximum population and area."""

    def max_if_positive(numeric_text: Column) -> Column:
        max_value = F.max(parse_numeric_or_null(numeric_text, "double"))
        return when(max_value > 0, max_value)

    sq_miles, population = map(
        max_if_positive, dimensions.stripped_service_area(master)
    )
    annual_riders = MonthlyRiders(get_agency_rows(master)).by_year(
        ["agency_id"], population=population, sq_miles=sq_miles
    )
    return annual_riders.drop("cells").withColumns(
        {
            "riders_per_capita": safe_ratio("riders", "population"),
            "riders_per_sq_mile": safe_ratio("riders", "sq_miles"),
        }
    )


def estimate_quantiles(master: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of monthly rider counts for each mode and year."""
    monthly_riders = unpivot_ridership(
        master, calendar_columns(master), ["mode_code"]
    ).filter("rider IS NOT NULL")
    # Unlike ``percentile_approx``, the sketch does not round large counts to doubles.
    sketches = monthly_riders.groupBy("mode_code", "year").agg(
        count("*").alias("cells"),
        kll_sketch_agg_bigint("rider", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def compute_seasonal_index(master: DataFrame) -> DataFrame:
    """Divide each calendar month's riders by the mode's monthly average, using only each row's complete years."""
    row_years = MonthlyRiders(master.filter("mode_code IS NOT NULL")).row_years(
        ["mode_code"]
    )
    complete_years = row_years.filter(
        " AND ".join(f"totals[{i}] IS NOT NULL" for i in range(12))
    )
    mode_totals = complete_years.groupBy("mode_code").agg(
        count("*").alias("row_years"),
        array(*[expr(f"sum(totals[{i}])") for i in range(12)]).alias("sums"),
    )
    monthly_totals = mode_totals.select(
        "mode_code", "row_years", posexplode("sums").alias("slot", "riders")
    )
    seasonal_index = safe_ratio(
        col("riders") * 12.0, F.sum("riders").over(Window.partitionBy("mode_code"))
    )
    return monthly_totals.select(
        "mode_code",
        (col("slot") + 1).alias("month"),
        "row_years",
        "riders",
        seasonal_index.alias("seasonal_index"),
    )
