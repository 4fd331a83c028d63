"""Domain-specific data quality checks for the master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from farebox.functions.numbers import MEASURE_PATTERN
from farebox.functions.text import matches_regex
from farebox.operators.columns import evaluate_once, union_all
from farebox.operators.constraints import check_foreign_key
from farebox.operators.joins import lookup_join
from farebox.operators.ordering import with_running_totals
from farebox.operators.reshape import unpivot_matching
from farebox.plans.warehouse.dimensions import stripped_service_area
from farebox.plans.warehouse.master import (
    MONTH_COLUMN,
    RIDERS_FORMAT,
    SERVICE_KEY,
    get_agency_rows,
    get_service_rows,
)


def find_orphaned_keys(
    master_df: DataFrame,
    feed_df: DataFrame,
    agencies_df: DataFrame,
    org_types_df: DataFrame,
) -> DataFrame:
    """Return the orphaned foreign keys in the master, the feed and the agency dimension."""
    orphans_by_table = {
        "curated_master": check_foreign_key(
            get_agency_rows(master_df), "agency_id", agencies_df, "agency_id"
        ),
        "feed_records": check_foreign_key(feed_df, "ntd_id", agencies_df, "agency_id"),
        "stored_agencies": check_foreign_key(
            agencies_df, "org_type_id", org_types_df, "org_type_id"
        ),
    }
    return union_all(
        df.select(lit(table_name).alias("child_table"), "*")
        for table_name, df in orphans_by_table.items()
    )


def find_unparseable_service_areas(master_df: DataFrame) -> DataFrame:
    """Return the rows whose service area or population is non-empty and non-numeric after stripping."""

    def is_unparseable(column_name: str) -> Column:
        return (col(column_name) != "") & ~matches_regex(
            col(column_name), MEASURE_PATTERN
        )

    stripped_df = master_df.select("ntd_id", *stripped_service_area(master_df))
    return stripped_df.filter(is_unparseable("miles_raw") | is_unparseable("pop_raw"))


def compute_month_coverage(master_df: DataFrame) -> DataFrame:
    """Count the valid, zero, null and unparseable values in each month column. Zeros also count as valid."""
    unpivoted_df = unpivot_matching(master_df, [], MONTH_COLUMN)
    parsed_df = evaluate_once(unpivoted_df, riders=RIDERS_FORMAT.parse(col("val")))
    is_unparseable = isnull("riders") & isnotnull("val")
    return parsed_df.groupBy("column_name").agg(
        count("riders").alias("counted_cells"),
        count_if(col("riders") == 0).alias("zero_cells"),
        count_if(isnull("val")).alias("null_cells"),
        count_if(is_unparseable).alias("unusable_cells"),
    )


def compute_org_type_support(master_df: DataFrame) -> DataFrame:
    """Return each row's organization type frequency within its agency, and whether another type is more frequent.

    Rows with a null organization type are excluded.
    """
    non_null_df = get_agency_rows(master_df).filter("organization_type IS NOT NULL")
    services_df = non_null_df.selectExpr(
        "agency_id", "mode_code", "tos", "organization_type AS org_type"
    )
    # Aggregate first so the window runs over one count per type instead of all of an agency's rows.
    agency_window = Window.partitionBy("agency_id")
    frequencies_df = (
        services_df.groupBy("agency_id", "org_type")
        .agg(count("*").alias("freq"))
        .withColumn("agency_rows", F.sum("freq").over(agency_window))
        .withColumn("outvoted", col("freq") < F.max("freq").over(agency_window))
    )
    joined_df = lookup_join(services_df, frequencies_df, ["agency_id", "org_type"])
    return joined_df.select(*services_df.columns, "freq", "agency_rows", "outvoted")


def draw_stratified_sample(
    master_df: DataFrame, sampling_interval: int = 20, seed: int = 42
) -> DataFrame:
    """Sample exactly 1 in ``sampling_interval`` services per mode, rounded up, and add their sampling ``weight``.

    Services are ranked by a seeded hash of their key, so the sample is deterministic.
    """
    services_df = get_service_rows(master_df).select(*SERVICE_KEY).distinct()
    hashed_df = services_df.withColumn("lot", xxhash64(lit(seed), *SERVICE_KEY))
    ranked_df = with_running_totals(
        hashed_df, ["mode_code"], ["lot", "ntd_id", "tos"], place=lit(1)
    )
    stratum_size = col("place_total")
    sample_size = ceil(stratum_size / sampling_interval)
    return ranked_df.filter(col("place") <= sample_size).select(
        *SERVICE_KEY,
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight"),
    )
