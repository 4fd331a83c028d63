"""Build the five dimension tables. Ties are broken deterministically, regardless of input row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, raise_error, row_number

from farebox.functions.numbers import (
    DECIMAL_CHARS,
    parse_numeric_or_null,
    to_plain_text,
)
from farebox.functions.text import (
    blank_to_null,
    keep_chars,
    label_by_pattern,
    prefix_code,
)
from farebox.operators.columns import add_column_if_missing
from farebox.operators.joins import update_from
from farebox.operators.ordering import nulls_last, with_row_numbers
from farebox.operators.survivors import first_per_key, most_frequent
from farebox.plans.warehouse.master import get_agency_rows, status_priority

# Published labels for mode ids and type-of-service suffixes, keyed by LIKE pattern. The leading space
# and the mix of em and en dashes are part of the published text.
MODE_DESCRIPTIONS = {
    "B": "all surface transportation modes, including Demand Response mode",
    "F": " includes only Ferryboat mode",
    "R": "includes all modes that run along rails, as well as Aerial Tramway",
}
SERVICE_NAMES = {
    "%DO": "Directly Operated (DO)",
    "%PT": "Purchased Transportation — General (PT)",
    "%TX": "Purchased Transportation – Taxi (TX)",
    "%TN": "Purchased Transportation — Transportation Network Company (TN)",
}

MAX_ORG_TYPES = 2**15 - 1


def agencies(master: DataFrame) -> DataFrame:
    """Deduplicate to one row per agency, preferring active services and breaking ties by name, city and state."""
    rows = get_agency_rows(master).select(
        "agency_id",
        "agency",
        col("hq_city").alias("city"),
        col("hq_state").alias("state"),
        status_priority().alias("priority"),
    )
    return first_per_key(
        rows, ["agency_id"], nulls_last("priority", "agency", "city", "state")
    ).drop("priority")


def org_types(master: DataFrame) -> DataFrame:
    """Assign surrogate keys to the distinct organization types in name order, failing on smallint overflow."""
    org_types = (
        master.select(col("organization_type").alias("org_type"))
        .filter("org_type IS NOT NULL")
        .distinct()
    )
    # The limit bounds the single-partition window; one extra row is enough to trigger the overflow error.
    limited_types = org_types.orderBy("org_type").limit(MAX_ORG_TYPES + 1)
    org_type_id = row_number().over(Window.orderBy("org_type")).try_cast("smallint")
    overflow_error = raise_error(f"More than {MAX_ORG_TYPES} organization types")
    return limited_types.select(
        coalesce(org_type_id, overflow_error).alias("org_type_id"), "org_type"
    )


def get_most_frequent_org_types(master: DataFrame) -> DataFrame:
    """Return each agency's most frequent ``org_type`` across all its rows, with its count as ``freq``."""
    rows = get_agency_rows(master).select(
        "agency_id", col("organization_type").alias("org_type")
    )
    return most_frequent(rows, ["agency_id"], "org_type")


def assign_org_type_ids(
    agency_dim: DataFrame, agency_org_types: DataFrame, org_type_dim: DataFrame
) -> DataFrame:
    """Set ``org_type_id`` on the agency dimension, adding the column if it is missing."""
    # Safe to broadcast: smallint ids bound the size of the dimension.
    updates = agency_org_types.join(broadcast(org_type_dim), "org_type").select(
        "agency_id", "org_type_id"
    )
    target_dim = add_column_if_missing(agency_dim, "org_type_id", "smallint")
    return update_from(target_dim, updates, ["agency_id"]).drop("matched")


def build_mode_dim(master: DataFrame) -> DataFrame:
    """Build the mode dimension, keyed by mode group initial, with a description and the name that sorts first."""
    names = (
        master.select(col("three_mode").cast("string").alias("mode_name"))
        .filter("mode_name != ''")
        .distinct()
    )
    modes = first_per_key(
        names.select(prefix_code("mode_name").alias("mode_id"), "*"),
        ["mode_id"],
        ["mode_name"],
    )
    return modes.withColumn(
        "mode_desc", label_by_pattern(col("mode_id"), MODE_DESCRIPTIONS)
    )


def build_service_type_dim(master: DataFrame) -> DataFrame:
    """Build the service type dimension from the distinct type-of-service codes, labeled by suffix."""
    codes = (
        master.filter("tos IS NOT NULL")
        .select(col("tos").cast("string").alias("tos_id"))
        .distinct()
    )
    return codes.withColumn("tos_name", label_by_pattern(col("tos_id"), SERVICE_NAMES))


def stripped_service_area(master: DataFrame) -> list[Column]:
    """Return service area size and population as ``miles_raw`` and ``pop_raw``, with formatting stripped."""
    types = dict(master.dtypes)
    return [
        keep_chars(to_plain_text(col(name), types[name]), DECIMAL_CHARS).alias(alias)
        for name, alias in (
            ("service_area_sq_miles", "miles_raw"),
            ("service_area_population", "pop_raw"),
        )
    ]


def build_location_dim(cleaned_master: DataFrame) -> DataFrame:
    """Build the location dimension from distinct locations and service areas, with ids 1..N ordered by city.

    Rows are deduplicated before numeric parsing, so ``10`` and ``10.0`` remain separate locations.
    """
    locations = cleaned_master.select(
        blank_to_null("hq_city").alias("city"),
        blank_to_null("hq_state").alias("state"),
        *stripped_service_area(cleaned_master),
    )
    parsed = locations.distinct().select(
        "city",
        "state",
        parse_numeric_or_null(col("miles_raw")).alias("sa_sq_miles"),
        parse_numeric_or_null(col("pop_raw")).alias("sa_population"),
    )
    with_ids = with_row_numbers(parsed, nulls_last(*parsed.columns), "location_id")
    return with_ids.select("location_id", *parsed.columns)
