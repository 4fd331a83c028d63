"""Merge a new master into the existing dimension tables. All merges are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farebox.operators.joins import find_rows_to_insert, lookup_join, update_from
from farebox.operators.ordering import with_row_numbers
from farebox.operators.survivors import most_frequent
from farebox.plans.warehouse.master import get_agency_rows


def with_new_org_types(existing: DataFrame, master: DataFrame) -> DataFrame:
    """Append the master's new organization types, assigning IDs in name order after the current maximum."""
    names = (
        master.selectExpr("organization_type AS org_type")
        .filter("org_type IS NOT NULL")
        .distinct()
    )
    new_types = with_row_numbers(
        find_rows_to_insert(existing, names, ["org_type"]), ["org_type"], "place"
    )
    max_id = coalesce(existing.agg(F.max("org_type_id")).scalar(), lit(0))
    return existing.unionByName(
        new_types.select("org_type", (max_id + col("place")).alias("org_type_id"))
    )


def with_majority_org_types(
    agencies: DataFrame, org_types: DataFrame, master: DataFrame
) -> DataFrame:
    """Update each agency to the most frequent known type in its master rows, breaking ties by lowest ID.

    An agency with no such rows is not ``matched`` and keeps its ``prior_org_type_id``.
    """
    agency_types = get_agency_rows(master).selectExpr(
        "agency_id", "organization_type AS org_type"
    )
    majority_types = most_frequent(
        lookup_join(agency_types, org_types, ["org_type"]), ["agency_id"], "org_type_id"
    )
    with_prior_type = agencies.withColumn("prior_org_type_id", col("org_type_id"))
    return update_from(with_prior_type, majority_types.drop("freq"), ["agency_id"])
