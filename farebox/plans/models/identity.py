"""Entity resolution for agencies that appear under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullif

from farebox.functions.numbers import to_int_key
from farebox.functions.text import normalize_text
from farebox.operators.columns import require_columns
from farebox.operators.graph import connected_components, find_roots
from farebox.operators.joins import lookup_join
from farebox.operators.similarity import link_within_two_edits
from farebox.plans.warehouse.master import get_agency_rows
from farebox.sinks.scratch import materialize


def resolve_root_agency_ids(master_df: DataFrame) -> DataFrame:
    """Resolve each agency's chain of prior IDs to its root ID, or null if the chain contains a cycle."""
    require_columns(master_df, ["prior_ntd_id"], "The master")
    prior_id = to_int_key(col("prior_ntd_id"), dict(master_df.dtypes)["prior_ntd_id"])
    parent_id = nullif(prior_id, col("agency_id"))
    nodes_df = (
        get_agency_rows(master_df)
        .groupBy(col("agency_id").alias("node"))
        .agg(F.min(parent_id).alias("parent"))
    )
    return nodes_df.join(
        find_roots(nodes_df.filter("parent IS NOT NULL")), "node", "left"
    ).selectExpr(
        "node AS agency_id",
        "if(parent IS NULL, node, root) AS origin_id",
        "int(if(parent IS NULL, 0, hops)) AS hops",
        "parent IS NOT NULL AND root IS NULL AS cyclic",
    )


def find_duplicate_clusters(master_df: DataFrame) -> DataFrame:
    """Group agency IDs into connected components, linking names within edit distance 2 in the same city and state."""
    agency_rows_df = get_agency_rows(master_df)
    match_key = ["city", "state", "text"]
    normalized_df = materialize(
        agency_rows_df.select("agency_id", "hq_city", "hq_state", "agency")
        .distinct()
        .select("agency_id", *map(normalize_text, ("hq_city", "hq_state", "agency")))
        .toDF("agency_id", *match_key)
        .filter("city != '' AND state != '' AND text != ''")
    )
    # Link exact matches to their lowest ID, which represents the match key during fuzzy matching.
    canonical_df = normalized_df.groupBy(*match_key).agg(F.min("agency_id").alias("id"))
    exact_edges_df = (
        lookup_join(normalized_df, canonical_df, match_key)
        .select("agency_id", "id")
        .toDF("left", "right")
    )
    components_df = connected_components(
        exact_edges_df.unionByName(
            link_within_two_edits(canonical_df, ["city", "state"])
        )
    )

    agencies_df = (
        agency_rows_df.select("agency_id")
        .distinct()
        .join(components_df, col("agency_id") == col("node"), "left")
    )
    clustered_df = agencies_df.selectExpr(
        "agency_id", "coalesce(component, agency_id) AS cluster_id"
    )
    duplicate_counts_df = components_df.groupBy(
        col("component").alias("cluster_id")
    ).count()
    joined_df = lookup_join(clustered_df, duplicate_counts_df, ["cluster_id"], "left")
    return joined_df.selectExpr(
        "agency_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
