"""K-means clustering of agencies into four peer groups with similar seasonality.

Clusters are initialized from the calendar quarter of each agency's peak month, so the result is
reproducible and never worse than that baseline. MLlib's k-means does not support custom initialization.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    desc,
    expr,
    get,
    lit,
    ln,
    struct,
    transform,
    when,
    zip_with,
)

from farebox.functions.arrays import array_mean, constant_array
from farebox.operators.columns import evaluate_once
from farebox.operators.survivors import first_per_key
from farebox.plans.warehouse.master import get_agency_rows
from farebox.plans.warehouse.riders import MonthlyRiders
from farebox.sinks.scratch import materialize

NUM_CLUSTERS = 4
# Stop iterating once at most this fraction of agencies would be reassigned.
CONVERGENCE_THRESHOLD = 0.002

_Centers = Mapping[int, Sequence[float]]


def build_seasonal_profiles(master_df: DataFrame) -> DataFrame:
    """Return each agency's demeaned log ridership for its latest year with twelve positive monthly totals."""
    yearly_df = MonthlyRiders(get_agency_rows(master_df)).year_series(["agency_id"])
    complete_years_df = yearly_df.filter(
        " AND ".join(f"totals[{i}] > 0" for i in range(12))
    )
    log_totals = transform("totals", ln)
    latest_df = evaluate_once(
        first_per_key(complete_years_df, ["agency_id"], [desc("year")]),
        level=array_mean(log_totals),
    )
    return latest_df.select(
        "agency_id",
        col("year").alias("profile_year"),
        array_position("totals", array_max("totals")).cast("int").alias("peak_month"),
        transform(log_totals, lambda value: value - col("level")).alias("profile"),
    )


def assign_peer_clusters(master_df: DataFrame) -> DataFrame:
    """Return each agency's ``cluster`` and the squared ``distance`` from its profile to the cluster center."""
    profiles_df = materialize(build_seasonal_profiles(master_df))
    assignment = expr("int((peak_month - 1) DIV 3)")
    centers, _ = _update_centers(profiles_df, assignment, assignment)
    while centers:
        next_assignment = _nearest_cluster(_reseed_empty_cluster(profiles_df, centers))
        next_centers, reassigned_fraction = _update_centers(
            profiles_df, next_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD:
            break
        assignment = next_assignment
        centers = next_centers
    distance = get(_squared_distances(centers), assignment)
    return profiles_df.withColumns({"cluster": assignment, "distance": distance}).drop(
        "profile"
    )


def _squared_distances(centers: _Centers) -> Column:
    """Return the squared Euclidean distance from the profile to each cluster center; null for empty clusters."""

    def compute_squared_distance(center: Column) -> Column:
        squared_diffs = zip_with(
            "profile", center, lambda value, mean: (value - mean) * (value - mean)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        constant_array(map(centers.get, range(NUM_CLUSTERS)), "array<double>"),
        compute_squared_distance,
    )


def _nearest_cluster(centers: _Centers) -> Column:
    """Return the ID of the cluster whose center is nearest to the profile."""
    candidates = transform(
        _squared_distances(centers),
        lambda distance, cluster: when(
            distance.isNotNull(), struct(distance, cluster.alias("id"))
        ),
    )
    return array_min(candidates)["id"]


def _update_centers(
    profiles_df: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[_Centers, float]:
    """Return the recomputed cluster centers and the fraction of agencies that were reassigned."""
    cluster_stats = (
        evaluate_once(profiles_df, cluster=assignment, earlier=previous_assignment)
        .groupBy("cluster")
        .agg(
            expr(
                f"array({', '.join(f'avg(profile[{i}])' for i in range(12))}) AS center"
            ),
            expr("count_if(cluster != earlier) AS moved"),
            expr("count(*) AS size"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.size for row in cluster_stats), 1
    )
    return {row.cluster: row.center for row in cluster_stats}, reassigned_fraction


def _reseed_empty_cluster(profiles_df: DataFrame, centers: _Centers) -> _Centers:
    """Reseed the first empty cluster, if any, with the profile farthest from its nearest center."""
    empty_clusters = [
        cluster for cluster in range(NUM_CLUSTERS) if cluster not in centers
    ]
    if not empty_clusters:
        return centers
    distances_df = profiles_df.withColumn("gap", array_min(_squared_distances(centers)))
    farthest = (
        distances_df.filter("gap > 1e-12").orderBy(desc("gap"), "agency_id").first()
    )
    return {**centers, empty_clusters[0]: farthest.profile} if farthest else centers
