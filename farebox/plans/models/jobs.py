"""Jobs that run the models on the curated master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.plans.models import identity
from farebox.plans.models.cost_model import fit_cost_elasticities
from farebox.plans.models.forecast import forecast_year
from farebox.plans.models.org_type import suggest_org_types
from farebox.plans.models.ridership_index import fit_fixed_effects_index
from farebox.plans.models.seasonal_peers import assign_peer_clusters
from farebox.plans.warehouse.master import MASTER_TABLE
from farebox.sources.tables import read_for_parsing, read_table


def trace_agency_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each agency to its original ID to preserve its history across re-registrations."""
    return identity.resolve_root_agency_ids(read_table(spark, data_dir, MASTER_TABLE))


def cluster_duplicate_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate agencies by fuzzy matching names within the same city."""
    return identity.find_duplicate_clusters(read_table(spark, data_dir, MASTER_TABLE))


def fit_ridership_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly ridership index that controls for changes in the set of reporting agencies."""
    return fit_fixed_effects_index(read_for_parsing(spark, data_dir, MASTER_TABLE))


def forecast_agency_ridership(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each agency's ridership for ``year`` from prior years, with actuals for comparison."""
    return forecast_year(read_for_parsing(spark, data_dir, MASTER_TABLE), year)


def fit_operating_cost_model(
    spark: SparkSession, data_dir: str, min_rows: int = 20
) -> DataFrame:
    """Estimate each mode's operating cost elasticities with respect to passenger miles and ridership."""
    return fit_cost_elasticities(
        read_for_parsing(spark, data_dir, MASTER_TABLE), min_rows
    )


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agencies into four peer groups by ridership seasonality."""
    return assign_peer_clusters(read_for_parsing(spark, data_dir, MASTER_TABLE))


def predict_org_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing organization types with a classifier trained on labelled agencies."""
    return suggest_org_types(read_for_parsing(spark, data_dir, MASTER_TABLE))
