"""A master table loaded from spreadsheets has string IDs. All formats of an ID must resolve to the same agency."""

import pytest

from farebox.operators.columns import MissingColumnsError
from farebox.plans.maintenance.master import sort_for_export
from farebox.plans.models.identity import resolve_root_agency_ids
from farebox.plans.quality.audits import find_orphaned_keys
from farebox.plans.quality.reconciliation import find_annual_total_mismatches
from farebox.plans.reports.series import interpolated
from farebox.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture
def master(spark):
    rows = [
        ("007", "10", "100", None),
        ("7.0", "9", None, "300"),
        ("10", "none", None, None),
        ("R7", None, "5", None),
    ]
    base_df = spark.createDataFrame(
        rows, "ntd_id string, prior_ntd_id string, m_1_2024 string, m_3_2024 string"
    )
    constant_columns = (
        "agency",
        "service_status",
        "hq_city",
        "hq_state",
        "mode_code",
        "tos",
    )
    return base_df.selectExpr("*", *[f"'same' AS {name}" for name in constant_columns])


def test_interpolation_merges_equivalent_ids_into_one_series(master):
    series_df = interpolated(master).select("ntd_id", "month", "riders")
    assert_same_rows(series_df.collect(), [(7, 1, 100), (7, 2, 200), (7, 3, 300)])


def test_export_sorts_numerically_and_preserves_id_format(master):
    assert [
        row.ntd_id for row in sort_for_export(master).orderBy("position").collect()
    ] == ["007", "7.0", "10", "R7"]


def test_root_id_resolution_compares_prior_ids_numerically(master):
    assert_same_rows(
        resolve_root_agency_ids(master).select("agency_id", "origin_id").collect(),
        [(7, 9), (10, 10)],
    )


def test_orphan_detection_uses_normalized_keys(spark, master, empty_dir):
    records_df, org_types_df = (
        read_table(spark, empty_dir, name)
        for name in ("feed_records", "stored_org_types")
    )
    agencies_df = spark.createDataFrame(
        [(7, None)], "agency_id bigint, org_type_id bigint"
    )
    assert find_orphaned_keys(
        master, records_df, agencies_df, org_types_df
    ).collect() == [("curated_master", 10, 1)]


def test_error_names_missing_optional_column_required_by_job(master):
    with pytest.raises(MissingColumnsError, match="total_2024"):
        find_annual_total_mismatches(master, 2024)
    with pytest.raises(MissingColumnsError, match="prior_ntd_id"):
        resolve_root_agency_ids(master.drop("prior_ntd_id"))
