"""Tests for scans, column pruning and shuffle counts in the physical plans."""

import re

import pytest

from farebox.plans.feed import jobs as feed
from farebox.plans.quality import jobs as quality
from farebox.plans.reports import jobs as reports
from farebox.plans.sheets import jobs as sheets
from farebox.plans.warehouse import dimensions, facts
from farebox.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, as_on_a_cluster, settings):
    settings("spark.sql.maxMetadataStringLength", "10000")
    settings("spark.sql.debug.maxToStringFields", "1000")

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def columns_read(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"Exchange (hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (sheets.check_required_columns, 2),
        (sheets.tidy_sheet_headers, 2),
        (sheets.infer_sheet_column_types, 2),
        (quality.melt_text_cells, 0),
        (quality.audit_lossy_numbers, 0),
        (quality.reconcile_annual_totals, 0),
        (quality.approx_column_cardinality, 1),
        (reports.ridership_year_over_year, 1),
        (reports.rolling_annual_ridership, 1),
        (reports.ridership_recovery, 1),
        (reports.interpolate_missing_months, 1),
        (reports.ridership_outliers, 1),
        (reports.riders_per_capita, 1),
        (reports.subsidy_per_rider, 1),
    ],
)
def test_single_scan_and_expected_shuffle_count(spark, odd_dir, plan_of, job, expected):
    plan = plan_of(job(spark, odd_dir))
    assert (len(columns_read(plan)), count_shuffles(plan)) == (1, expected)
    assert not re.search("Python|Pandas|Arrow", plan)


def test_interpolation_avoids_sort_and_window(spark, odd_dir, plan_of):
    assert not re.search(
        "Sort|Window", plan_of(reports.interpolate_missing_months(spark, odd_dir))
    )


def test_reporting_gaps_avoids_sort_and_window(spark, odd_dir, plan_of):
    plan = plan_of(reports.reporting_gaps(spark, odd_dir))
    assert count_shuffles(plan) == 1 and not re.search("Sort|Window", plan)


def test_fact_tables_avoid_shuffles_and_prune_columns(spark, odd_dir, plan_of):
    df = read_table(spark, odd_dir, "curated_master")
    monthly_plan = plan_of(facts.unpivot_ridership(facts.ridership(df)))
    cost_plan = plan_of(facts.build_cost_fact(df))
    assert count_shuffles(monthly_plan) == count_shuffles(cost_plan) == 0
    assert [
        name for name in columns_read(monthly_plan)[0] if not name.startswith("m_")
    ] == ["ntd_id"]
    assert (
        len(columns_read(cost_plan)[0]) == 7
        and "PushedFilters: [IsNotNull(ntd_id)]" in cost_plan
    )


def test_agencies_are_partially_deduplicated_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(dimensions.agencies(read_table(spark, odd_dir, "curated_master")))
    assert count_shuffles(plan) == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_fiscal_year_report_reads_twelve_month_columns(spark, odd_dir, plan_of):
    (columns,) = columns_read(plan_of(reports.subsidy_per_rider(spark, odd_dir)))
    assert sum(name.startswith("m_") for name in columns) == 12


def test_snapshot_freshness_prunes_payload_columns(spark, odd_dir, plan_of):
    assert not re.search(
        "csv_text|response_text", plan_of(feed.snapshot_freshness(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (sheets.check_required_columns, "csv_text", 1),
        (sheets.load_curated_master, "csv_text", 1),
        (feed.load_latest_snapshots, "csv_text", 1),
        (feed.flatten_feed_pages, "response_text", 1),
        (feed.refresh_raw_feed, "response_text", 1),
    ],
)
def test_payload_column_scan_count_across_job(
    spark, odd_dir, plan_of, job, column, expected
):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList().takeRight(100)
        return {
            recent.apply(n).executionId(): recent.apply(n) for n in range(recent.size())
        }

    prior_runs = get_executions()
    job(spark, odd_dir).collect()
    plans = [
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in prior_runs
    ]
    scans = [
        scan_columns
        for plan in plans
        for scan_columns in columns_read(plan.split("== Initial Plan ==")[0])
    ]
    assert sum(column in scan_columns for scan_columns in scans) == expected
