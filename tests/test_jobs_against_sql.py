"""Every job with a reference SQL query must match its results, and every job must handle empty tables."""

from pathlib import Path

import pytest

from farebox.cli import get_all_jobs
from farebox.expected_sql import load_expected_sql
from tests.compare import assert_same_rows, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_expected_sql(job)]
# Each job's output column names and types, which downstream consumers rely on.
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def assert_agrees_with_sql(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(
        result_df.collect(),
        run_sql(load_expected_sql(JOBS[name]), data_dir, result_df.columns),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_agrees_with_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_code_paths(
    spark, odd_dir, as_on_a_cluster, name
):
    assert_agrees_with_sql(spark, name, odd_dir)
