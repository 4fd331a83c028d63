"""End-to-end tests for building the warehouse from a seven-row spreadsheet, including failure modes."""

import pyarrow.parquet as pq
import pytest

from farebox.cli import main
from farebox.operators.columns import MissingColumnsError
from farebox.plans.warehouse import facts
from farebox.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import GOLDEN_SHEET, write_table


@pytest.fixture(scope="module")
def golden_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("sheet") / "golden.csv"
    path.write_text(GOLDEN_SHEET, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("months", [0, 300])
def test_unpivot_handles_any_number_of_month_columns(spark, months):
    value_exprs = ["format_number(1000 + id, 0)", "double(1000 + id)", "1000 + id"]
    month_exprs = [
        f"{value_exprs[n % 3]} AS m_{n % 12 + 1}_{2000 + n // 12}"
        for n in range(months)
    ]
    fact_df = facts.unpivot_ridership(
        spark.range(2).selectExpr("id AS agency_id", *month_exprs)
    )
    assert fact_df.dtypes == [
        ("agency_id", "bigint"),
        ("month", "int"),
        ("year", "int"),
        ("rider", "bigint"),
    ]
    expected = [
        (agency_id, n % 12 + 1, 2000 + n // 12, 1000 + agency_id)
        for agency_id in range(2)
        for n in range(months)
    ]
    assert_same_rows(fact_df.collect(), expected)


def test_cli_runs_jobs_on_loaded_master(golden_path, database):
    database_args = ["--database", database.name, "--root", database.root]
    assert main(["run", "ridership_rollup", *database_args]) == 1
    assert main(["load-master", golden_path, *database_args]) == 0
    assert main(["run", "ridership_rollup", *database_args]) == 0
    grand_total = database.table("ridership_rollup_result").filter("level = 3").first()
    assert (grand_total.riders, grand_total.agencies) == (
        1200 + 12345678 + 300 + 40 + 125 - 7 + 5 + 1500,
        3,
    )
