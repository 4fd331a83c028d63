"""Tests for replacing JDBC tables when tasks are retried, using an embedded in-process database."""

import pytest
from pyspark.sql import DataFrameWriter

from farebox.plans.warehouse.external import get_configured_database
from tests.compare import assert_same_rows


@pytest.fixture
def external(spark):
    return get_configured_database(spark)


def replace(database, **tables):
    database.replace_tables(tables, constraints={}, indexes={}, views={})


def table_names(database):
    return {
        row[0]
        for row in database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).collect()
    }


def simulate_duplicate_inserts(monkeypatch, loads):
    """Duplicate the first ``loads`` JDBC writes, as if their tasks were lost after committing and then retried."""
    original_jdbc = DataFrameWriter.jdbc
    remaining = iter(range(loads))

    def write_with_duplicates(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if next(remaining, None) is not None:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_duplicates)


def test_load_with_duplicate_rows_is_retried(spark, external, monkeypatch):
    simulate_duplicate_inserts(monkeypatch, loads=external.load_attempts - 1)
    replace(external, numbers=spark.range(3))
    assert_same_rows(
        external.query('SELECT * FROM "numbers"').collect(), [(0,), (1,), (2,)]
    )


def test_existing_table_is_preserved_when_retries_are_exhausted(
    spark, external, monkeypatch
):
    replace(external, numbers=spark.range(1))
    simulate_duplicate_inserts(monkeypatch, loads=external.load_attempts)
    with pytest.raises(RuntimeError, match="exactly 3 rows"):
        replace(external, numbers=spark.range(3))
    assert (
        table_names(external) == {"numbers"}
        and external.row_count("numbers").first().row_count == 1
    )


def test_underscore_in_table_name_is_not_a_wildcard(spark, external):
    replace(external, orgstypes=spark.range(1))
    replace(external, org_types=spark.range(1))
    assert table_names(external) == {"orgstypes", "org_types"}
