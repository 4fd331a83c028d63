"""Publish the master and warehouse tables to a relational database over JDBC for SQL-only clients."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import pairwise
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farebox.operators.columns import union_all
from farebox.plans.warehouse.build import CONSTRAINTS, TABLES
from farebox.plans.warehouse.facts import (
    COSTS_TABLE,
    FORMATTED_AMOUNTS,
    LOOKUP_KEY,
    METRIC_RATIOS,
    METRICS_VIEW,
)
from farebox.plans.warehouse.master import MASTER_TABLE
from farebox.sinks.jdbc import JdbcDatabase, identifier
from farebox.sinks.scratch import new_scratch_path

URL_SETTING = "spark.farebox.jdbc.url"


def get_configured_database(
    spark: SparkSession, url: str | None = None
) -> JdbcDatabase:
    """Return the database at ``url`` or ``spark.farebox.jdbc.url``, with credentials from ``.user`` and ``.password``.

    If neither URL is set, a local-mode session falls back to a new embedded Derby database. It is visible only
    to this process and is intended for trying out the job.
    """
    if url := url or spark.conf.get(URL_SETTING, None):
        credentials = {
            key: spark.conf.get(f"spark.farebox.jdbc.{key}", None)
            for key in ("user", "password")
        }
        return JdbcDatabase(
            spark, url, {key: value for key, value in credentials.items() if value}
        )
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    derby_path = urlsplit(new_scratch_path(spark, "derby")).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{derby_path}.log")
    return JdbcDatabase(
        spark, f"jdbc:derby:{derby_path};create=true", connections_per_table=1
    )


def _currency_sql(amount: str, is_derby: bool) -> str:
    """Return a SQL expression that formats an amount as currency, e.g. ``$-1,234.50``."""
    if not is_derby:
        return f"'$' || to_char({amount}, 'FM999,999,999,990.00')"
    # Derby has no number formatting, so insert thousands separators based on the string length.
    text = f"TRIM(CAST(ABS({amount}) AS CHAR(16)))"

    def group_thousands(length: int) -> str:
        offsets = [0, *reversed(range(length - 6, 0, -3)), length]
        return " || ',' || ".join(
            f"SUBSTR({text}, {start + 1}, {end - start})"
            for start, end in pairwise(offsets)
        )

    cases = " ".join(
        f"WHEN {length} THEN {group_thousands(length)}" for length in range(4, 16)
    )
    return f"TRIM(CASE WHEN {amount} < 0 THEN '$-' ELSE '$' END) || CASE LENGTH({text}) {cases} END"


def _metrics_sql(is_derby: bool) -> str:
    def to_double(column: str) -> str:
        return f"CAST({identifier(column)} AS DOUBLE PRECISION)"

    metrics = {
        name: f"{to_double(num)} / NULLIF({to_double(den)}, 0)"
        for name, (num, den) in METRIC_RATIOS.items()
    }
    metrics["avg_net_cost_per_trip"] = (
        '"avg_cost_per_trip_fy" - "avg_fares_per_trip_fy"'
    )
    metrics |= {
        f"{amount}_fmt": _currency_sql(identifier(amount), is_derby)
        for amount in FORMATTED_AMOUNTS
    }
    columns = ", ".join(f"{sql} AS {identifier(name)}" for name, sql in metrics.items())
    return f"SELECT costs.*, {columns} FROM {identifier(COSTS_TABLE)} costs"


def publish_to_database(
    master: DataFrame, warehouse: Mapping[str, DataFrame], database: JdbcDatabase
) -> DataFrame:
    """Replace all tables, constraints, the lookup index and the metrics view; return the database's row counts."""
    tables = {MASTER_TABLE: master, **{name: warehouse[name] for name in TABLES}}
    views = {METRICS_VIEW: _metrics_sql(database.is_derby)}
    database.replace_tables(
        tables, CONSTRAINTS, {"ridership_unpivoted": LOOKUP_KEY}, views
    )
    return union_all(
        database.row_count(name).select(lit(name).alias("table_name"), "row_count")
        for name in (*tables, *views)
    )
