"""Shared test fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from farebox.session import build_session
from farebox.sinks.database import Database
from farebox.sources import csv_parts
from tests.samples import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the sample tables and small handwritten edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "odd", "odd in parts"])
def csv_dir(request, monkeypatch):
    """Like ``data_dir``, with an extra case that treats nearly every CSV file as large and splits it into parts."""
    if request.param == "odd in parts":
        monkeypatch.setattr(csv_parts, "LARGE_FILE_BYTES", 1)
        monkeypatch.setattr(csv_parts, "RECORDS_PER_PART", 1)
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing so that small inputs are planned like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
