"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from sitetally.session import session_builder
from sitetally.sources.tables import create_staged_warehouse
from sitetally.sources.warehouse import Warehouse
from tests.builders import (
    BOUNDARY_RECORDS,
    ledgers,
    generate_edge_case_rows,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample ledgers for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore the original values on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so queries are planned as for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def boundary(spark):
    """Return small ledgers with boundary values for every threshold."""
    return ledgers(spark, **BOUNDARY_RECORDS)


@pytest.fixture(scope="session")
def boundary_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("boundary"), BOUNDARY_RECORDS, {})


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        generate_edge_case_rows(1),
        generate_edge_case_rows(2, as_text=True),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with no tables."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def staged(spark, boundary_dir, tmp_path):
    """Return a warehouse with the boundary ledgers loaded into its staging tables."""
    return create_staged_warehouse(spark, boundary_dir, str(tmp_path / "staged"))
