"""Shared fixtures: a Spark session, the billing tables, and a small edge-case version of those tables."""

from __future__ import annotations

import os

import pytest

from tabreg.session import start_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = start_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def billing_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["billing_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that tasks receive multiple batches, as they do for large partitions."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "4")
    yield
    spark.conf.unset(config_key)
