"""Shared fixtures."""

import os

import pytest

from fragmentkit.session import get_session, overridden
from fragmentkit.sources.warehouse import Warehouse
from tests.helpers import NO_BROADCAST
from tests.plan_log import QueryPlanLog, get_event_log_config


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = get_event_log_config(tmp_path_factory.mktemp("events")) | {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def plan_log(spark):
    return QueryPlanLog(spark)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    with overridden(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
