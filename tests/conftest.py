"""Shared fixtures for the Spark session and test tables."""

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import write_source
from wardlens.schema import TABLES
from wardlens.session import settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_tables():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    tables = {name: [] for name in TABLES}
    tables["risk_model"] = [
        {"term": "intercept", "center": 0.0, "spread": 1.0, "weight": 0.1}
    ]
    return write_source(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def without_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
