"""Shared pytest fixtures for Spark sessions and test data directories."""

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tidewire import cli
from tidewire.plans.sizing import MIN_HOT_ROWS
from tidewire.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces the code paths for large, skewed data and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a function that runs a CLI command in the test session and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def _get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)
