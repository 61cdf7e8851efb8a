"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from almoner import build_session
from almoner.operators import skew
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_folder) -> Path:
    """Return the path to a dataset of about 500 contacts."""
    return data_folder / "sf0.001"


@pytest.fixture(scope="session")
def small(data_folder) -> Path:
    """Return the path to a dataset of about 5,000 contacts."""
    return data_folder / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """Write an edge-case dataset of a few hundred contacts and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["small", "awkward"])
def tables(request) -> Path:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows_per_task(monkeypatch) -> int:
    """Lower ``ROWS_PER_TASK`` so that a few thousand rows need more tasks than there are cores."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    return skew.ROWS_PER_TASK


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
