"""Shared test fixtures: a local Spark session and input and output locations."""

import os
import uuid
from datetime import datetime

import pytest

from feedwharf import Lake, Run
from feedwharf.operators import joins
from feedwharf.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "4000",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample input tables for the query tests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, in a folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def run() -> Run:
    return Run("run-1", datetime(2024, 8, 1, 15, 30))


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast, simulating a very large deployment."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even on small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
