"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from rollbook.operators import skew
from rollbook.session import build_session, temporary_settings
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rollbook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, ties, boundary values and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["8", "128"], ids=["merged at once", "merged in lanes"])
def any_cluster_size(spark, request):
    """Run a test with few shuffle partitions, and with enough for a multi-stage sketch merge."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    """Force every lookup to use the fallback for tables that are too large to broadcast."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
