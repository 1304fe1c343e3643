"""Fixtures shared by all tests."""

from __future__ import annotations

from functools import partial

import pytest

from curbcast.execution import small_table
from curbcast.queries.models import NUM_TREES_CONFIG_KEY
from curbcast.session import build_session
from tests import odd_tables
from tests.support import get_data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the data set below TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with daylight saving, which must not affect any result."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        NUM_TREES_CONFIG_KEY: "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_dir(request):
    """Return the directory of the sample dataset selected with ``--sample``."""
    return get_data_dir(request.config.getoption("--sample", "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write empty tables with the same schemas as ``odd_dir`` and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
