"""Shared pytest fixtures."""

import os

import pytest

from hirelake.session import build_session
from tests import odd_tables
from tests.support import simulate_large_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST and a large UTC offset to catch results that depend on the zone.
    session = build_session(
        "hirelake-tests",
        master="local[*, 2]",
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session configured to process small inputs as if they were large."""
    return simulate_large_inputs(spark)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
