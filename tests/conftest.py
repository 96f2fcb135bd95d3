"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from storefeed.session import build_session
from storefeed.sources.warehouse import Warehouse
from tests.building import write_messy_tables, write_tables
from tests.comparing import computed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Keep small inputs spread over several partitions, as large ones would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a directory of realistic tables, large enough for several chunks per month."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, unmatched keys and extreme values."""
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(params=["sample", "messy"])
def tables(request):
    """Parametrize a test over the ``sample`` and ``messy`` directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, sample, messy, request):
    """Return a function that looks up a precomputed result by query and folder.

    The results that a module's tests need are small, so they are computed concurrently.
    """
    folders = {"sample": sample, "messy": messy}
    tests = [
        item
        for item in request.session.items
        if item.path == request.path and "result_of" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], folders[item.callspec.params["tables"]])
        for item in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(computed, spark, *case) for case in cases}
    return lambda query, folder: futures[query, folder].result()


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from rows by table name, with defaults for other tables."""
    return lambda **rows: Warehouse.open(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def root(tmp_path):
    """Return an output path that doesn't exist yet and contains characters that need URI escaping."""
    return str(tmp_path / "out put+1")
