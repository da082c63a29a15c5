import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfwork.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfwork-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to catch results that depend on a UTC session.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def run_ahead(spark):
    """Provide a function that runs queries concurrently against a data directory and returns a future per query."""

    def run_queries(queries, folder, session_settings=None) -> dict:
        def execute_query(query):
            result = query(spark, str(folder))
            return result, result.toArrow()

        with settings(spark, session_settings or {}), ThreadPoolExecutor(4) as pool:
            return {query: pool.submit(execute_query, query) for query in queries}

    return run_queries


@pytest.fixture
def cluster_like(spark):
    """Simulate query plans for large tables by disabling broadcasts and keeping rows in many partitions."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark
