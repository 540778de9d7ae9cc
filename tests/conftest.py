"""Shared fixtures for the Spark session and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fundlake.session import build_session
from tests.support import CollectedResult, write_tables

# The suite runs thousands of small queries, so increase driver memory and minimize Spark UI history.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and small tables with added nulls, duplicates, ties and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_jobs(request, spark):
    """Yield a function that takes a data directory and submits the ``job`` of each selected test in the module.

    Query planning dominates run time on small tables, so jobs run concurrently. Each future returns a
    :class:`CollectedResult`, or re-raises the job's exception in the corresponding test.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)

    def run_job(job, data_dir: str) -> CollectedResult:
        return CollectedResult(job(spark, data_dir))

    yield lambda data_dir: {job: pool.submit(run_job, job, data_dir) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes rows as a new set of input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session configs for the duration of the test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
