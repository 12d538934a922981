"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from kerbline.queries.catalogue import discover_jobs
from kerbline.session import BROADCAST_ROWS, TASK_ROWS, build_session
from kerbline.sinks.store import Store

# Force small tables through the large-table code paths: disable broadcasts and split skewed groups.
LOW_THRESHOLD_CONF = {
    TASK_ROWS: "20",
    BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST, to verify that results don't depend on it."""
    session = build_session(
        "kerbline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configs. On exit they reset to defaults, not prior values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with configured(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request) -> None:
    """Run a test once with the default thresholds and once with `tight_limits`."""
    if request.param == "large":
        request.getfixturevalue("tight_limits")


def run_jobs_for(request: pytest.FixtureRequest, input_dir: str) -> dict[str, Future]:
    """Concurrently run the job `name` of each selected test that uses the requesting fixture.

    Small jobs mostly wait on Spark, so this is much faster than running one job per test.
    """
    spark = request.getfixturevalue("spark")
    jobs = discover_jobs()
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), jobs[name])
            for name in (test.callspec.params["name"] for test in tests)
        }
