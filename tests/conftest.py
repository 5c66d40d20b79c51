"""Shared fixtures for the Spark session, data directories and warehouse."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from fleetgauge.session import build_session
from fleetgauge.sources.warehouse import Warehouse
from tests import awkward_fleet, wrong_clocks

# The session time zone is deliberately not UTC and has a DST transition within the sample data's date range.
# The other settings reduce per-job overhead, since the tests run thousands of tiny jobs.
TEST_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "FATAL",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))
    }
    return build_session("local[*]", TEST_SPARK_CONF | checkpoint_conf)


@pytest.fixture
def plain_spark(spark):
    """Return a session with Spark's default partitioned write behavior, as if created without `build_session`."""
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: two weeks of telemetry from about 200 servers."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small synthetic fleet dataset with ties, boundary values and invalid rows."""
    return awkward_fleet.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def wrong_clocks_dir(tmp_path_factory) -> str:
    """Write two days of synthetic readings with more incorrect dates than the per-task open file limit."""
    return wrong_clocks.write(tmp_path_factory.mktemp("wrong-clocks"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_cases):
    """Run a test's parametrized cases in a thread pool, since they mostly wait. The first case submits them all."""
    pool, futures = started_cases

    def run(check) -> None:
        if request.node not in futures:
            cases = [
                case
                for case in request.session.items
                if case.function is request.function
            ]
            futures.update(
                {case: pool.submit(check, **case.callspec.params) for case in cases}
            )
        futures[request.node].result()

    return run
