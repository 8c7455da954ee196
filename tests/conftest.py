"""Fixtures for the shared SparkSession and for settings that force large-data query plans on small inputs."""

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session, temporary_settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny queries that finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "3g",
        # A half-hour offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry a failed task once, since a cluster would also retry it.
    session = build_session("tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def distributed(configure) -> None:
    """Disable shuffle partition coalescing and automatic broadcast joins to simulate large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["small", "distributed"])
def any_size(request) -> None:
    """Run a test twice: with the default settings and with the ``distributed`` settings."""
    if request.param == "distributed":
        request.getfixturevalue("distributed")


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary path that does not exist yet."""
    return str(tmp_path / "root")
