"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shiftdesk.session import build_session
from shiftdesk.sinks.warehouse import Warehouse
from tests.support.work import EVENT_LOG_SETTINGS

pytest.register_assert_rewrite("tests.support.frames")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    } | EVENT_LOG_SETTINGS
    settings |= {
        "spark.driver.memory": "3g",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
    }
    # The tests run many tiny stages, which are fastest with the C1 JIT compiler and the parallel garbage collector.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    settings |= {"spark.driver.extraJavaOptions": java_options}
    # Use a time zone with daylight saving time to verify that no result depends on the session time zone.
    session = build_session(
        "local[*]", settings | {"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
