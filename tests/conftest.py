"""Shared fixtures.

TEST_DATA_DIR is the root directory of the sample datasets, and TEST_TABLES selects one of them.
Setting TEST_SPREAD lowers the size limits so that all tests use the plans for large inputs.
"""

import os

import duckdb
import pytest

from tallyard import limits
from tallyard.session import get_session
from tallyard.sources.schemas import INPUT_SCHEMAS
from tallyard.sources.tables import input_path

LOW_LIMITS_CONF = {
    limits.BROADCAST_BYTES.key: "0",
    limits.GROUP_ROWS.key: "3",
    limits.INLINE_LEVELS.key: "1",
    limits.BLOCK_STEPS.key: "37",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Allow two attempts per task so that tests can inject a task failure.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A DST transition within the sample data exposes any reliance on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        **(LOW_LIMITS_CONF if os.environ.get("TEST_SPREAD") else {}),
    }
    session = get_session("tallyard-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["direct", "spread"])
def both_plans(request, set_conf):
    """Run a test with both the small-input and large-input execution plans."""
    if request.param == "spread":
        set_conf(LOW_LIMITS_CONF)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection with the sample tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'")
    return connection
