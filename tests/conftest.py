"""Shared fixtures for Spark sessions and data directories."""

import os

import pytest

from tests.shops import generate_edge_case_shop, write_landing
from tillworks import build_session

# Most test tables are tiny, so code generation and throughput tuning would only add overhead.
FAST_STARTUP_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

# Restore Spark's default whole-stage codegen when running all queries on a landing dataset.
CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "true"}

# Simulate large tables on a cluster: multiple range partitions per sort, and shuffle joins. The
# time zone has a half-hour offset and daylight saving time, neither of which may affect results.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}


def create_session_with_conf(spark, conf):
    """Create a separate session with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark():
    # Some tests inject more stage failures than a real cluster would see.
    session = build_session(
        "local[*]", FAST_STARTUP_CONF | {"spark.stage.maxConsecutiveAttempts": "50"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    return create_session_with_conf(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def landed():
    """Return a function that maps a scale factor to its landing directory."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(data_dir, f"sf{scale_factor}")


@pytest.fixture(scope="session")
def make_landing(tmp_path_factory):
    """Return a factory that writes a landing dataset from rows per table and returns its path."""
    return lambda **tables: write_landing(tmp_path_factory.mktemp("landing"), tables)


@pytest.fixture(scope="session")
def odd_landing(make_landing):
    return make_landing(**generate_edge_case_shop(seed=1))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
