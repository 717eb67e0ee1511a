"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest

from factorloom.session import start_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows. Dates may be ISO strings."""

    def create_df(schema, *rows):
        return spark.createDataFrame(made_up.to_arrow_table(schema, rows))

    return create_df


@pytest.fixture
def with_settings(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
