"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import joins, scans
from tallyhouse.session import get_session
from tallyhouse.sources import versioned
from tallyhouse.sources.catalog import scratch_database
from tallyhouse.sources.tables import create_small_table
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The tests run many short queries, which the optimizing JIT compiler would only slow down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Chicago",
        # Some tests inspect their stages, and Spark retains only 1,000 by default.
        "spark.ui.retainedStages": "1000000",
    }
    session = get_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_table(spark, list(rows), schema)


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark configs for one test. They are unset on teardown."""
    overridden_keys = []

    def set_conf(name, value):
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_if_huge(monkeypatch, setting):
    """Treat every table as too large to broadcast and every key with four or more rows as hot."""
    original_hot_groups = joins.hot_groups

    def fake_hot_groups(df, keys, min_rows):
        return original_hot_groups(df, keys, 3).withColumn(
            "_rows", col("_rows") * min_rows
        )

    for module in (joins, scans):
        monkeypatch.setattr(module, "is_small", lambda df, rows: False)
        monkeypatch.setattr(module, "hot_groups", fake_hot_groups)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(versioned, "DIRECT_WRITE_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def database(spark):
    return scratch_database(spark)


def data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in builders.SCHEMAS}
    return builders.write_tables(tmp_path_factory.mktemp("empty"), **tables)
