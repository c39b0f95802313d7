"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward

# Force even tiny tables through the code paths for large groups, lookup tables and files.
STRESS_CONF = {
    "spark.stationwx.minBlockRows": "1",
    "spark.stationwx.maxBlocks": "400",
    "spark.stationwx.maxBroadcastBytes": "0",
    "spark.stationwx.rangeBytes": "2000",
}


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark():
    """Create a local non-UTC session to catch results that depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def crowded(spark):
    """Split every group into blocks of a few rows and disable lookup table broadcasts."""
    with settings(spark, STRESS_CONF):
        yield


@pytest.fixture
def series(spark):
    """Return a factory for one station's rows, ten minutes apart unless ``minutes`` is given."""

    def build_series(minutes=None, station="A", **measures):
        num_rows = len(next(iter(measures.values())))
        timestamps = [
            None if minute is None else awkward.START + timedelta(minutes=minute)
            for minute in minutes or range(0, 10 * num_rows, 10)
        ]
        columns = {
            "obs_id": range(num_rows),
            "station": [station] * num_rows,
            "datetime_utc": pa.array(timestamps, pa.timestamp("us", "UTC")),
            **{
                name: pa.array(values, pa.float64())
                for name, values in measures.items()
            },
        }
        return spark.createDataFrame(pa.table(columns))

    return build_series


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.build(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"))
