"""Tests for the side outputs that built-in jobs write alongside their results."""

from __future__ import annotations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stationwx.queries import cleaning, filling
from stationwx.sources.tables import READING_COLUMNS, read_table
from stationwx.sources.workspace import get_shared_root
from tests.compare import assert_same_rows, collect_records
from tests.test_jobs import written


@pytest.fixture
def run(spark, awkward_tables):
    """Provide a helper that runs a job on the edge-case tables and returns its rows and output path."""
    root = Path(urlparse(get_shared_root(spark)).path)

    def run_query(query):
        existing_dirs = set(root.glob("stationwx-*"))
        rows = collect_records(query(spark, awkward_tables))
        (output_dir,) = set(root.glob("stationwx-*")) - existing_dirs
        return rows, output_dir

    return run_query


@pytest.fixture
def raw(spark, awkward_tables):
    return read_table(spark, awkward_tables, "raw_readings")


def test_drop_zero_variance_writes_table_without_constant_columns(spark, run, raw):
    _, output_dir = run(cleaning.drop_zero_variance)
    output_df = spark.read.parquet(f"{output_dir}/rows")
    assert_same_rows(output_df, raw.drop("visibility", "sensor_status", "battery"))


def test_null_sentinels_writes_error_values_as_null(spark, run, raw):
    _, output_dir = run(cleaning.null_sentinels)
    output_df = spark.read.parquet(f"{output_dir}/rows")
    assert_same_rows(output_df, raw.replace("ERROR", None, list(READING_COLUMNS)))


def test_narrow_types_writes_downcast_table(spark, run):
    inferred_types, output_dir = run(cleaning.narrow_types)
    output_df = spark.read.parquet(f"{output_dir}/rows")
    assert {(row["column_name"], row["storage_type"]) for row in inferred_types} <= set(
        output_df.dtypes
    )
    assert {row["solar_radiation"] for row in collect_records(output_df)} == {
        None,
        -128,
        127,
    }


def test_apply_bounds_writes_out_of_bounds_counts(run):
    rows, output_dir = run(filling.apply_bounds)
    header, counts = written(output_dir / "out_of_bounds")
    assert header == ["temperature", "rh", "dew"]
    assert sum(map(int, counts)) == sum(row["violations"] for row in rows) > 0
