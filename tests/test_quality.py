"""Tests for exact statistics on worked examples and the error bounds of approximate statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stationwx.config import MEASURES
from stationwx.operators import cleaning, profile, quality
from stationwx.queries import quality as queries
from tests.compare import assert_same_rows, collect_records


def test_exact_quartiles_use_linear_interpolation(series):
    report = (
        quality.quality_report(series(rh=[1, 2, 3, 10, None]), ["rh"])
        .where("is_total")
        .first()
    )
    assert (report.mean, report.q1, report.median, report.q3, report.iqr) == (
        4,
        1.75,
        2.5,
        4.75,
        3,
    )
    assert (report.missing_percent, report.original_data_count) == (20, 4)


def test_duplicate_counts_distinguish_total_from_redundant_copies(series):
    df = series(minutes=[0, 0, 0, 0], rh=[1, 1, 1, None])
    assert tuple(profile.duplicates_by_station(df, ["rh"]).first()) == ("A", 3, 2, 1)
    assert profile.dataset_summary(df, ["rh"]).first().duplicate_rows == 2


def test_top_missing_columns_are_ordered_by_null_count(series):
    df = series(rh=[None, 1], dew=[None, None], rain=[1, None], temperature=[1, 1])
    top_missing = profile.top_missing_columns(df, 2).collect()
    assert [row.column_name for row in top_missing] == ["dew", "rain"]


def test_downcasts_types_and_drops_zero_variance_columns(spark):
    columns = ["small", "medium", "serial", "rough", "fine", "words"]
    data = [
        ("-128", "128", "9007199254740993", "0.1", "123456.785", "OK"),
        ("ERROR", "1e2", "1e3", None, "1", "OK"),
    ]
    df = spark.createDataFrame(data, columns)
    downcast_df = cleaning.downcast_types(df, cleaning.infer_storage_types(df, columns))
    expected_types = ["tinyint", "smallint", "bigint", "float", "double", "string"]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_types
    assert [row[:3] for row in downcast_df.collect()] == [
        (-128, 128, 2**53 + 1),
        (None, 100, 1000),
    ]
    non_constant_df = cleaning.drop_zero_variance(
        df, cleaning.column_variation(df, columns)
    )
    assert non_constant_df.columns == ["small", "medium", "serial", "fine"]


def get_report_rows(pdf, report):
    return pdf if report["is_total"] else pdf[pdf.station == report["station"]]


def assert_quartiles_are_close(pdf, reports, measures):
    assert len(reports) == (pdf.station.nunique() + 1) * len(measures)
    for report in reports:
        values = get_report_rows(pdf, report)[report["measure"]].dropna().to_numpy()
        assert report["value_count"] == len(values)
        if not len(values):
            assert {
                report[name] for name in ("min_value", "max_value", *quality.QUARTILES)
            } == {None}
            continue
        assert (report["min_value"], report["max_value"]) == (
            values.min(),
            values.max(),
        )
        for name, p in quality.QUARTILES.items():
            assert report[name] in values
            assert np.sum(values < report[name]) <= (p + 0.001) * len(values) + 1
            assert np.sum(values <= report[name]) >= (p - 0.001) * len(values) - 1


def assert_coverage_is_close(pdf, reports):
    assert len(reports) == pdf.station.nunique() + 1
    for report in reports:
        timestamps = get_report_rows(pdf, report).datetime_utc.dropna()
        assert report["timed_rows"] == len(timestamps)
        for name, unit in (
            ("distinct_times", "us"),
            ("distinct_hours", "h"),
            ("distinct_days", "D"),
        ):
            assert report[name] == pytest.approx(
                timestamps.dt.floor(unit).nunique(), rel=0.05, abs=2
            )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_approx_stats_are_within_error_bounds(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = pd.read_parquet(f"{data_dir}/observations.parquet")
    assert_quartiles_are_close(
        pdf, collect_records(queries.quality_stats_approx(spark, data_dir)), MEASURES
    )
    assert_coverage_is_close(
        pdf, collect_records(queries.station_coverage_approx(spark, data_dir))
    )


def test_approx_stats_stay_accurate_when_groups_exceed_sketch_size(spark):
    df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "string(id % 2) AS station",
        "timestamp_seconds(id * 600) AS datetime_utc",
        "sqrt(id) AS rh",
    )
    pdf = df.toArrow().to_pandas()
    assert_quartiles_are_close(
        pdf, collect_records(quality.quality_stats_approx(df, ["rh"])), ["rh"]
    )
    coverage = quality.station_coverage_approx(df)
    assert_coverage_is_close(pdf, collect_records(coverage))
    coverage_with_duplicates = quality.station_coverage_approx(
        df.union(df).repartition(3)
    )
    assert_same_rows(
        coverage_with_duplicates.drop("timed_rows"), coverage.drop("timed_rows")
    )
