"""Tests for partitioning and materialization in the quality report. All test data is synthetic."""

from __future__ import annotations

from stationwx.operators.quality import quality_report, with_totals
from tests.conftest import settings
from tests.test_fire_job import make_full_run
from tests.test_plans import NO_BROADCAST_CONF, count_shuffles


def test_report_input_is_partitioned_by_station_and_month(spark, tmp_path, monkeypatch):
    value_file_pairs = []

    def spy_quality_report(df, *args):
        value_file_pairs.extend(
            df.select("temperature", "_metadata.file_name").distinct().collect()
        )
        return quality_report(df, *args)

    monkeypatch.setattr("stationwx.plans.full_run.quality_report", spy_quality_report)
    lines = [
        f"{month}/{day}/2023,1:00,{month}"
        for month in range(1, 13)
        for day in range(1, 21)
    ]
    run = make_full_run(spark, tmp_path, ["Date,Time,Temp", *lines])
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        total = run.write_quality_report().where("is_total").first()
    assert (total.total_rows, total.median, total.max) == (240, 6.5, 12)
    assert (
        len(value_file_pairs) == 12
        and len({row.file_name for row in value_file_pairs}) > 1
    )


def test_totals_are_materialized_to_avoid_recomputation(series):
    df = with_totals(
        series(rain=[1, 2]).select("station", "rain"), [], {"rain": "sum(rain)"}
    )
    assert count_shuffles(df) == 0
    assert df.where("is_total").first().rain == 3
