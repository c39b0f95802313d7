"""Tests for sensor, clock and export fault checks, with hand-computed expected values."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import lit

from stationwx.operators import faults
from tests.awkward import START

MINUTES_PER_DAY = 24 * 60


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_stuck_sensor_day_requires_constant_value_for_minimum_duration(series):
    minutes = [
        0,
        180,
        MINUTES_PER_DAY,
        MINUTES_PER_DAY + 179,
        2 * MINUTES_PER_DAY,
        2 * MINUTES_PER_DAY + 200,
        3 * MINUTES_PER_DAY,
        3 * MINUTES_PER_DAY + 200,
    ]
    readings_df = series(
        minutes, rh=[50, 50, 60, 60, 70, 71, 80, None], dew=[1, 3, 1, 1, 1, 2, 1, 5]
    )
    report_df = faults.sensor_persistence(readings_df, ["rh", "dew"])
    assert rows(report_df, *report_df.columns[1:]) == [
        ("dew", 3, 1.0, 0, None),
        ("rh", 2, 0.0, 1, date(2023, 6, 29)),
    ]


def test_detects_spikes_and_dips_but_ignores_step_changes_and_isolated_readings(series):
    minutes = [0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 200, 210]
    readings_df = series(
        minutes, temperature=[10, 15, 11, 5, 10, 13, 10, 20, -888, 21, 30, 21]
    )
    spikes_df = faults.spike_readings(readings_df, {"temperature": 3})
    assert rows(spikes_df, "reading", "jump") == [(5, -5), (15, 4)]


def test_clock_fault_thresholds_are_exclusive(series):
    minutes = [None, 10, 11, 12, -365 * MINUTES_PER_DAY, -365 * MINUTES_PER_DAY - 1]
    readings_df = series(minutes, rh=[1] * 6).withColumn("received_at", lit(START))
    faults_df = faults.clock_faults(readings_df)
    assert rows(faults_df, "fault", "readings") == [
        ("ahead", 2),
        ("missing", 1),
        ("reset", 1),
    ]


def test_clock_reset_does_not_reduce_completeness(series):
    complete_df = series(
        [-23 * 365 * MINUTES_PER_DAY, -30, -20, -10, -10, 0, None, MINUTES_PER_DAY],
        rh=[1] * 8,
    )
    incomplete_df = series([-70, -60, -50, -40, 0], "B", rh=[1] * 5)
    readings_df = complete_df.union(incomplete_df).withColumn("received_at", lit(START))
    cadence_df = faults.reporting_cadence(readings_df)
    assert rows(cadence_df, "*") == [
        ("A", 3, 10, 100, 100, 2),
        ("B", 4, 10, 75, 62.5, 0),
    ]


def test_reading_counts_as_new_only_in_its_first_export(spark):
    readings_df = spark.sql(
        "VALUES (1, 5), (1, 5), (1, NULL), (2, NULL), (2, 6), (3, 6) t(file, rh)"
    )
    assert rows(faults.export_overlap(readings_df, "file"), "*") == [
        *((1, 3, 2, 1), (2, 2, 1, 1), (3, 1, 0, 1))
    ]
