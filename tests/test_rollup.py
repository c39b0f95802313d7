"""Tests for hourly and daily aggregation rules, using worked examples."""

from __future__ import annotations

import pytest

from stationwx.operators.rollup import daily_rollup, hourly_rollup, rule_for
from tests.compare import column


@pytest.mark.parametrize(
    ("window", "totals"), [("first_half", [3]), ("full", [15]), ("centered", [1, 14])]
)
def test_hourly_rollup_aggregates_readings_within_window(series, window, totals):
    df = series(minutes=[0, 30, 30 + 1 / 60, 59, None], rain=[1, 2, 4, 8, 16])
    assert column(hourly_rollup(df, ["rain"], window), "rain", "datetime_utc") == totals


def test_hourly_rollup_rejects_unknown_window(series):
    with pytest.raises(ValueError, match="hourly window"):
        hourly_rollup(series(rain=[1]), ["rain"], "second_half")


def test_wind_direction_uses_circular_mean(series):
    directions = [0, 90, 350, 10, 90, 270, 359.999, None, None, None]
    hourly_df = hourly_rollup(
        series(range(0, 300, 30), wind_direction=directions), ["wind_direction"]
    )
    assert column(hourly_df, "wind_direction", "datetime_utc") == [45, 0, None, 0, None]


def test_all_null_day_has_zero_rain_and_null_temperature(series):
    row = daily_rollup(
        series(rain=[None], temperature=[None]), ["rain", "temperature"]
    ).first()
    assert (row.rain, row.temperature_min, row.temperature_mean) == (0, None, None)


def test_aggregation_rule_is_selected_by_first_matching_keyword():
    columns = [
        "Max Gust Speed",
        "Terrain-Moisture",
        "Avg Wind Direction",
        "wind_direction",
        "Stn Press",
    ]
    assert list(map(rule_for, columns)) == [
        "peak",
        "total",
        "direction",
        "direction",
        "level",
    ]
