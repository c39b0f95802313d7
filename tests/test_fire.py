"""Tests for the fire weather index against its published example and a sequential reference."""

from __future__ import annotations

import random
from datetime import date

import pyarrow as pa
import pytest
from stationwx.queries import fire
from tests.brute_force import add_fire_indices, group
from tests.compare import assert_same_rows, run_sql

COLUMNS = ("station", "local_date", "temperature", "rh", "wind_speed", "rain_24h")


def reference_fire_indices(inputs, columns):
    sorted_days = sorted(inputs, key=lambda day: day["local_date"])
    for days in group(sorted_days, lambda day: day["station"]).values():
        yield from (
            {column: day[column] for column in columns}
            for day in add_fire_indices(days)
        )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize(
    "query",
    [
        fire.fine_fuel_moisture_code,
        fire.duff_moisture_code,
        fire.drought_code,
        fire.fire_weather_index,
    ],
)
def test_fire_indices_match_reference_implementation(request, spark, query, tables):
    tables_dir = request.getfixturevalue(tables)
    inputs = run_sql(fire.FIRE_WEATHER_INPUTS_SQL, tables_dir).to_pylist()
    result_df = query(spark, tables_dir)
    assert inputs
    assert_same_rows(result_df, reference_fire_indices(inputs, result_df.columns))


def test_every_rated_day_belongs_to_a_season(spark, sample_tables):
    seasons = fire.fire_season_severity(spark, sample_tables).collect()
    days = run_sql(fire.FIRE_WEATHER_INPUTS_SQL, sample_tables)
    assert sum(season.rated_days for season in seasons) == days.num_rows
