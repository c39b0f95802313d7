"""Queries that compute each station's daily fire risk from ``observations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import STATION
from stationwx.operators import fire
from stationwx.queries.plain_sql import CLIPPED_RH, UTC_CLOCK, round_half_even_sql
from stationwx.sources.tables import read_table

DAY_KEYS = (STATION, "local_date")


def fire_weather_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily noon weather and 24-hour rainfall."""
    observations_df = read_table(spark, folder, "observations")
    return fire.fire_weather_inputs(
        observations_df, read_table(spark, folder, "stations")
    )


def fine_fuel_moisture_code(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily FFMC, which rates surface litter dryness and thus ease of ignition."""
    return _compute_moisture_code(spark, folder, "ffmc")


def duff_moisture_code(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily DMC, which rates the dryness of the loose organic layer."""
    return _compute_moisture_code(spark, folder, "dmc")


def drought_code(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily DC, which rates the seasonal dryness of deep organic soil."""
    return _compute_moisture_code(spark, folder, "dc")


def fire_weather_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three moisture codes and the spread, build-up and fire weather indices."""
    fwi_df = fire.fire_weather_index(fire_weather_inputs(spark, folder))
    return fwi_df.select(*DAY_KEYS, *fire.START_VALUES, *fire.INDICES)


def fire_season_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fire severity, the peak day and high-risk duration per station and year."""
    return fire.fire_season_severity(fire_weather_index(spark, folder))


def _compute_moisture_code(spark: SparkSession, folder: str, code: str) -> DataFrame:
    return fire.moisture_codes(fire_weather_inputs(spark, folder), [code]).select(
        *DAY_KEYS, code
    )


FIRE_WEATHER_INPUTS_SQL = f"""
WITH used AS (
    SELECT *, {UTC_CLOCK} + to_minutes(coalesce(utc_offset_minutes, 0)) AS clock
    FROM observations LEFT JOIN stations USING (station) WHERE datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, datetime_utc ORDER BY obs_id DESC) = 1
), noons AS (
    SELECT *, date_trunc('day', clock) + INTERVAL 12 HOUR AS noon,
        abs(epoch_us(clock) - epoch_us(noon)) AS distance
    FROM used
    WHERE abs(temperature) <= 40 AND rh IS NOT NULL AND wind_speed >= 0 AND distance <= 1800e6
    QUALIFY row_number() OVER (PARTITION BY station, noon ORDER BY distance, clock) = 1
)
SELECT station, noon::DATE AS local_date, temperature, {CLIPPED_RH} AS rh, wind_speed,
    {round_half_even_sql("fallen")} AS rain_24h
FROM (
    SELECT *, (
        SELECT coalesce(sum(rain), 0) FROM used WHERE used.station = noons.station
            AND used.clock > noon - INTERVAL 24 HOUR AND used.clock <= noon
    ) AS fallen
    FROM noons
)
"""
