"""Hourly, daily and monthly rollups of ``observations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.operators import impute, rollup
from stationwx.queries.filling import IMPUTE_SCREENED_SQL, readings
from stationwx.queries.plain_sql import (
    IN_FIRST_HALF_HOUR,
    MEASURE_COLUMNS_SQL,
    UTC_DATE,
    UTC_HOUR,
    UTC_MONTH,
    expand_template,
    round_half_even_sql,
)


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate by station and hour, using only readings from the first half of each hour."""
    return rollup.hourly_rollup(readings(spark, folder)).drop("readings")


def hourly_rollup_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate by station and nearest hour, so the window discards no readings."""
    return rollup.hourly_rollup(readings(spark, folder), window="centered")


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily ranges, means, total rain, peak gust and mean wind direction per station."""
    return rollup.daily_rollup(readings(spark, folder)).drop("readings")


def daily_rollup_screened(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily rollup after deduplication, outlier removal and imputation."""
    return rollup.daily_rollup_with_fill_counts(
        impute.impute_screened(readings(spark, folder))
    )


def monthly_prevailing_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean wind direction and steadiness per station and month."""
    return rollup.monthly_prevailing_wind(readings(spark, folder))


def rain_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily rain totals against the hourly-window and deduplicated totals."""
    return rollup.rain_reconciliation(readings(spark, folder))


_EAST = "avg(sin(radians(wind_direction)))"
_NORTH = "avg(cos(radians(wind_direction)))"
_RESULTANT_LENGTH = f"sqrt({_EAST} ** 2 + {_NORTH} ** 2)"
_ANGLE = round_half_even_sql(f"(degrees(atan2({_EAST}, {_NORTH})) + 360) % 360")
_DIRECTION = f"if({_RESULTANT_LENGTH} >= 1e-9, {_ANGLE} % 360, NULL) AS wind_direction"

PREVAILING_WIND_SQL = (
    f"count(*) AS readings, {_DIRECTION}, {_RESULTANT_LENGTH} AS steadiness"
)


def _build_statistics_sql(agg_template: str) -> str:
    return f"""{expand_template(agg_template, ["temperature", "rh", "dew"])},
        {round_half_even_sql("coalesce(sum(rain), 0)")} AS rain, {_DIRECTION}, {expand_template(agg_template, ["wind_speed"])},
        {round_half_even_sql("max(wind_gust_speed)")} AS wind_gust_speed"""


HOURLY_STATISTICS_SQL = _build_statistics_sql(f"{round_half_even_sql('avg(@)')} AS @")
DAILY_STATISTICS_SQL = _build_statistics_sql(
    f"{round_half_even_sql('min(@)')} AS @_min, {round_half_even_sql('max(@)')} AS @_max, {round_half_even_sql('avg(@)')} AS @_mean"
)

HOURLY_ROLLUP_SQL = f"""
SELECT {UTC_HOUR} AS datetime_utc, station, {HOURLY_STATISTICS_SQL}
FROM observations WHERE {IN_FIRST_HALF_HOUR} GROUP BY 1, 2
"""

HOURLY_ROLLUP_CENTERED_SQL = f"""
SELECT {UTC_HOUR} AS datetime_utc, station, count(*) AS readings, {HOURLY_STATISTICS_SQL}
FROM (SELECT * REPLACE (datetime_utc + INTERVAL 30 MINUTE AS datetime_utc) FROM observations)
WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""

DAILY_ROLLUP_SQL = f"""
SELECT station, {UTC_DATE} AS date_utc, {DAILY_STATISTICS_SQL}
FROM observations WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""

DAILY_ROLLUP_SCREENED_SQL = f"""
SELECT station, {UTC_DATE} AS date_utc, count(*) AS readings,
    {expand_template("count(*) FILTER (@_imputed > 0)", joiner=" + ")} AS filled_cells,
    {expand_template("count(*) FILTER (@ IS NULL)", joiner=" + ")} AS missing_cells,
    {DAILY_STATISTICS_SQL}
FROM ({IMPUTE_SCREENED_SQL}) WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_PREVAILING_WIND_SQL = f"""
SELECT station, {UTC_MONTH} AS month_start, {PREVAILING_WIND_SQL}
FROM observations WHERE datetime_utc IS NOT NULL AND wind_direction IS NOT NULL GROUP BY 1, 2
"""

RAIN_RECONCILIATION_SQL = f"""
SELECT station, {UTC_DATE} AS date_utc,
    {round_half_even_sql("coalesce(sum(rain), 0)")} AS daily_rain,
    {round_half_even_sql(f"coalesce(sum(rain) FILTER ({IN_FIRST_HALF_HOUR}), 0)")} AS hourly_rain,
    {round_half_even_sql(f"coalesce(sum(rain) FILTER (NOT {IN_FIRST_HALF_HOUR}), 0)")} AS discarded_rain,
    {round_half_even_sql("coalesce(sum(rain) FILTER (copy_no = 1), 0)")} AS distinct_rain
FROM (
    SELECT *, row_number() OVER (PARTITION BY station, datetime_utc, {MEASURE_COLUMNS_SQL}) AS copy_no
    FROM observations WHERE datetime_utc IS NOT NULL
)
GROUP BY 1, 2
"""
