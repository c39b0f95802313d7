"""Profiling and data quality reports for ``observations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.operators import impute, profile, quality
from stationwx.queries.filling import IMPUTE_TIERED_SQL, readings
from stationwx.queries.plain_sql import (
    CLIPPED_RH,
    MAGNUS_RH,
    MEASURE_COLUMNS_SQL,
    UTC_MONTH,
    round_half_even_sql,
    expand_union,
)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report null counts, flag counts and exact stats after imputation, per station and overall."""
    return quality.quality_report(
        impute.impute_tiered(readings(spark, folder), bypass=True)
    )


def quality_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of the readings as received, per station and overall."""
    return quality.quality_stats_approx(readings(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the table's row count, station count, time range and duplicate count."""
    return profile.dataset_summary(readings(spark, folder))


def station_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stations by row count and report each station's time range."""
    return profile.station_row_counts(readings(spark, folder))


def duplicates_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicates and timestamps with conflicting values for each station."""
    return profile.duplicates_by_station(readings(spark, folder))


def station_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct timestamps, hours and days as a quick check for overlap and sparse data."""
    return quality.station_coverage_approx(readings(spark, folder))


def humidity_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare measured and derived humidity per station and month to detect sensor drift."""
    return quality.humidity_consistency(readings(spark, folder))


QUALITY_REPORT_SQL = f"""
WITH filled AS MATERIALIZED ({IMPUTE_TIERED_SQL})
SELECT if(grouping(place) = 1, 'ALL_STATIONS', place) AS station, grouping(place) = 1 AS is_total,
    name AS "column", count(*) AS total_rows, count(*) - count(v) AS missing_count,
    {round_half_even_sql("100 * (count(*) - count(v)) / count(*)")} AS missing_percent,
    count(*) FILTER (flag = 0) AS original_data_count,
    count(*) FILTER (flag = 1) AS interpolated_count,
    count(*) FILTER (flag = 2) AS forward_backward_filled_count,
    count(*) FILTER (flag = 3) AS calculated_count,
    count(*) FILTER (flag > 0) AS total_imputed_count,
    {round_half_even_sql("100 * count(*) FILTER (flag > 0) / count(*)")} AS imputation_percent,
    {round_half_even_sql("avg(v)")} AS mean, {round_half_even_sql("quantile_cont(v, 0.5)")} AS median,
    {round_half_even_sql("min(v)")} AS min, {round_half_even_sql("max(v)")} AS max,
    {round_half_even_sql("quantile_cont(v, 0.25)")} AS q1, {round_half_even_sql("quantile_cont(v, 0.75)")} AS q3,
    {round_half_even_sql("quantile_cont(v, 0.75) - quantile_cont(v, 0.25)")} AS iqr
FROM ({expand_union("SELECT station AS place, '@' AS name, @ AS v, @_imputed AS flag FROM filled")})
GROUP BY GROUPING SETS ((place, name), (name))
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT station) AS station_count,
    min(datetime_utc) AS first_time, max(datetime_utc) AS last_time,
    count(*) - count(datetime_utc) AS untimed_rows,
    count(*) - count(DISTINCT (station, datetime_utc, {MEASURE_COLUMNS_SQL})) AS duplicate_rows,
    100 * duplicate_rows / nullif(row_count, 0) AS duplicate_percent
FROM observations
"""

STATION_ROW_COUNTS_SQL = """
SELECT station, count(*) AS row_count, min(datetime_utc) AS first_time,
    max(datetime_utc) AS last_time, row_number() OVER (ORDER BY count(*) DESC, station) AS size_rank
FROM observations GROUP BY station
"""

DUPLICATES_BY_STATION_SQL = f"""
SELECT station, count(*) FILTER (copies > 1) AS duplicate_rows,
    count(*) FILTER (copy_no > 1) AS surplus_rows,
    count(DISTINCT datetime_utc) FILTER (copies < at_that_time) AS conflicting_times
FROM (
    SELECT *, count(*) OVER alike AS copies, row_number() OVER alike AS copy_no,
        count(*) OVER (PARTITION BY station, datetime_utc) AS at_that_time
    FROM observations WINDOW alike AS (PARTITION BY station, datetime_utc, {MEASURE_COLUMNS_SQL})
)
GROUP BY station HAVING duplicate_rows + conflicting_times > 0
"""

HUMIDITY_CONSISTENCY_SQL = f"""
SELECT station, {UTC_MONTH} AS month_start, count(*) AS readings, avg(difference) AS mean_diff,
    avg(abs(difference)) AS mean_abs_diff, max(abs(difference)) AS max_abs_diff
FROM (SELECT *, {CLIPPED_RH} - {MAGNUS_RH} AS difference FROM observations)
WHERE datetime_utc IS NOT NULL AND rh IS NOT NULL AND abs(temperature) <= 40 AND abs(dew) <= 100
GROUP BY 1, 2
"""
