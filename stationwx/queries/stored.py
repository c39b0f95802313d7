"""Sorted exports of ``observations`` and incremental updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES
from stationwx.plans import export
from stationwx.plans.incremental import CurrentReadings, DailyTable, split_by_arrival
from stationwx.queries.filling import ROW_KEYS
from stationwx.queries.plain_sql import MEASURE_COLUMNS_SQL, UTC_DATE
from stationwx.queries.rollups import DAILY_STATISTICS_SQL
from stationwx.sources.tables import read_table
from stationwx.sources.workspace import create_temp_folder


def export_by_station_time(spark: SparkSession, folder: str) -> DataFrame:
    """Export all observations to CSV sorted by station and timestamp, then read them back."""
    observations = read_table(spark, folder, "observations")
    exported = export.export_by_station_time(
        observations, create_temp_folder(spark, "export")
    )
    return exported.select(*ROW_KEYS, *MEASURES, "row_no")


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write all observations globally sorted by timestamp and return their row numbers."""
    observations = read_table(spark, folder, "observations")
    path = f"{create_temp_folder(spark, 'sorted')}/observations"
    return export.store_in_time_order(observations, path).select(*ROW_KEYS, "row_no")


def upsert_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert observations in batches, keeping the latest row per station and timestamp."""
    current_readings = CurrentReadings(spark, create_temp_folder(spark, "current"))
    for batch in split_by_arrival(
        read_table(spark, folder, "observations"), "received_at", 3
    ):
        current_readings.merge(batch)
    return current_readings.table.read()


def daily_refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily table from on-time rows, then refresh days with late-arriving rows."""
    observations = read_table(spark, folder, "observations")
    daily = DailyTable(spark, create_temp_folder(spark, "daily"))
    daily.build(observations.where(f"NOT {daily.is_late}"))
    daily.refresh(observations, observations.where(daily.is_late))
    return daily.table.read()


EXPORT_BY_STATION_TIME_SQL = f"""
SELECT obs_id, station, datetime_utc, {MEASURE_COLUMNS_SQL},
    row_number() OVER (ORDER BY station, datetime_utc NULLS LAST, obs_id) AS row_no
FROM observations
"""

SORT_BY_TIME_SQL = """
SELECT obs_id, station, datetime_utc,
    row_number() OVER (ORDER BY datetime_utc NULLS LAST, obs_id) AS row_no
FROM observations
"""

UPSERT_OBSERVATIONS_SQL = f"""
SELECT station, datetime_utc, obs_id, {MEASURE_COLUMNS_SQL}, received_at,
    min(received_at) OVER same_key AS first_received_at
FROM observations WHERE datetime_utc IS NOT NULL
WINDOW same_key AS (PARTITION BY station, datetime_utc)
QUALIFY row_number() OVER (same_key ORDER BY received_at DESC, obs_id DESC) = 1
"""

DAILY_REFRESH_INCREMENTAL_SQL = f"""
SELECT station, {UTC_DATE} AS date_utc,
    CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END
        AS outcome,
    count(*) FILTER (late) AS late_rows, {DAILY_STATISTICS_SQL}
FROM (SELECT *, received_at > datetime_utc + INTERVAL 48 HOUR AS late FROM observations)
WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""
