"""Queries that run each streaming job by replaying a full table in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import SLOW_VARYING_MEASURES
from stationwx.queries.filling import INTERPOLATE_TIME_SQL, forward_backward_fill_sql
from stationwx.queries.plain_sql import (
    SERIES_WINDOW,
    MEASURE_COLUMNS_SQL,
    UTC_DATE,
    UTC_HOUR,
    expand_template,
    expand_union,
)
from stationwx.queries.rollups import DAILY_STATISTICS_SQL, HOURLY_STATISTICS_SQL
from stationwx.sources.tables import read_table
from stationwx.sources.workspace import create_temp_folder
from stationwx.streaming.feed import StreamingJob, replay_as_stream
from stationwx.streaming.gap_fill import GapFill
from stationwx.streaming.monitors import MissingRateMonitor, ReportingPeriods
from stationwx.streaming.readings import BoundsAlerts, DistinctReadings, ExportIngest
from stationwx.streaming.rollups import DailyRollup, HourlyRollup


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each logger export as it arrives, and append its rows exactly once."""
    job = ExportIngest(spark, create_temp_folder(spark, "export-ingest"))
    files = read_table(spark, folder, "logger_files")
    stream = replay_as_stream(
        files, ["modified_at", "file_path"], f"{job.folder}/inbox"
    )
    return job.catch_up(stream).drop("other_measures")


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update full-hour aggregates, including late-arriving readings."""
    return _backfill(HourlyRollup(spark, create_temp_folder(spark, "hourly")), folder)


def stream_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily aggregates, deduplicating redelivered rows to avoid double-counting rain."""
    return _backfill(DailyRollup(spark, create_temp_folder(spark, "daily")), folder)


def stream_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, emitting each distinct reading exactly once."""
    return _backfill(
        DistinctReadings(spark, create_temp_folder(spark, "distinct")), folder
    )


def stream_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill short gaps in the stream, updating imputed values as newer or late readings arrive."""
    return _backfill(GapFill(spark, create_temp_folder(spark, "gap-fill")), folder)


def stream_gate_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Record when a sensor's missing rate crosses the imputation eligibility threshold."""
    return _backfill(
        MissingRateMonitor(spark, create_temp_folder(spark, "gate")), folder
    )


def stream_bounds_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each out-of-range reading as it arrives."""
    stations = read_table(spark, folder, "stations")
    return _backfill(
        BoundsAlerts(spark, create_temp_folder(spark, "alerts"), stations), folder
    )


def stream_reporting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each station's readings into continuous reporting periods to identify outages."""
    return _backfill(
        ReportingPeriods(spark, create_temp_folder(spark, "periods")), folder
    )


def _backfill(job: StreamingJob, folder: str) -> DataFrame:
    observations = read_table(job.spark, folder, "observations")
    return job.catch_up(
        replay_as_stream(observations, ["received_at", "obs_id"], f"{job.folder}/inbox")
    )


WHOLE_HOUR_ROLLUP_SQL = f"""
SELECT {UTC_HOUR} AS datetime_utc, station, count(*) AS readings, {HOURLY_STATISTICS_SQL}
FROM observations WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_READINGS_SQL = (
    f"SELECT DISTINCT station, datetime_utc, {MEASURE_COLUMNS_SQL} FROM observations"
)

DISTINCT_DAILY_ROLLUP_SQL = f"""
SELECT station, {UTC_DATE} AS date_utc, count(*) AS readings, {DAILY_STATISTICS_SQL}
FROM ({DISTINCT_READINGS_SQL}) WHERE datetime_utc IS NOT NULL GROUP BY 1, 2
"""

INTERPOLATE_AND_CARRY_SQL = f"""
SELECT obs_id, station, datetime_utc, {expand_template(forward_backward_fill_sql("@") + " AS @", SLOW_VARYING_MEASURES)}
FROM ({INTERPOLATE_TIME_SQL}) WHERE datetime_utc IS NOT NULL
"""

_CUMULATIVE_MISSING_COUNTS = """SELECT station, '@' AS measure, received_date,
    (sum(count(*)) OVER so_far)::BIGINT AS total_rows,
    (sum(count(*) - count(@)) OVER so_far)::BIGINT AS missing_count
FROM (SELECT *, timezone('UTC', received_at)::DATE AS received_date FROM observations)
GROUP BY station, received_date
WINDOW so_far AS (PARTITION BY station ORDER BY received_date)"""

GATE_CROSSINGS_SQL = f"""
SELECT *
FROM (SELECT *, 4 * missing_count < total_rows AS eligible FROM ({expand_union(_CUMULATIVE_MISSING_COUNTS)}))
QUALIFY eligible
    IS DISTINCT FROM lag(eligible) OVER (PARTITION BY station, measure ORDER BY received_date)
"""

BOUNDS_ALERTS_SQL = """
SELECT obs_id, station, datetime_utc, area_id, measure, reading, action
FROM (
    SELECT *, 'temperature' AS measure, temperature AS reading, 'nulled' AS action
    FROM observations WHERE abs(temperature) > 40
    UNION ALL SELECT *, 'rh', rh, 'clipped' FROM observations WHERE rh NOT BETWEEN 0 AND 100
    UNION ALL SELECT *, 'dew', dew, 'nulled' FROM observations WHERE abs(dew) > 100
) LEFT JOIN stations USING (station)
"""

REPORTING_PERIODS_SQL = f"""
SELECT station, min(datetime_utc) AS first_time, max(datetime_utc) AS last_time,
    count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (resumes) OVER ({SERIES_WINDOW}) AS period
    FROM (
        SELECT *, datetime_utc > lag(datetime_utc) OVER ({SERIES_WINDOW}) + INTERVAL 3 HOUR AS resumes
        FROM observations WHERE datetime_utc IS NOT NULL
    )
)
GROUP BY station, period
"""
