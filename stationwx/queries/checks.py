"""Data quality checks for faulty sensors, clocks and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import STATION, TIME
from stationwx.operators import faults
from stationwx.operators.timestamps import unify_timestamps
from stationwx.queries.cleaning import DROP_DUPLICATE_ROWS_SQL
from stationwx.queries.filling import FIRST_PER_TIME_SQL
from stationwx.queries.plain_sql import UTC_DATE, expand_union, apply_bounds_sql
from stationwx.sources.tables import WANTED_COLUMNS, read_table


def sensor_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days on which each sensor reported a constant value, suggesting it was stuck."""
    return faults.sensor_persistence(read_table(spark, folder, "observations"))


def spike_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that are within bounds but spike relative to both adjacent readings."""
    return faults.spike_readings(read_table(spark, folder, "observations"))


def clock_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize missing, future and clock-reset timestamps by station and received date."""
    return faults.clock_faults(read_table(spark, folder, "observations"))


def reporting_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's most common reporting interval, regularity and completeness."""
    return faults.reporting_cadence(read_table(spark, folder, "observations"))


def export_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each export that duplicate previously delivered readings."""
    df = unify_timestamps(read_table(spark, folder, "raw_readings"))
    return faults.export_overlap(
        df.select("file_id", STATION, TIME, *WANTED_COLUMNS), "file_id"
    )


SENSOR_PERSISTENCE_SQL = expand_union(
    f"""SELECT station, '@' AS measure, count(*) AS checked_days, min(spread) AS smallest_range,
        count(*) FILTER (spread = 0) AS stuck_days,
        max(date_utc) FILTER (spread = 0) AS last_stuck_date
    FROM (
        SELECT station, {UTC_DATE} AS date_utc, max(@) - min(@) AS spread
        FROM observations WHERE @ IS NOT NULL
        GROUP BY 1, 2 HAVING max(datetime_utc) >= min(datetime_utc) + INTERVAL 3 HOUR
    )
    GROUP BY station""",
    ["temperature", "rh", "dew", "wind_direction", "wind_speed"],
)

SPIKE_READINGS_SQL = expand_union(
    f"""SELECT station, datetime_utc, '@' AS measure, @ AS reading,
        if(abs(rise) < abs(fall), rise, fall) AS jump
    FROM (
        SELECT *, @ - lag(@) OVER series AS rise, @ - lead(@) OVER series AS fall
        FROM {apply_bounds_sql(FIRST_PER_TIME_SQL)} WHERE @ IS NOT NULL
        WINDOW series AS (PARTITION BY station ORDER BY datetime_utc)
        QUALIFY lag(datetime_utc) OVER series >= datetime_utc - INTERVAL 1 HOUR
            AND lead(datetime_utc) OVER series <= datetime_utc + INTERVAL 1 HOUR
    )
    WHERE sign(rise) = sign(fall) AND abs(jump) > if('@' = 'rh', 15, 3)""",
    ["temperature", "rh", "dew"],
)

CLOCK_FAULTS_SQL = """
SELECT station, timezone('UTC', received_at)::DATE AS received_date,
    CASE WHEN datetime_utc IS NULL THEN 'missing'
        WHEN datetime_utc > received_at + INTERVAL 10 MINUTE THEN 'ahead'
        WHEN datetime_utc < received_at - INTERVAL 8760 HOUR THEN 'reset' END AS fault,
    count(*) AS readings, min(datetime_utc) AS first_time, max(datetime_utc) AS last_time
FROM observations WHERE fault IS NOT NULL GROUP BY ALL
"""

REPORTING_CADENCE_SQL = """
WITH clocks AS (
    SELECT *, epoch(datetime_utc) - epoch(received_at) BETWEEN -365 * 86400 AND 600 AS is_right
    FROM observations
), steps AS (
    SELECT station, t - lag(t) OVER (PARTITION BY station ORDER BY t) AS step
    FROM (SELECT DISTINCT station, epoch_us(datetime_utc) AS t FROM clocks WHERE is_right)
    QUALIFY step IS NOT NULL
), usual AS (
    SELECT station, step AS most_common FROM steps GROUP BY station, step
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, step) = 1
)
SELECT station, count(*) AS intervals, most_common / 60e6 AS usual_minutes,
    100 * count(*) FILTER (step = most_common) / count(*) AS regular_percent,
    100 * (count(*) + 1) / (sum(step) // most_common + 1) AS complete_percent,
    (SELECT count(*) FROM clocks WHERE clocks.station = steps.station AND NOT is_right)
        AS wrong_clock_rows
FROM steps JOIN usual USING (station) GROUP BY station, most_common
"""

EXPORT_OVERLAP_SQL = f"""
WITH firsts AS ({DROP_DUPLICATE_ROWS_SQL})
SELECT *, row_count - new_rows AS repeated_rows
FROM (
    SELECT file_id, count(*) AS row_count,
        (SELECT count(*) FROM firsts WHERE firsts.file_id = raw_readings.file_id) AS new_rows
    FROM raw_readings GROUP BY file_id
)
"""
