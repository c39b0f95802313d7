"""Cleaning queries for ``raw_readings``: export rows with standardized names and string values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES, STATION, TIME, TIME_TEXT_HEADERS
from stationwx.operators import cleaning, profile, timestamps
from stationwx.operators.columns import drop_columns_named
from stationwx.queries.plain_sql import expand_template, number, expand_union
from stationwx.sources.sinks import materialize_as_parquet
from stationwx.sources.tables import (
    READING_COLUMNS,
    UNWANTED_COLUMNS,
    WANTED_COLUMNS,
    read_table,
)
from stationwx.sources.workspace import materialize

LINE_KEYS = ("file_id", "line_no", STATION)


def unify_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's UTC timestamp and the source column it was parsed from."""
    df = timestamps.unify_timestamps(
        _read_raw_readings(spark, folder), source_as="time_source"
    )
    return df.select(*LINE_KEYS, TIME, "time_source")


def unify_timestamps_local(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's UTC timestamp, treating values without an offset as station local time."""
    stations_df = read_table(spark, folder, "stations")
    df = timestamps.unify_timestamps_local(
        _read_raw_readings(spark, folder), stations_df
    )
    return df.select(*LINE_KEYS, TIME, "zone_used")


def mask_constant_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Set a measure to null within each export file where it is constant."""
    df = _read_raw_readings(spark, folder).select(*LINE_KEYS, *MEASURES)
    return cleaning.mask_constant_columns_per_file(df, "file_id", MEASURES)


def drop_zero_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table without all-null and constant columns, and return each column's status."""
    df = _read_raw_readings(spark, folder)
    variation_df = materialize(cleaning.column_variation(df, READING_COLUMNS))
    materialize_as_parquet(cleaning.drop_zero_variance(df, variation_df), "varying")
    return variation_df


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the unwanted columns, then drop rows whose remaining readings are all null."""
    selected_df = drop_columns_named(
        _read_raw_readings(spark, folder), [*UNWANTED_COLUMNS, *TIME_TEXT_HEADERS]
    )
    return cleaning.drop_empty_rows(selected_df, WANTED_COLUMNS)


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table with ERROR sentinels set to null, and count them per station and measure."""
    df = _read_raw_readings(spark, folder)
    materialize_as_parquet(
        cleaning.null_sentinels(df, READING_COLUMNS), "without-errors"
    )
    return cleaning.sentinel_counts(df, MEASURES)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the core measures and station pressure to numbers, using null for non-numeric text."""
    columns = [*MEASURES, "stn_press"]
    return cleaning.coerce_numeric(_read_raw_readings(spark, folder), columns).select(
        *LINE_KEYS, *columns
    )


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table with reading columns downcast to their smallest types; return those types."""
    df = _read_raw_readings(spark, folder)
    types_df = materialize(cleaning.infer_storage_types(df, READING_COLUMNS))
    materialize_as_parquet(cleaning.downcast_types(df, types_df), "narrow")
    return types_df


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings, keeping the first occurrence of each along with its copy count."""
    df = timestamps.unify_timestamps(_read_raw_readings(spark, folder)).select(
        *LINE_KEYS, TIME, *WANTED_COLUMNS
    )
    return cleaning.drop_duplicate_rows(df, ["file_id", "line_no"])


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's null percentage and rank the five columns with the most nulls."""
    return profile.null_profile(_read_raw_readings(spark, folder))


def _read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_readings")


def parsed_time_sql(text_sql: str) -> str:
    """Build DuckDB SQL that parses a string into a naive UTC timestamp, or null if invalid."""
    date = r"(?:\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d)"
    time = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
    pattern = rf"'^({date})[ T]({time})(?: ?(?:Z|([+-])(\d\d):?([0-5]\d)))?$'"
    date, time, sign, hours, minutes = (
        f"regexp_extract({text_sql}, {pattern}, {group})" for group in range(1, 6)
    )
    formats = (
        "['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']"
    )
    offset = f"coalesce(TRY_CAST({hours} AS INT) * 60 + TRY_CAST({minutes} AS INT), 0)"
    return f"""CASE WHEN {offset} <= 1080 THEN try_strptime({date} || ' ' || {time}, {formats})
        - to_minutes(if({sign} = '-', -1, 1) * {offset}) END"""


DATE_AND_TIME_SQL = parsed_time_sql(
    "trim(date_text, ' ') || ' ' || trim(time_text, ' ')"
)

_TIMESTAMPED_READINGS = f"""(
    SELECT *, timezone('UTC', coalesce(own, joined, split)) AS datetime_utc
    FROM (
        SELECT *,
            {parsed_time_sql("trim(datetime_utc_text, ' ')")} AS own,
            {parsed_time_sql("trim(date_time_text, ' ')")} AS joined,
            {DATE_AND_TIME_SQL} AS split
        FROM raw_readings
    )
)"""

_NORMALIZED_VALUE = f"coalesce(CAST({number('@')} + 0.0 AS VARCHAR), @)"

UNIFY_TIMESTAMPS_SQL = f"""
SELECT file_id, line_no, station, datetime_utc,
    CASE WHEN own IS NOT NULL THEN 'datetime_utc' WHEN joined IS NOT NULL THEN 'date_time'
        WHEN split IS NOT NULL THEN 'date_and_time' END AS time_source
FROM {_TIMESTAMPED_READINGS}
"""

UNIFY_TIMESTAMPS_LOCAL_SQL = f"""
SELECT file_id, line_no, station,
    if(zone_used IS NULL, datetime_utc, least(
        timezone(zone_used, split),
        if(timezone(zone_used, earlier) = split, earlier, NULL)
    )) AS datetime_utc,
    zone_used
FROM (
    SELECT *,
        CASE WHEN coalesce(own, joined) IS NULL AND split IS NOT NULL
            AND NOT regexp_matches(time_text, '[Z+-]') THEN time_zone END AS zone_used,
        timezone(time_zone, split - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS earlier
    FROM {_TIMESTAMPED_READINGS} LEFT JOIN stations USING (station)
)
"""

MASK_CONSTANT_PER_FILE_SQL = f"""
SELECT file_id, line_no, station, {expand_template("if(@_varies, @, NULL) AS @")}
FROM raw_readings JOIN (
    SELECT file_id, {expand_template(f"count(DISTINCT {_NORMALIZED_VALUE}) > 1 AS @_varies")}
    FROM raw_readings GROUP BY file_id
) USING (file_id)
"""

DROP_ZERO_VARIANCE_SQL = expand_union(
    f"""SELECT '@' AS column_name, count(@) AS filled_cells,
        CASE count(DISTINCT {_NORMALIZED_VALUE})
            WHEN 0 THEN 'all_null' WHEN 1 THEN 'constant' ELSE 'kept' END AS verdict
    FROM raw_readings""",
    READING_COLUMNS,
)

DROP_EMPTY_ROWS_SQL = f"""
SELECT file_id, line_no, station, {expand_template("@", WANTED_COLUMNS)}
FROM raw_readings WHERE coalesce({expand_template("@", WANTED_COLUMNS)}) IS NOT NULL
"""

NULL_SENTINELS_SQL = expand_union(
    f"""SELECT station, '@' AS measure, count(*) AS total_rows,
        count(*) FILTER (@ = 'ERROR') AS error_cells,
        count(*) FILTER (@ IS NULL) AS null_cells,
        count(*) FILTER (@ != 'ERROR' AND {number("@")} IS NULL) AS other_text_cells
    FROM raw_readings GROUP BY station"""
)

COERCE_NUMERIC_SQL = f"""
SELECT file_id, line_no, station, {expand_template(number("@") + " AS @", [*MEASURES, "stn_press"])}
FROM raw_readings
"""

NARROW_TYPES_SQL = expand_union(
    f"""SELECT '@' AS column_name, count(v) AS number_count, min(v) AS min_value,
        max(v) AS max_value,
        CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(v = floor(v) AND v BETWEEN -128 AND 127) THEN 'tinyint'
            WHEN bool_and(v = floor(v) AND v BETWEEN -32768 AND 32767) THEN 'smallint'
            WHEN bool_and(v = floor(v) AND v >= -pow(2, 31) AND v < pow(2, 31)) THEN 'int'
            WHEN bool_and(v = floor(v) AND v >= -pow(2, 63) AND v < pow(2, 63)) THEN 'bigint'
            WHEN count(*) FILTER (abs(TRY_CAST(v AS FLOAT)::DOUBLE - v) <= 0.0005) = count(v)
                THEN 'float'
            ELSE 'double' END AS storage_type
    FROM (SELECT {number("@")} AS v FROM raw_readings)""",
    READING_COLUMNS,
)

DROP_DUPLICATE_ROWS_SQL = f"""
SELECT file_id, line_no, station, datetime_utc, {expand_template("@", WANTED_COLUMNS)},
    count(*) OVER alike AS copies
FROM {_TIMESTAMPED_READINGS}
WINDOW alike AS (PARTITION BY station, datetime_utc, {expand_template("@", WANTED_COLUMNS)})
QUALIFY row_number() OVER (alike ORDER BY file_id, line_no) = 1
"""

_NULL_COUNTS = expand_union(
    """SELECT '@' AS column_name, count(*) - count(@) AS null_count,
        100 * (count(*) - count(@)) / nullif(count(*), 0) AS null_percent FROM raw_readings""",
    [*LINE_KEYS, *TIME_TEXT_HEADERS, *READING_COLUMNS],
)

NULL_PROFILE_SQL = f"""
SELECT * EXCLUDE (place), if(null_count > 0 AND place <= 5, place, NULL)::INT AS top_rank
FROM (
    SELECT *, row_number() OVER (ORDER BY null_count DESC, column_name) AS place
    FROM ({_NULL_COUNTS})
)
"""
