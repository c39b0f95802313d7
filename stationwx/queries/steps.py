"""Individual pipeline steps, exposed as queries so each can be inspected in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import (
    EXCLUDED_HEADER_KEYWORDS,
    MEASURE_HEADERS,
    MEASURES,
    SLOW_VARYING_MEASURES,
    STATION,
    TIME,
    EXCLUDED_HEADERS,
    flag_of,
)
from stationwx.functions import times, weather
from stationwx.functions.quoting import strings
from stationwx.operators import (
    bounds,
    columns,
    fills,
    headers,
    ordering,
    profile,
    quality,
    rollup,
)
from stationwx.operators.columns import derive
from stationwx.plans.clean import unite_sources
from stationwx.plans.ingest import Inputs, load_sources
from stationwx.plans.light_run import LISTED_CELLS
from stationwx.queries import plain_sql
from stationwx.queries.cleaning import (
    DATE_AND_TIME_SQL,
    LINE_KEYS,
    NULL_PROFILE_SQL,
    parsed_time_sql,
)
from stationwx.queries.filling import (
    APPLY_BOUNDS_SQL,
    FILL_BY_RULES_SQL,
    IMPUTE_TIERED_SQL,
    ROW_KEYS,
    forward_backward_fill_sql,
    impute_tiered,
    readings,
)
from stationwx.queries.plain_sql import MEASURE_COLUMNS_SQL, expand_template
from stationwx.queries.quality import QUALITY_REPORT_SQL
from stationwx.queries.rollups import PREVAILING_WIND_SQL
from stationwx.sources import csv_parts, exports
from stationwx.sources.tables import read_table


def station_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the station name from each export file's directory."""
    return exports.station_from_path(
        read_table(spark, folder, "logger_files").select("file_path")
    )


def scan_with_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines after the header as UTF-8, falling back to Latin-1 per file."""
    lines = csv_parts.explode_lines(
        _read_export_parts(spark, folder), ["file_path", "encoding"]
    )
    return lines.select("file_path", "encoding", "line_no", "line")


def scan_skip_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Skip malformed lines and return the rest with the number of padded fields in each."""
    lines = csv_parts.explode_data_lines(
        _read_export_parts(spark, folder), ["file_path"]
    )
    return lines.selectExpr(
        "file_path", "line_no", "line", "column_count - size(fields) AS padded"
    )


def truncate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Strip units and serial numbers from headers and count occurrences of each raw header."""
    parsed_files = exports.parse_export_files(read_table(spark, folder, "logger_files"))
    inline_expr = "inline(arrays_zip(headers, short_names)) AS (header, short_name)"
    header_pairs = headers.truncate_headers(parsed_files).selectExpr(inline_expr)
    return columns.summarize(
        header_pairs, ["header", "short_name"], {"uses": "count(1)"}
    )


def keep_first_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each export line's core measures as strings, using the first matching column."""
    canonical_parts = headers.canonicalize_headers(_read_export_parts(spark, folder))
    measure_headers = strings(MEASURE_HEADERS.values())
    lines = csv_parts.read_cells(
        canonical_parts, "names", ["file_path"], cells=measure_headers
    )
    return csv_parts.unpack_array(lines, "cells", MEASURES)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union all export and archive lines, listing their values by canonical column name."""
    parts = load_sources(Inputs.from_tables(spark, folder))
    unioned = unite_sources(headers.canonicalize_headers(parts))
    return unioned.rows.selectExpr(
        "source", "line_no", STATION, f"{LISTED_CELLS} AS cells"
    )


def drop_columns_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Drop logger metadata columns from the raw readings by keyword."""
    return columns.drop_columns_matching(
        read_table(spark, folder, "raw_readings"), EXCLUDED_HEADER_KEYWORDS
    )


def drop_columns_named(spark: SparkSession, folder: str) -> DataFrame:
    """Drop columns that are irrelevant to weather analysis from the raw readings by name."""
    excluded_columns = (header.lower().replace(" ", "_") for header in EXCLUDED_HEADERS)
    return columns.drop_columns_named(
        read_table(spark, folder, "raw_readings"), excluded_columns
    )


def parse_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the two datetime string columns as UTC timestamps."""
    timestamp_exprs = {
        c: times.parse_utc(f"trim({c}_text)") for c in ("datetime_utc", "date_time")
    }
    return derive(read_table(spark, folder, "raw_readings"), timestamp_exprs).select(
        *LINE_KEYS, *timestamp_exprs
    )


def combine_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the separate date and time columns into a timestamp."""
    timestamp_exprs = {TIME: times.combine_date_time("date_text", "time_text")}
    return derive(read_table(spark, folder, "raw_readings"), timestamp_exprs).select(
        *LINE_KEYS, TIME
    )


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows in the raw readings."""
    return profile.duplicate_summary(read_table(spark, folder, "raw_readings"))


def top_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five columns with the highest null counts in the raw readings."""
    return profile.top_missing_columns(read_table(spark, folder, "raw_readings"))


def keys_first(spark: SparkSession, folder: str) -> DataFrame:
    """Move the timestamp and station columns first to match the published column order."""
    return columns.move_keys_first(read_table(spark, folder, "observations"))


def select_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Select the rollup input columns: timestamp, station and numeric measures."""
    return columns.select_measures(
        read_table(spark, folder, "observations"), ids=["obs_id"]
    )


def sort_by_station_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sort observations by station and timestamp to match the all-data table."""
    return ordering.sort_by_station_time(readings(spark, folder), ["obs_id"])


def filter_near_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to the observations included in the hourly rollup."""
    return rollup.filter_near_hour(readings(spark, folder))


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each observation's UTC hour bucket and minutes past the hour."""
    minutes_expr = f"{times.micros_into_hour(TIME)} / {times.MINUTE}"
    bucket_exprs = {"hour_start": times.hour_bucket(TIME), "minutes_past": minutes_expr}
    return derive(readings(spark, folder, ()), bucket_exprs)


def day_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each observation's UTC date."""
    return derive(readings(spark, folder, ()), {rollup.DATE: times.day_bucket(TIME)})


def relative_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Derive relative humidity from each observation's temperature and dew point."""
    rh_expr = weather.relative_humidity("temperature", "dew")
    return readings(spark, folder).selectExpr(*ROW_KEYS, f"{rh_expr} AS implied_rh")


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Round measures half to even at two decimal places after imputation."""
    return rollup.round_measures(
        impute_tiered(spark, folder).select(*ROW_KEYS, *MEASURES), MEASURES
    )


def circular_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the circular mean of wind direction over each station's full history."""
    return rollup.prevailing_wind(readings(spark, folder), [STATION])


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the slow-varying measures by up to six rows."""
    return fills.forward_fill(readings(spark, folder, SLOW_VARYING_MEASURES))


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Backward-fill the slow-varying measures by up to three rows."""
    return fills.backward_fill(readings(spark, folder, SLOW_VARYING_MEASURES))


def fill_rain_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing rain values with zero for gauges with a low missing rate."""
    return _fill_by_rule(spark, folder, "rain")


def fill_gust_from_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing gust speeds with the wind speed."""
    return _fill_by_rule(spark, folder, "wind_gust_speed")


def fill_rh_from_dew(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing humidity with the value derived from temperature and dew point."""
    return _fill_by_rule(spark, folder, "rh")


def imputation_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the imputation flags: 0 for an original value, otherwise the applicable tier."""
    return impute_tiered(spark, folder).drop(*MEASURES)


def bound_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Set out-of-range temperatures to null."""
    return bounds.apply_bounds(readings(spark, folder, ["temperature"]))


def clip_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Clip humidity to the range [0, 100]."""
    return bounds.apply_bounds(readings(spark, folder, ["rh"]))


def bound_dew(spark: SparkSession, folder: str) -> DataFrame:
    """Set out-of-range dew points to null."""
    return bounds.apply_bounds(readings(spark, folder, ["dew"]))


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and imputed values for the quality report."""
    return quality.quality_counts(impute_tiered(spark, folder))


def quality_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, min, max and exact quartiles for the quality report."""
    return quality.quality_stats(impute_tiered(spark, folder))


def _read_export_parts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_parts(read_table(spark, folder, "logger_files"))


def _fill_by_rule(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    filled = fills.fill_by_rules(readings(spark, folder), [measure])
    return filled.select(*ROW_KEYS, measure, flag_of(measure))


_ROW_KEYS_SQL = "obs_id, station, datetime_utc"
_RULE_FILL_TEMPLATE = f"SELECT {_ROW_KEYS_SQL}, @, @_imputed FROM ({FILL_BY_RULES_SQL})"
_BOUNDS_TEMPLATE = f"SELECT {_ROW_KEYS_SQL}, @ FROM ({APPLY_BOUNDS_SQL})"
_STATISTICS = "mean, median, min, max, q1, q3, iqr"

DROP_COLUMNS_MATCHING_SQL = "SELECT * EXCLUDE (battery, serial_no) FROM raw_readings"
DROP_COLUMNS_NAMED_SQL = (
    "SELECT * EXCLUDE (solar_radiation, water_level) FROM raw_readings"
)
PARSE_UTC_SQL = f"""
SELECT file_id, line_no, station,
    timezone('UTC', {parsed_time_sql("trim(datetime_utc_text, ' ')")}) AS datetime_utc,
    timezone('UTC', {parsed_time_sql("trim(date_time_text, ' ')")}) AS date_time
FROM raw_readings
"""
COMBINE_DATE_TIME_SQL = f"""
SELECT file_id, line_no, station, timezone('UTC', {DATE_AND_TIME_SQL}) AS datetime_utc
FROM raw_readings
"""
DUPLICATE_SUMMARY_SQL = """
SELECT *, 100 * duplicate_rows / nullif(row_count, 0) AS duplicate_percent
FROM (
    SELECT count(*) AS row_count, count(*) - count(DISTINCT r) AS duplicate_rows FROM raw_readings r
)
"""
TOP_MISSING_COLUMNS_SQL = (
    f"SELECT * FROM ({NULL_PROFILE_SQL}) WHERE top_rank IS NOT NULL"
)
KEYS_FIRST_SQL = f"SELECT datetime_utc, station, obs_id, {MEASURE_COLUMNS_SQL}, received_at FROM observations"
SELECT_MEASURES_SQL = (
    f"SELECT datetime_utc, station, {MEASURE_COLUMNS_SQL} FROM observations"
)
SORT_BY_STATION_TIME_SQL = (
    f"SELECT {_ROW_KEYS_SQL}, {MEASURE_COLUMNS_SQL} FROM observations ORDER BY 2, 3, 1"
)
FILTER_NEAR_HOUR_SQL = f"SELECT {_ROW_KEYS_SQL}, {MEASURE_COLUMNS_SQL} FROM observations WHERE {plain_sql.IN_FIRST_HALF_HOUR}"
HOUR_BUCKET_SQL = f"""
SELECT {_ROW_KEYS_SQL}, {plain_sql.UTC_HOUR} AS hour_start,
    (epoch_us(datetime_utc) - epoch_us(hour_start)) / 60e6 AS minutes_past
FROM observations
"""
DAY_BUCKET_SQL = (
    f"SELECT {_ROW_KEYS_SQL}, {plain_sql.UTC_DATE} AS date_utc FROM observations"
)
RELATIVE_HUMIDITY_SQL = (
    f"SELECT {_ROW_KEYS_SQL}, {plain_sql.MAGNUS_RH} AS implied_rh FROM observations"
)
ROUND_MEASURES_SQL = f"""
SELECT {_ROW_KEYS_SQL}, {expand_template(plain_sql.round_half_even_sql("@") + " AS @")} FROM ({IMPUTE_TIERED_SQL})
"""
CIRCULAR_MEAN_SQL = f"""
SELECT station, {PREVAILING_WIND_SQL} FROM observations WHERE wind_direction IS NOT NULL GROUP BY 1
"""
FORWARD_FILL_SQL = f"""
SELECT {_ROW_KEYS_SQL}, {expand_template(forward_backward_fill_sql("@", backward=0) + " AS @", SLOW_VARYING_MEASURES)} FROM observations
"""
BACKWARD_FILL_SQL = f"""
SELECT {_ROW_KEYS_SQL}, {expand_template(forward_backward_fill_sql("@", forward=0) + " AS @", SLOW_VARYING_MEASURES)} FROM observations
"""
FILL_RAIN_ZERO_SQL = expand_template(_RULE_FILL_TEMPLATE, ["rain"])
FILL_GUST_FROM_WIND_SQL = expand_template(_RULE_FILL_TEMPLATE, ["wind_gust_speed"])
FILL_RH_FROM_DEW_SQL = expand_template(_RULE_FILL_TEMPLATE, ["rh"])
IMPUTATION_FLAGS_SQL = (
    f"SELECT * EXCLUDE ({MEASURE_COLUMNS_SQL}) FROM ({IMPUTE_TIERED_SQL})"
)
BOUND_TEMPERATURE_SQL = expand_template(_BOUNDS_TEMPLATE, ["temperature"])
CLIP_HUMIDITY_SQL = expand_template(_BOUNDS_TEMPLATE, ["rh"])
BOUND_DEW_SQL = expand_template(_BOUNDS_TEMPLATE, ["dew"])
QUALITY_COUNTS_SQL = f"SELECT * EXCLUDE ({_STATISTICS}) FROM ({QUALITY_REPORT_SQL})"
QUALITY_STATS_SQL = (
    f'SELECT station, is_total, "column", {_STATISTICS} FROM ({QUALITY_REPORT_SQL})'
)
