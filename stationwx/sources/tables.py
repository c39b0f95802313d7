"""Read the station network's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES, TIME_TEXT_HEADERS

# String columns of raw_readings in addition to the core measures.
EXTRA_COLUMNS = ("stn_press", "visibility", "sensor_status", "notes")
UNWANTED_COLUMNS = ("solar_radiation", "water_level", "battery", "serial_no")
WANTED_COLUMNS = (*MEASURES, *EXTRA_COLUMNS)
READING_COLUMNS = (*WANTED_COLUMNS, *UNWANTED_COLUMNS)


def build_schema_ddl(columns, data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


SCHEMAS = {
    "logger_files": "file_path string, modified_at timestamp, file_bytes binary",
    "archive_fetches": (
        "fetch_id bigint, station_id bigint, data_year int, data_month int, "
        "fetched_at timestamp, file_bytes binary"
    ),
    "raw_readings": (
        "file_id bigint, line_no int, station string, "
        + build_schema_ddl((*TIME_TEXT_HEADERS, *READING_COLUMNS), "string")
    ),
    "observations": (
        "obs_id bigint, station string, datetime_utc timestamp, "
        f"{build_schema_ddl(MEASURES, 'double')}, received_at timestamp"
    ),
    "stations": (
        "station_id bigint, station string, area_id bigint, time_zone string, "
        "utc_offset_minutes int"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
