"""Export the observations table in a deterministic sort order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationwx.config import MEASURE_HEADERS, STATION, TIME, TIME_HEADER
from stationwx.operators.columns import move_keys_first
from stationwx.operators.ordering import sort_by_station_time, sort_by_time
from stationwx.sources.sinks import (
    with_file_order_row_number,
    read_csv,
    write_csv,
    write_parquet,
)

EXPORT_HEADERS = {
    TIME: TIME_HEADER,
    STATION: STATION,
    **MEASURE_HEADERS,
    "obs_id": "obs_id",
}


def export_by_station_time(observations: DataFrame, output: str) -> DataFrame:
    """Overwrite the CSV table ``<output>/observations``, and read it back with ``row_no``."""
    path = f"{output}/observations"
    rows = observations.select(*EXPORT_HEADERS)
    write_csv(
        sort_by_station_time(rows, ["obs_id"]), path, EXPORT_HEADERS, replace=True
    )
    stored = read_csv(
        rows.sparkSession, path, rows.toDF(*EXPORT_HEADERS.values()).schema
    )
    numbered = with_file_order_row_number(stored).toDF(*EXPORT_HEADERS, "row_no")
    # The CSV reader parses empty strings as null. Station names are never null, so restore them.
    return numbered.fillna({STATION: ""})


def store_in_time_order(observations: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table in time order, and read it back with ``row_no``."""
    stored = write_parquet(
        sort_by_time(move_keys_first(observations), ["obs_id"]), path
    )
    return with_file_order_row_number(stored)
