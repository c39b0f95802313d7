"""Read and write a weather service's hourly archive, downloaded per station and month.

A *fetch table* has one row per download attempt: ``fetch_id``, ``station_id``, ``data_year``,
``data_month``, ``fetched_at``, and the file's contents or location. The partition layout is::

    <root>/station_id=<id>/data_year=<year>/data_month=<month>/<microseconds>_<fetch id>.csv
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import ARCHIVE_START, STATION
from stationwx.functions.quoting import string
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.csv_parts import IS_LOADED, parse_csv_files, split_into_parts
from stationwx.sources.file_tree import LISTING_SCHEMA, read_file_tree, unpack_file_tree

PARTITION_COLUMNS = ("station_id", "data_year", "data_month")
PARTITION_SCHEMA = "station_id bigint, data_year int, data_month int"
MONTH_INDEX = "data_year * 12 + data_month - 1"
YEAR_MONTH = "concat(data_year, '-', lpad(data_month, 2, '0'))"
SOURCE = f"concat('archive/', station_id, '/', {YEAR_MONTH})"
IS_USABLE = f"{IS_LOADED} AND encoding = 'utf-8'"

_PARTITION_PATH_PATTERN = r"^station_id=(-?\d+)/data_year=(\d+)/data_month=(\d+)/"
_FILE_NAME_PATTERN = r"/(-?\d+)_(-?\d+)\.csv\z"


def write_fetches(fetches: DataFrame, root: str) -> str:
    """Write a fetch table as monthly files, preserving their bytes, and return the root path."""
    partition_dirs = ", ".join(
        f"'{column}=', {column}, '/'" for column in PARTITION_COLUMNS
    )
    path_expr = (
        f"concat({partition_dirs}, unix_micros(fetched_at), '_', fetch_id, '.csv')"
    )
    return unpack_file_tree(derive(fetches, {"file_path": path_expr}), root)


def read_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Read the monthly files under ``root`` as a fetch table. Filtered-out months are never opened.

    Files with non-standard names get ``fetch_id`` 0 and their modification time as ``fetched_at``.
    """
    return _parse_fetch_metadata(read_file_tree(spark, root))


def create_empty_fetches(spark: SparkSession) -> DataFrame:
    """Create an empty fetch table for a network without an archive."""
    return _parse_fetch_metadata(spark.createDataFrame([], LISTING_SCHEMA).limit(0))


def _parse_fetch_metadata(files: DataFrame) -> DataFrame:
    def extract_from_path(pattern: str, group: int, data_type: str = "BIGINT") -> str:
        return f"try_cast(regexp_extract(file_path, {string(pattern)}, {group}) AS {data_type})"

    metadata_exprs = {
        "fetch_id": f"coalesce({extract_from_path(_FILE_NAME_PATTERN, 2)}, 0)",
        "station_id": extract_from_path(_PARTITION_PATH_PATTERN, 1),
        "data_year": extract_from_path(_PARTITION_PATH_PATTERN, 2, "INT"),
        "data_month": extract_from_path(_PARTITION_PATH_PATTERN, 3, "INT"),
        "fetched_at": f"coalesce(timestamp_micros({extract_from_path(_FILE_NAME_PATTERN, 1)}), modified_at)",
    }
    return derive(files, metadata_exprs).dropna(subset=list(PARTITION_COLUMNS))


def filter_in_scope(
    fetches: DataFrame, stations: DataFrame, start: tuple[int, int] = ARCHIVE_START
) -> DataFrame:
    """Filter to registered stations from ``start`` onward, adding ``station`` and ``source``."""
    recent_fetches = derive(
        fetches.where(f"{MONTH_INDEX} >= {_to_month_index(start)}"), {"source": SOURCE}
    )
    return join_lookup(
        recent_fetches, stations.select("station_id", STATION), ["station_id"], "inner"
    )


def read_archive_parts(fetches: DataFrame) -> DataFrame:
    """Read the CSV parts of the latest usable download per station-month, ignoring later failures.

    A month with no usable download yields a part with no lines. Its ``outcome`` is 'empty' if
    the latest download is UTF-8 and has a header, and 'failed' otherwise.

    Args:
        fetches: The result of :func:`filter_in_scope`.
    """
    window_spec = (
        f"PARTITION BY source ORDER BY {IS_LOADED} DESC, fetched_at DESC, fetch_id DESC"
    )
    # Inline fetches may have duplicates. Listed files do not, but a large file's splits must tie.
    has_inline_bytes = "file_bytes" in fetches.columns
    rank_expr = (
        f"row_number() OVER ({window_spec})"
        if has_inline_bytes
        else f"rank() OVER ({window_spec}, file_path)"
    )
    validation_exprs = {
        "outcome": "if(encoding = 'utf-8', outcome, 'failed')",
        "body": f"if({IS_USABLE}, body, '')",
    }
    ranked_files = derive(
        derive(parse_csv_files(fetches), validation_exprs), {"_rank": rank_expr}
    )
    return split_into_parts(ranked_files.where("_rank = 1").drop("_rank"), "source")


def generate_expected_months(
    fetches: DataFrame, start: tuple[int, int], end: tuple[int, int] | None = None
) -> DataFrame:
    """Generate one row per month from ``start`` onward for each station in ``fetches``.

    Args:
        end: The last expected month, inclusive. Defaults to the latest month in ``fetches``.
    """
    start_index = _to_month_index(start)
    end_index = (
        _to_month_index(end)
        if end
        else fetches.selectExpr(f"max({MONTH_INDEX})").first()[0]
    )
    months_expr = (
        f"sequence({start_index}, {end_index})"
        if end_index and end_index >= start_index
        else "array_repeat(0, 0)"
    )
    expected = derive(
        fetches.select("station_id").distinct(), {"_month": f"explode({months_expr})"}
    )
    return expected.selectExpr(
        "station_id", "int(_month DIV 12) AS data_year", "_month % 12 + 1 AS data_month"
    )


def find_missing_months(
    fetches: DataFrame,
    stations: DataFrame,
    start: tuple[int, int] = ARCHIVE_START,
    end: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the months from :func:`generate_expected_months` that have no usable download."""
    expected = generate_expected_months(fetches, start, end)
    attempts = summarize(
        parse_csv_files(fetches.where(f"{MONTH_INDEX} >= {_to_month_index(start)}")),
        PARTITION_COLUMNS,
        {"attempts": "count(DISTINCT fetch_id)", "succeeded": f"bool_or({IS_USABLE})"},
    )
    missing = expected.join(attempts, list(PARTITION_COLUMNS), "left").where(
        "succeeded IS NOT TRUE"
    )
    return missing.join(
        stations.select("station_id", STATION), "station_id", "left"
    ).selectExpr(
        "station_id",
        STATION,
        f"{YEAR_MONTH} AS year_month",
        "coalesce(attempts, 0) AS attempts",
    )


def _to_month_index(year_month: tuple[int, int]) -> int:
    year, month = year_month
    return year * 12 + month - 1
