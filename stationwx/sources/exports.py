"""Read and audit logger exports: CSV files stored in one folder per station."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationwx.config import STATION
from stationwx.functions.csv_text import split_fields
from stationwx.operators.columns import derive, derive_once, summarize
from stationwx.sources.csv_parts import (
    OUTCOME,
    explode_lines,
    explode_data_lines,
    field_at,
    parse_csv_files,
    split_into_parts,
    with_headers,
)


def station_from_path(files: DataFrame) -> DataFrame:
    """Filter to '.csv' files and derive the station from the first path segment."""
    exports = files.where("endswith(file_path, '.csv')")
    return derive(exports, {STATION: "substring_index(file_path, '/', 1)"})


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse the exports in a file table; see :mod:`stationwx.sources.csv_parts`."""
    return parse_csv_files(station_from_path(files))


def read_export_parts(files: DataFrame) -> DataFrame:
    """Parse the exports in a file table and split them into parts."""
    return split_into_parts(parse_export_files(files), "file_path")


def scan_cells(parts: DataFrame) -> DataFrame:
    """Unpivot exports to one row per data line and header field, regardless of their schemas."""
    lines = explode_data_lines(with_headers(parts), ["file_path", STATION, "headers"])
    cells = lines.selectExpr("*", "posexplode(headers) AS (field_no, header)")
    return cells.selectExpr(
        "file_path",
        STATION,
        "line_no",
        "field_no",
        "header",
        f"{field_at('field_no')} AS cell",
    )


def ingest_audit(parts: DataFrame) -> DataFrame:
    """Summarize each export's outcome, encoding, and counts of loaded, short and skipped lines."""
    field_counts = (
        f"transform(lines, numbered -> size({split_fields('numbered.line')}))"
    )

    def count_lines(comparison: str) -> str:
        return f"coalesce(sum(array_size(filter(widths, w -> w {comparison} column_count))), 0)"

    aggregations = {
        "outcome": OUTCOME,
        "encoding": "max(encoding)",
        "column_count": "max(column_count)",
        "row_count": count_lines("<="),
        "short_lines": count_lines("<"),
        "skipped_lines": count_lines(">"),
    }
    return summarize(
        derive_once(parts, {"widths": field_counts}),
        ["file_path", STATION],
        aggregations,
    )


def find_malformed_lines(parts: DataFrame) -> DataFrame:
    """Return the lines that the reader drops (too many fields) or pads (too few fields)."""
    lines = explode_lines(parts, ["file_path"]).where("size(fields) != column_count")
    return lines.selectExpr(
        "file_path",
        "line_no",
        "column_count AS expected_fields",
        "size(fields) AS found_fields",
        "if(size(fields) > column_count, 'dropped', 'padded') AS action",
        "line AS line_text",
    )
