"""Tests for constant field detection. All test data is synthetic."""

from __future__ import annotations

from stationwx.operators.headers import (
    canonicalize_headers,
    mask_constant_fields,
    find_time_columns,
)
from stationwx.sources.exports import read_export_parts


def varying(spark, lines: list[str], select_cell=None) -> list[list[str | None]]:
    content = "\n".join(lines).encode()
    files_df = spark.createDataFrame(
        [("A/a.csv", content)], "file_path string, file_bytes binary"
    )
    parts_df = find_time_columns(canonicalize_headers(read_export_parts(files_df)))
    return [
        row.names
        for row in mask_constant_fields(parts_df, "file_path", select_cell).collect()
    ]


def test_detects_single_differing_value_and_ignores_numeric_formatting(spark):
    lines = [
        f"1:00,{n},{int(n == 51)},{('0', '-0.0')[n % 2]},{'ab'[n == 3]},"
        for n in range(99)
    ]
    field_names = varying(spark, ["Time,Snow,Hail,Stuck,Remark,Unused", *lines])
    assert field_names == [["Time", "Snow", "Hail", None, "Remark", None]]


def test_clearly_non_constant_field_skips_full_scan(spark):
    def select_cell(cells: str) -> str:
        return f"if({cells}[0] = '50', raise_error('read needlessly'), {cells}[0])"

    assert varying(spark, ["Snow", *map(str, range(99))], select_cell) == [["Snow"]]
