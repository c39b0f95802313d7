"""Tests for CSV field splitting. All test data, including malformed lines, is synthetic."""

from __future__ import annotations

import re
from itertools import product

import pyarrow as pa

from stationwx.functions.csv_text import split_fields

CSV_FIELD_PATTERN = re.compile(r',(?:"((?:[^"]|"")*+)"(?=,|\Z)|([^,]*))')


def test_split_fields_matches_reference_regex_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(9) for chars in product('",é', repeat=length)
    ]
    fields_df = spark.createDataFrame(pa.table({"line": lines})).selectExpr(
        split_fields("line")
    )
    assert fields_df.toArrow()[0].to_pylist() == [
        [
            "".join(field).replace('""', '"')
            for field in CSV_FIELD_PATTERN.findall(f",{line}")
        ]
        for line in lines
    ]


def test_fully_quoted_line_skips_per_field_rewrite(spark, monkeypatch):
    monkeypatch.setattr("stationwx.functions.csv_text._FIELD", "(never)(found)")
    lines_df = spark.createDataFrame(pa.table({"line": ['"é, a","","1"']}))
    assert lines_df.selectExpr(split_fields("line")).first()[0] == ["é, a", "", "1"]
