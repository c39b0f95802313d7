"""Tests for the cleaning fast paths. All test data, including malformed input, is synthetic."""

from __future__ import annotations

from itertools import product

import pyarrow as pa

from stationwx.functions.csv_text import drop_matching_lines
from stationwx.functions.times import parse_padded_utc, parse_utc
from stationwx.operators.timestamps import unify_timestamps
from tests.test_csv_text import CSV_FIELD_PATTERN
from tests.test_fire_job import make_full_run
from tests.test_jobs import written


def test_dropped_cells_are_traced_on_demand_and_errors_are_always_counted(
    spark, tmp_path
):
    lines = [
        "Temp,Snow,Solar Radiation",
        "1,2,3",
        "ERROR,ERROR,ERROR",
        ",,4.50",
        ",deep,",
    ]
    job = make_full_run(spark, tmp_path, lines)
    assert sorted(row.line_no for row in job.write_cleaned().collect()) == [2, 3, 5]
    assert written(tmp_path / "out/error_cells") == [["error_cells"], ["2"]]
    assert "lost" not in job.cleaning.lines.columns
    dropped_cells = job.cleaning.traced_lines.selectExpr(
        "line_no", "inline(lost)"
    ).collect()
    assert sorted(map(tuple, dropped_cells)) == [
        (2, "Solar Radiation", True, "3.0"),
        (3, "Snow", False, "ERROR"),
        (3, "Solar Radiation", True, "ERROR"),
        (3, "Temperature", False, "ERROR"),
        (4, "Solar Radiation", True, "4.5"),
        (5, "Snow", False, "deep"),
    ]


def test_padded_timestamp_fast_path_matches_general_parser(spark):
    date_parts = product(
        ("0000", "0999", "1582", "1900", "2024"), range(14), (0, 1, 10, *range(28, 33))
    )
    dates = [
        text
        for y, m, d in date_parts
        for text in (f"{y}-{m:02}-{d:02}", f"{m:02}/{d:02}/{y}")
    ]
    times = [
        " 00:00",
        "T23:59:59",
        " 24:00",
        " 12:60",
        " 12:00:60",
        " 1:00",
        " 01:02:03Z",
    ]
    times += [
        f" 01:02:03 {zone}"
        for zone in ("-0330", "+1759", "+1800", "-1801", "+0160", "Z")
    ]
    input_table = pa.table(
        {"text": [date + time for date, time in product(dates, times)]}
    )
    parsed_df = unify_timestamps(
        spark.createDataFrame(input_table).selectExpr("*", "text AS date_time_text")
    )
    assert not parsed_df.where(
        f"datetime_utc IS DISTINCT FROM {parse_utc('text')}"
    ).collect()
    fast_path_df = parsed_df.where(
        "text IN ('12/31/2024 01:02:03 -0330', '1900-04-30 00:00')"
    )
    assert fast_path_df.where(f"{parse_padded_utc('text')} = datetime_utc").count() == 2


def test_drops_only_lines_matching_field_template(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('",é', repeat=length)
    ]
    lines += [".,\\E", "é,\\E", "\r,.", '"é","."', "é,é\r"]
    templates = [
        [],
        *map(list, product([None, "", "é", '"', ",", ".", "\\E"], repeat=2)),
    ]
    df = spark.createDataFrame(
        pa.table({"model": templates, "lines": [lines] * len(templates)})
    )
    results = df.selectExpr("model", drop_matching_lines("lines", "model")).collect()
    dropped_by_template = {
        tuple(template): set(lines) - set(remaining) for template, remaining in results
    }
    for template, dropped_lines in dropped_by_template.items():
        for line in dropped_lines:
            fields = [
                "".join(field).replace('""', '"')
                for field in CSV_FIELD_PATTERN.findall(f",{line}")
            ]
            assert all(
                text is None or fields[i] == text for i, text in enumerate(template)
            )
    assert dropped_by_template[None, "."] == {"\r,.", '"é","."'}
    assert dropped_by_template[".", "\\E"] == {".,\\E"}
