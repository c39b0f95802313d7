"""Example-based tests for the scalar SQL expression helpers."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from stationwx.config import HeaderRules
from stationwx.functions.csv_text import canonical_name, split_fields
from stationwx.functions.numeric import round_even, to_number
from stationwx.functions.quoting import string
from stationwx.functions.times import combine_date_time, parse_utc
from stationwx.functions.weather import relative_humidity
from tests.compare import column


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each value of ``x``."""

    def evaluate_expr(expr, values):
        df = spark.createDataFrame(
            pa.table({"obs_id": range(len(values)), "x": list(values)})
        )
        return column(df.selectExpr("obs_id", f"{expr} AS y"), "y")

    return evaluate_expr


def test_to_number_parses_only_finite_decimal_numbers(evaluate):
    valid = {" 4.2 ": 4.2, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0}
    invalid = [
        "12f",
        "1d",
        "12,5",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1\n",
        ".",
        "",
        None,
    ]
    assert evaluate(to_number("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_near_ties_round_to_even(evaluate):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        1.015: 1.02,
        0.1250000005: 0.12,
        0.12500001: 0.13,
    }
    cases |= {-2.675: -2.68, -0.001: 0.0, 1e308: 1e308}
    assert list(map(repr, evaluate(round_even("x"), cases))) == list(
        map(repr, cases.values())
    )


def test_parse_utc_accepts_supported_formats(evaluate):
    timestamps = [
        "2024-07-02 00:30",
        "2024-07-02T0:30:00Z",
        "7/1/2024 21:00 -03:30",
        "07/02/2024 6:00+0530",
    ]
    assert set(evaluate(parse_utc("x"), timestamps)) == {
        datetime(2024, 7, 2, 0, 30, tzinfo=UTC)
    }


def test_parse_utc_returns_null_for_invalid_timestamps(evaluate):
    invalid = [
        "2/30/2024 1:00",
        "2024-07-01 24:00",
        "2024-07-01 1:00+19:00",
        "0000-01-01 1:00",
    ]
    invalid += [
        "2024-07-01",
        "2024-07-01 1:00\n",
        "2024-07-01 1:00 UTC",
        "2024-07-01 1:00+01:60",
    ]
    assert set(evaluate(parse_utc("x"), invalid)) == {None}


def test_combine_date_time_returns_null_without_time(evaluate):
    combined = evaluate(
        combine_date_time("'07/01/2024'", "x"), ["21:30:00 -0300", "", None]
    )
    assert combined == [datetime(2024, 7, 2, 0, 30, tzinfo=UTC), None, None]


def test_humidity_from_dew_point(evaluate):
    pairs = [
        [20.0, 10.0],
        [0.0, -5.0],
        [15.0, 15.0],
        [10.0, 12.0],
        [-243.04, 0.0],
        [None, 0.0],
    ]
    humidity = evaluate(relative_humidity("x[0]", "x[1]"), pairs)
    assert humidity == pytest.approx([52.5413, 69.0589, 100, 100, None, None], abs=1e-4)


def test_fields_are_split_outside_quotes_only(evaluate):
    long_note = 'a ""b"", ' * 20_000
    cases = {
        ",a, b,": ["", "a", " b", ""],
        '"a,b","say ""hi""","",c': ["a,b", 'say "hi"', "", "c"],
        '"""",",",$1\\': ['"', ",", "$1\\"],
        '5" gauge,x': ['5" gauge', "x"],
        f'"{long_note}"': [long_note.replace('""', '"')],
    }
    assert evaluate(split_fields("x"), cases) == list(cases.values())


def test_headers_map_to_canonical_names(evaluate):
    cases = {
        "Temp (°C)": "Temperature",
        "RH_S1": "Rh",
        "Dew Point Flag": "Dew",
        "Wind gust  speed_kmh": "Wind Gust Speed",
        "terrain-moisture (%)": "Terrain-Moisture",
        "DATE/TIME (UTC)": "Date/Time",
        "éTÉ 2nd": "Été 2Nd",
        "Datetime_UTC": "Datetime_UTC",
        "station_id": "Station",
    }
    assert evaluate(canonical_name("x", HeaderRules()), cases) == list(cases.values())


def test_header_aliases_can_be_overridden(evaluate):
    rules = HeaderRules(aliases={"Température": "Temperature"})
    assert evaluate(canonical_name("x", rules), ["température (°C)", "temp"]) == [
        "Temperature",
        "Temp",
    ]


def test_string_literals_round_trip_through_quoting(evaluate):
    text = 'it\'s \\u0041 ${spark.master} "é"\n😀\\'
    assert evaluate(string(text), [0]) == [text]
