"""Tests for publishing large and wide tables as CSV. All test data is synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from stationwx.plans.clean import build_text_table
from stationwx.plans.full_run import FullRun
from stationwx.plans.ingest import SparseTable, Inputs
from stationwx.sources.sinks import read_csv
from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.test_jobs import write_text_file, written
from tests.test_plans import explain_plan


def test_large_table_is_compressed_with_identical_csv_content(spark, series, tmp_path):
    df = series(rain=[n % 7 for n in range(2000)]).coalesce(1)
    table = SparseTable(df, {"Rain": "rain"})
    table.publish(str(tmp_path), "rain")
    (uncompressed_bytes,) = (
        part.read_bytes() for part in tmp_path.glob("rain/part-*.csv")
    )
    with settings(spark, {"spark.stationwx.maxPlainCells": "5999"}):
        for _ in range(2):
            table.publish(str(tmp_path), "rain")
    (compressed_path,) = tmp_path.glob("rain/part-*")
    assert compressed_path.stat().st_size < len(uncompressed_bytes) / 5
    assert (
        pa.input_stream(compressed_path, compression="zstd").read()
        == uncompressed_bytes
    )
    expected = df.select("datetime_utc", "station", "rain")
    assert_same_rows(read_csv(spark, f"{tmp_path}/rain", expected.schema), expected)


def test_wide_table_is_written_without_per_column_map_lookups(spark, tmp_path):
    columns = [
        "",
        "RH",
        "Rh",
        'a "b", é',
        "station",
        *(f"Note {n}" for n in range(300)),
    ]
    sparse_cells = [
        {},
        {"Note 299": "x", "": 'say "a,b"'},
        {"Rh": " 1\r", "RH": "日本", columns[3]: "\\"},
    ]
    data = [
        (None, f"St, {n}", cells)
        for n, cells in enumerate([*sparse_cells, dict.fromkeys(columns, "1")])
    ]
    data = spark.createDataFrame(
        data, "datetime_utc timestamp, station string, cells map<string, string>"
    )
    plans, original_write = [], type(data).write.fget

    def spy_write(df):
        plans.append(explain_plan(df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(data), "write", property(spy_write))
        for num_partitions in (1, 2):
            build_text_table(data.coalesce(num_partitions), columns).publish(
                str(tmp_path), "wide"
            )
    assert plans and not any(re.search(r"cells#\d+\[", plan) for plan in plans)
    assert [part.suffix for part in tmp_path.glob("wide/part-*")] == [".csv", ".csv"]
    assert written(tmp_path / "wide") == [
        ["Datetime_UTC", "station", *columns[:4], "station.1", *columns[5:]],
        *(
            ["", row.station, *(row.cells.get(name, "") for name in columns)]
            for row in data.collect()
        ),
    ]


def test_wide_and_narrow_tables_format_flags_totals_and_timestamps_identically(
    spark, tmp_path
):
    lines = [
        f"7/1/2023,1:{n}0,{snow},{n}e9,{snow}"
        for n, snow in enumerate([1, 2, "", 6, 7])
    ]
    write_text_file(
        tmp_path,
        "in/Hill/a.csv",
        "\n".join(["Date,Time,Snow,Rain Gauge B,Temp", *lines]),
    )
    write_text_file(
        tmp_path, 'in/#Bay, "W"/a.csv', "Date,Time,RH\n7/1/2023,1:00,50\nbad,,60\n"
    )
    stations = spark.sql("SELECT 1L AS station_id, 'Hill' AS station")
    run = FullRun(
        Inputs.from_folders(spark, f"{tmp_path}/in", None, stations), f"{tmp_path}/out"
    )
    for table in (run.cleaning.cleaned, run.all_data, run.hourly, run.daily):
        table.publish(str(tmp_path), "narrow")
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("stationwx.plans.ingest._FEW_COLUMNS", 0)
            table.publish(str(tmp_path), "wide")
        assert len(written(tmp_path / "wide")) > 2
        assert written(tmp_path / "wide") == written(tmp_path / "narrow")
