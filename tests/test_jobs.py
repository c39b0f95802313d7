"""End-to-end tests for job output files. All test data is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from stationwx.__main__ import main
from stationwx.config import RunOptions
from stationwx.plans.export import export_by_station_time
from stationwx.plans.full_run import FullRun
from stationwx.plans.ingest import Inputs, publish
from stationwx.session import run_concurrently
from stationwx.sources.exports import read_export_parts, ingest_audit
from stationwx.sources.file_tree import read_file_tree, unpack_file_tree
from stationwx.sources.tables import read_table
from stationwx.streaming.readings import DistinctReadings, ExportIngest
from tests.compare import assert_same_rows, column, collect_records
from tests.conftest import settings

NORTH_CSV = """Date,Time,"Temp (S1), °C",Rain (mm),Solar Radiation,Battery (V)
7/1/2023,21:00 -0300,10,0.5,1,4.1
7/1/2023,21:10 -0300,ERROR,0,2,4.2
7/1/2023,21:40 -0300,14,1,3,4.3
7/1/2023,22:00 -0300,55,0,4,4.4
7/1/2023,22:10 -0300,16,0,5,4.5
"""
FILES = {
    "exports/North/2023/a.csv": NORTH_CSV,
    "exports/North/again.csv": NORTH_CSV.replace(",4.", ",3."),
    "exports/North/empty.csv": "Date,Time\n",
    "archive/station_id=7/data_year=2022/data_month=2/1_2.csv": "<html>busy</html>\n",
    "archive/station_id=7/data_year=2022/data_month=5/1_5.csv": "",
    "stations.csv": "station_id,station,area_id,time_zone,utc_offset_minutes\n7,Airport,1,UTC,0\n",
}


def write_text_file(root: Path, name: str, text: str) -> None:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_text(text, encoding="utf-8")


def write_monthly_archive(root: Path, month: int, fetch_id: int, celsius: int) -> None:
    lines = [f"2022-{month:02}-01 {12 + i}:00,{celsius + i},{i}\n" for i in range(2)]
    name = f"archive/station_id=7/data_year=2022/data_month={month}/{fetch_id}_{fetch_id}.csv"
    write_text_file(
        root, name, "Date/Time (UTC),TEMP (°C),Precip. Amount (mm)\n" + "".join(lines)
    )


def written(table_dir: Path) -> list[list[str]]:
    """Return a CSV table's header followed by the rows of its part files, in filename order."""
    rows = []
    for part_path in sorted(table_dir.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += list(csv.reader(csv_file))[bool(rows) :]
    return rows


@pytest.fixture
def root(spark, tmp_path):
    for name, text in FILES.items():
        write_text_file(tmp_path, name, text)
    write_monthly_archive(tmp_path, 1, 1, -5)
    return tmp_path


def run(job: str, root: Path, *options: str) -> None:
    source_args = ["--archive", f"{root}/archive", "--stations", f"{root}/stations.csv"]
    main([job, f"{root}/exports", f"{root}/out", *source_args, *options])


def test_full_job_writes_tables_and_overwrites_on_rerun(root):
    write_text_file(root, "out/keep.txt", "not the job's")
    run("full", root)
    out_dir = root / "out"
    all_data = written(out_dir / "all_data")
    assert all_data[0] == [
        "Datetime_UTC",
        "station",
        "Temperature",
        "Rain",
        "Temperature_imputed",
    ]
    assert [row[1] for row in all_data[1:]] == ["Airport"] * 2 + ["North"] * 10
    assert all_data[5] == [
        "2023-07-02 00:10:00.000000+00:00",
        "North",
        "11.0",
        "0.0",
        "1",
    ]
    assert [row[2:] for row in written(out_dir / "hourly")[3:]] == [
        ["10.5", "1.0"],
        ["16.0", "0.0"],
    ]
    assert written(out_dir / "daily") == [
        [
            "Datetime_UTC",
            "station",
            "Temperature_min",
            "Temperature_max",
            "Temperature_mean",
            "Rain",
        ],
        ["2022-01-01", "Airport", "-5.0", "-4.0", "-4.5", "1.0"],
        ["2023-07-02", "North", "10.0", "16.0", "12.75", "3.0"],
    ]
    report = written(out_dir / "quality_report")
    assert len(report[0]) == 18
    assert [row[0] for row in report[1::2]] == ["Airport", "North", "ALL_STATIONS"]
    assert sorted(written(out_dir / "skipped")[1:]) == [
        ["North/empty.csv", "North", "empty"],
        ["archive/7/2022-02", "Airport", "empty"],
        ["archive/7/2022-05", "Airport", "failed"],
    ]
    assert sorted(
        [*row[:3], *row[4:10]] for row in written(out_dir / "fill_report")[1:]
    ) == [
        ["ALL_MEASURES", "true", "2", "2", "0", "0", "2", "0", "2"],
        ["Temperature", "false", "2", "2", "0", "0", "2", "0", "2"],
    ]
    assert written(out_dir / "error_cells") == [["error_cells"], ["2"]]
    assert len(written(out_dir / "diagnostics/stages")) == 1 + 5
    assert ["loaded", "North", "10", "5"] in [
        row[:4] for row in written(out_dir / "diagnostics/stations")
    ]
    top_null_columns = [
        row[:3] for row in written(out_dir / "diagnostics/columns") if row[4] == "1"
    ]
    assert sorted(top_null_columns) == [
        ["cleaned", "Temperature", "2"],
        ["imputed", "Temperature", "2"],
        ["loaded", "Solar Radiation", "2"],
    ]

    run("full", root, "--deduplicate", "--hour-window", "full")
    assert len(written(out_dir / "all_data")) == 1 + 2 + 5
    assert written(out_dir / "hourly")[3][3] == "1.5"
    assert (out_dir / "keep.txt").exists()


def test_other_measures_are_imputed_and_aggregated_by_name(root):
    lines = [f"7/1/2023,1:{n}0,{snow},{n}" for n, snow in enumerate([1, 2, "", 6, 7])]
    write_text_file(
        root,
        "exports/Hill/a.csv",
        "\n".join(["Date,Time,Snow (cm),Rain Gauge B", *lines]),
    )
    run("full", root)
    header, *rows = written(root / "out/all_data")
    assert header[2:8] == [
        *(
            "Snow",
            "Rain Gauge B",
            "Temperature",
            "Rain",
            "Snow_imputed",
            "Rain Gauge B_imputed",
        )
    ]
    assert [(row[2], row[6]) for row in rows[1:6]] == [
        *(("", "1"), ("1.0", "0"), ("2.0", "0"), ("4.0", "1"), ("6.0", "0"))
    ]
    assert [row[1:4] for row in written(root / "out/hourly")[2:4]] == [
        ["Airport", "", "0.0"],
        ["Hill", "3.25", "6.0"],
    ]
    assert written(root / "out/daily")[2][1:6] == ["Hill", "1.0", "7.0", "4.0", "10.0"]
    assert ["Snow", "North", "100.0"] in written(root / "out/skipped_stations")
    null_counts = {
        (row[0], row[1]): row[2] for row in written(root / "out/diagnostics/columns")
    }
    assert (null_counts["cleaned", "Snow"], null_counts["imputed", "Snow"]) == (
        "13",
        "12",
    )
    assert (
        null_counts["imputed", "Snow_imputed"]
        == null_counts["daily", "Rain Gauge B"]
        == "0"
    )


def test_jobs_handle_thousands_of_columns(spark, root):
    columns = [f"Probe {n}" for n in range(2100)]
    lines = [f"2023-07-01 0:0{n}," + ",".join([str(n)] * len(columns)) for n in (1, 2)]
    write_text_file(
        root,
        "exports/Wide/a.csv",
        "\n".join([",".join(["Datetime_UTC", *columns]), *lines]),
    )
    stream_args = ["stream", "exports", f"{root}/exports", f"{root}/stream"]
    light_args = ["light", f"{root}/exports", f"{root}/light"]
    run_concurrently(
        spark,
        lambda: run("full", root),
        lambda: main(stream_args),
        lambda: main(light_args),
    )
    for table, expected in (("out/all_data", "2.0"), ("light/readings", "2")):
        header, *rows = written(root / table)
        last_row = dict(zip(header, [row for row in rows if row[1] == "Wide"][-1]))
        assert {last_row[name] for name in columns} == {expected}
    stored_df = ExportIngest(spark, f"{root}/stream").result().where("station = 'Wide'")
    assert stored_df.where("line_no = 3").first().other_measures == dict.fromkeys(
        columns, 2.0
    )


def test_rows_differing_only_in_station_id_are_not_deduplicated(spark, tmp_path):
    lines = ["Date,Time,station,station_id", "7/1/2023,1:00,x,1", "7/1/2023,1:00,y,2"]
    write_text_file(tmp_path, "in/A/a.csv", "\n".join(lines))
    main(["light", f"{tmp_path}/in", f"{tmp_path}/out"])
    rows = written(tmp_path / "out/readings")
    assert [row[1:] for row in rows] == [
        ["station", "station.1"],
        ["A", "1"],
        ["A", "2"],
    ]


def test_discovered_timestamps_replace_source_columns_and_round_trip(spark, tmp_path):
    lines = ["7/1/23,12:05:00.25 AM,1", "7/1/23,1:00 pm -0300,2"]
    write_text_file(
        tmp_path, "in/A/a.csv", "\n".join(["local date,Local Time,Temp", *lines])
    )
    timestamps = [
        "2023-07-01 00:05:00.250000+00:00",
        "2023-07-01 16:00:00.000000+00:00",
    ]
    main(["light", f"{tmp_path}/in", f"{tmp_path}/out", "--discover-times"])
    assert written(tmp_path / "out/readings") == [
        *(
            ["Datetime_UTC", "station", "Temp"],
            [timestamps[0], "A", "1"],
            [timestamps[1], "A", "2"],
        )
    ]
    stations_df = spark.sql("SELECT 1L AS station_id, 'A' AS station")
    for exports_dir in ("in", "out/readings"):
        inputs = Inputs.from_folders(
            spark, f"{tmp_path}/{exports_dir}", None, stations_df
        )
        FullRun(
            inputs, f"{tmp_path}/again", RunOptions(discover_times=True)
        ).write_cleaned()
        header, *rows = written(tmp_path / "again/cleaned")
        assert (header[2:], sorted(row[0] for row in rows)) == (
            ["Temperature"],
            timestamps,
        )
    assert written(tmp_path / "again/error_cells")[1] == ["0"]


def test_archive_start_month_is_configurable(root):
    write_monthly_archive(root, 3, 3, 0)
    run("light", root, "--archive-start", "2022-03")
    assert written(root / "out/readings")[1][0].startswith("2022-03")
    path_args = [f"{root}/archive", f"{root}/out", "--stations", f"{root}/stations.csv"]
    for start_month in ("2022-03", "2021-12"):
        main(["backfill", *path_args, "--archive-start", start_month])
    outcomes = [row[3] for row in sorted(written(root / "out/archive_account")[1:])]
    assert outcomes == ["absent", "loaded", "empty", "held", "absent", "failed"]


def test_options_coalesce_sensors_and_convert_local_times(spark, tmp_path):
    lines = ["1/1/2023,12:00,5,6", "7/1/2023,12:00,ERROR,7", "7/1/2023,12:00Z,,8"]
    write_text_file(
        tmp_path,
        "exports/North/a.csv",
        "\n".join(["Date,Time,Temp (S1),Temp (S2)", *lines]),
    )
    write_text_file(
        tmp_path, "exports/North/b.csv", "Date,Time,Temp (S1),Temp (S2)\n,,,1\n,,NA,2\n"
    )
    stations_df = spark.sql(
        "SELECT 1L station_id, 'North' station, 'America/Halifax' time_zone"
    )
    inputs = Inputs.from_folders(spark, f"{tmp_path}/exports", None, stations_df)
    job = FullRun(
        inputs, f"{tmp_path}/out", RunOptions(coalesce=True, local_times=True)
    )
    rows = collect_records(job.write_cleaned().orderBy("source", "line_no"))
    assert [row["temperature"] for row in rows] == [5, 7, 8, 1, 2]
    assert [row["datetime_utc"].hour for row in rows[:3]] == [16, 15, 12]


def test_light_job_output_is_sorted_by_time_across_part_files(
    spark, sample_tables, tmp_path
):
    exports_dir = unpack_file_tree(
        read_table(spark, sample_tables, "logger_files"), f"{tmp_path}/in"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        main(["light", exports_dir, f"{tmp_path}/out"])
    timestamps = [row[0] for row in written(tmp_path / "out/readings")[1:]]
    assert len(list((tmp_path / "out/readings").glob("part-*"))) > 1
    assert timestamps == sorted(timestamps, key=lambda ts: (not ts, ts))


def test_light_job_preserves_raw_values_and_sorts_by_time(root):
    write_text_file(root, "exports/A/untimed.csv", "Date,Time,Rain (mm)\nbad,,2\n")
    run("light", root)
    first_output = written(root / "out/readings")
    assert first_output[0] == [
        "Datetime_UTC",
        "station",
        "Rain",
        "Temp",
        "TEMP",
        "Precip. Amount",
    ]
    assert [row[1] for row in first_output[1:]] == ["Airport"] * 2 + ["North"] * 5 + [
        "A"
    ]
    assert first_output[4][3] == "ERROR"
    duplicate_counts = [row[:6] for row in written(root / "out/duplicates")]
    assert ["North", "false", "10", "10", "5", "5"] in duplicate_counts
    time_range = [
        "2022-01-01 12:00:00.000000+00:00",
        "2023-07-02 01:10:00.000000+00:00",
    ]
    assert written(root / "out/summary")[1:] == [["8", "6", "3", *time_range]]

    main(["light", f"{root}/exports", f"{root}/out"])
    assert written(root / "out/readings") == [
        row[:4] for row in first_output if row[1] != "Airport"
    ]


def test_ingest_audit_includes_hidden_empty_and_unreadable_files(spark, root):
    write_text_file(root, "exports/_old/a/b/c/d/.deep.csv", NORTH_CSV)
    write_text_file(root, "exports/zero.csv", "")
    # Opening this file succeeds, but reading it fails even for a privileged user.
    (root / "exports/unreadable.csv").symlink_to("/proc/self/mem")
    audit_df = ingest_audit(read_export_parts(read_file_tree(spark, f"{root}/exports")))
    assert {
        row.file_path: row.outcome
        for row in audit_df.where("station != 'North'").collect()
    } == {
        "_old/a/b/c/d/.deep.csv": "loaded",
        "zero.csv": "failed",
        "unreadable.csv": "failed",
    }


def test_streaming_and_batch_jobs_ingest_same_files(spark, root):
    for name in ("North/_x.csv", "North/_dir/x.csv", "North/.x.csv", "_Spare/x.csv"):
        write_text_file(root, f"exports/{name}", NORTH_CSV)
    write_text_file(root, "exports/North/zero.csv", "")
    main(["stream", "exports", f"{root}/exports", f"{root}/stream"])
    stream_job = ExportIngest(spark, f"{root}/stream")
    stations_df = spark.sql("SELECT 1L AS station_id, 'North' AS station")
    batch_job = FullRun(
        Inputs.from_folders(spark, f"{root}/exports", None, stations_df), f"{root}/out"
    )
    batch_df = (
        batch_job.write_cleaned()
        .drop("others")
        .withColumnRenamed("source", "file_path")
    )
    assert batch_df.count() == 6 * 5
    assert_same_rows(stream_job.result().drop("other_measures"), batch_df)
    expected_skipped = [
        ["North/empty.csv", "North", "empty"],
        ["North/zero.csv", "North", "failed"],
    ]
    assert sorted(map(list, stream_job.skipped.read().collect())) == expected_skipped
    assert sorted(written(root / "out/skipped")[1:]) == expected_skipped


@pytest.mark.parametrize("name", ["daily", "daily/mine.csv"])
def test_publish_does_not_overwrite_user_files(spark, tmp_path, name):
    write_text_file(tmp_path, name, "precious")
    with pytest.raises(AnalysisException, match="already exists"):
        publish(spark.range(1), str(tmp_path), "daily")
    assert (tmp_path / name).read_text() == "precious"


def test_cli_runs_stream_and_compacts_output(spark, sample_tables, tmp_path):
    observations_df = read_table(spark, sample_tables, "observations")
    observations_df.write.parquet(f"{tmp_path}/inbox")
    main(["stream", "distinct", f"{tmp_path}/inbox", f"{tmp_path}/out", "--compact"])
    stored_df = DistinctReadings(spark, f"{tmp_path}/out").result()
    assert all("snapshots" in name for name in stored_df.inputFiles())
    assert_same_rows(stored_df, observations_df.select(*stored_df.columns).distinct())


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_file_tree(spark, f"{tmp_path}/nowhere")


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql("SELECT '../out.csv' AS file_path, X'0A' AS file_bytes")
    with pytest.raises(PythonException, match="leads out"):
        unpack_file_tree(files_df, f"{tmp_path}/root")
    assert not (tmp_path / "out.csv").exists()


def test_export_preserves_sort_order_across_part_files(
    spark, awkward_tables, sample_tables, tmp_path
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    for tables_dir in (sample_tables, awkward_tables):
        exported_df = export_by_station_time(
            read_table(no_coalesce_session, tables_dir, "observations"), str(tmp_path)
        )
    header, *rows = written(tmp_path / "observations")
    assert len(list((tmp_path / "observations").glob("part-*"))) > 1
    assert (header[:3], header[-1]) == (
        ["Datetime_UTC", "station", "Temperature"],
        "obs_id",
    )
    assert [int(row[-1]) for row in rows] == column(exported_df, "obs_id", "row_no")
