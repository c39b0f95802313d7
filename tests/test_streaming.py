"""Tests that streaming jobs match batch results for any arrival order and recover from failures."""

from __future__ import annotations

import os
import random
import re
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from stationwx.config import SLOW_VARYING_MEASURES
from stationwx.operators.impute import interpolate_and_carry
from stationwx.queries import streams
from stationwx.sources.file_tree import watch_file_tree
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import SCHEMAS, read_table
from stationwx.streaming.feed import read_parquet_stream
from stationwx.streaming.gap_fill import GapFill
from stationwx.streaming.monitors import MissingRateMonitor, ReportingPeriods
from stationwx.streaming.readings import BoundsAlerts, DistinctReadings, ExportIngest
from stationwx.streaming.rollups import DailyRollup, HourlyRollup
from tests.awkward import START
from tests.compare import assert_same_rows, run_sql
from tests.test_plans import explain_plan

EXPECTED_SQL_BY_JOB = {
    HourlyRollup: streams.WHOLE_HOUR_ROLLUP_SQL,
    DailyRollup: streams.DISTINCT_DAILY_ROLLUP_SQL,
    DistinctReadings: streams.DISTINCT_READINGS_SQL,
    GapFill: streams.INTERPOLATE_AND_CARRY_SQL,
    MissingRateMonitor: streams.GATE_CROSSINGS_SQL,
    BoundsAlerts: streams.BOUNDS_ALERTS_SQL,
    ReportingPeriods: streams.REPORTING_PERIODS_SQL,
}


@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB)
def test_job_handles_out_of_order_data_and_mid_batch_failure(
    spark, awkward_tables, tmp_path, kind
):
    observations = read_table(spark, awkward_tables, "observations")
    extra_args = (
        [read_table(spark, awkward_tables, "stations")] if kind is BoundsAlerts else []
    )
    input_dir = str(tmp_path / "inbox")
    original_write = StoredTable._write

    def run_job():
        stream_df = read_parquet_stream(spark, input_dir, SCHEMAS["observations"])
        return kind(spark, str(tmp_path / "job"), *extra_args).catch_up(stream_df)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped on purpose")

    observations.where("pmod(obs_id, 4) = 0").write.parquet(input_dir)
    run_job()
    observations.where("pmod(obs_id, 4) != 0").write.mode("append").parquet(input_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_write", write_then_fail)
        run_job()
    assert_same_rows(run_job(), run_sql(EXPECTED_SQL_BY_JOB[kind], awkward_tables))


def test_late_rows_update_distant_imputed_values_without_full_rewrite(spark, tmp_path):
    rng, rows = random.Random(5), []
    for station, interval_hours in (
        ("daily", 24),
        ("sparse", 70),
        ("frequent", 2),
        ("sixhourly", 6),
    ):
        values = {measure: [] for measure in SLOW_VARYING_MEASURES}
        for measure in values:
            while len(values[measure]) < 1500:
                values[measure] += [None] * rng.choice([1, 5, 9, 12, 16, 40, 150])
                values[measure] += [
                    rng.uniform(0, 30) for _ in range(rng.choice([1, 1, 2, 8]))
                ]
        for i in range(1500):
            timestamp = START + timedelta(hours=interval_hours * i)
            measurements = {measure: values[measure][i] for measure in values}
            rows.append(
                {
                    "obs_id": len(rows),
                    "station": station,
                    "datetime_utc": timestamp,
                    **measurements,
                }
            )
    rng.shuffle(rows)
    table = pa.Table.from_pylist(rows)

    job = GapFill(spark, str(tmp_path))
    for batch_id, batch in enumerate((table[60:], table[10:60], table[:10])):
        job.apply(spark.createDataFrame(batch), batch_id)
    assert_same_rows(job.result(), interpolate_and_carry(spark.createDataFrame(table)))
    assert 10 < job.table.added_in(2).count() < 300


def test_late_row_reads_daily_counts_for_nearby_months_only(spark, series, tmp_path):
    values = [None if 485 <= day <= 487 else float(day) for day in range(1000)]
    df = series(
        range(0, 1000 * 1440, 1440), **dict.fromkeys(SLOW_VARYING_MEASURES, values)
    )
    job = GapFill(spark, str(tmp_path))
    read_row_counts = []
    job.apply(df.where("obs_id != 488"), 0)

    def spy_read(**kwargs):
        daily_counts_df = StoredTable.read(job.days, **kwargs)
        read_row_counts.append(daily_counts_df.count())
        return daily_counts_df

    job.days.read = spy_read
    job.apply(df.where("obs_id = 488"), 1)
    assert 0 < sum(read_row_counts) < 9 * 31
    assert_same_rows(job.result(), interpolate_and_carry(df))


def test_only_rows_with_nulls_are_joined_to_imputed_values(spark, series, tmp_path):
    df = series(**dict.fromkeys(SLOW_VARYING_MEASURES, [1.0, 2.0, None, 4.0, 5.0]))
    job, plans = GapFill(spark, str(tmp_path)), []

    def spy_commit(changes_df, batch_id):
        plans.append(explain_plan(changes_df))
        StoredTable.commit(job.table, changes_df, batch_id)

    job.table.commit = spy_commit
    job.apply(df, 0)
    null_filter_pattern = r"Condition : \(*isnull\(temperature#\d+\) OR isnull\(rh#"
    assert re.search(
        rf"Scan ExistingRDD.*\n(?:.+\n)+\n\(\d+\) Filter.*\n.*\n{null_filter_pattern}",
        plans[0],
    )
    assert_same_rows(job.result(), interpolate_and_carry(df))


def test_gap_fill_reads_each_micro_batch_once(spark, series, tmp_path):
    df = series(**dict.fromkeys(SLOW_VARYING_MEASURES, [1.0, 2.0, None, 4.0, 5.0]))
    df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", df.schema)
    query = GapFill(spark, f"{tmp_path}/job").start(stream_df, availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5


def test_gap_fill_requests_only_stored_days(spark, series, tmp_path):
    # Synthetic data: the first batch is empty, and each later batch has one null timestamp.
    minutes = [0, None, 10, 20, 20, None, 5000]
    values = [1.0, None, None, 3.0, 3.0, 9.0, None]
    df = series(minutes, **dict.fromkeys(SLOW_VARYING_MEASURES, values))
    job = GapFill(spark, str(tmp_path))
    requested_day_counts = []

    def spy_read(**kwargs):
        requested_day_counts.append(kwargs["dates_of"].count())
        return StoredTable.read(job.table, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job.table, "read", spy_read)
        for batch_id, predicate in enumerate(("false", "obs_id < 3", "obs_id >= 3")):
            job.apply(df.where(predicate), batch_id)
    assert requested_day_counts == [0, 1]
    assert_same_rows(
        job.result(), interpolate_and_carry(df).where("datetime_utc IS NOT NULL")
    )


def test_file_stream_ingests_new_schemas_and_backdated_files_exactly_once(
    spark, tmp_path
):
    station_dir = tmp_path / "exports" / "West Bay"
    station_dir.mkdir(parents=True)

    def run_job():
        job = ExportIngest(spark, str(tmp_path / "job"))
        job.catch_up(watch_file_tree(spark, str(station_dir.parent)))
        return job

    (station_dir / "a.csv").write_text(
        "Date,Time,Temp\n7/1/2023,1:00,1\n7/1/2023,2:00,2\n"
    )
    run_job()
    (station_dir / "b.csv").write_text(
        "Snow (cm),Datetime_UTC\n3,2023-01-01 0:00\n4,2023-01-01 1:00\n"
    )
    os.utime(station_dir / "b.csv", (1e9, 1e9))
    (station_dir / "c.csv").write_text("Date,Time\n")
    job = run_job()

    result_df = (
        job.result()
        .orderBy("file_path", "line_no")
        .select("temperature", "other_measures")
    )
    assert list(map(tuple, result_df.collect())) == [
        (1, {}),
        (2, {}),
        (None, {"Snow": 3}),
        (None, {"Snow": 4}),
    ]
    assert list(map(tuple, job.skipped.read().collect())) == [
        ("West Bay/c.csv", "West Bay", "empty")
    ]


def test_running_stream_auto_compacts_commits(spark, sample_tables, tmp_path):
    observations = read_table(spark, sample_tables, "observations")
    observations.repartition(9).write.parquet(f"{tmp_path}/inbox")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/inbox", SCHEMAS["observations"], files_per_batch=1
    )
    job = BoundsAlerts(
        spark, f"{tmp_path}/job", read_table(spark, sample_tables, "stations")
    )
    alerts = job.catch_up(stream_df)
    scanned_dirs = {"/".join(path.split("/")[-4:-2]) for path in alerts.inputFiles()}
    assert scanned_dirs - {"changes/version=8"} == {"merged-8/version=7"}
    assert_same_rows(alerts, run_sql(streams.BOUNDS_ALERTS_SQL, sample_tables))
