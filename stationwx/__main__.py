"""Command-line interface. See ``python -m stationwx --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import ARCHIVE_START, FillRules, HourWindow, RunOptions
from stationwx.plans.full_run import full_pipeline
from stationwx.plans.ingest import publish
from stationwx.plans.light_run import light_pipeline
from stationwx.plans.refresh import RefreshedRun
from stationwx.session import session_builder
from stationwx.sources.archive import read_fetches
from stationwx.sources.archive_store import ArchiveStore
from stationwx.sources.file_tree import watch_file_tree
from stationwx.sources.tables import SCHEMAS
from stationwx.streaming.feed import read_parquet_stream
from stationwx.streaming.gap_fill import GapFill
from stationwx.streaming.monitors import MissingRateMonitor, ReportingPeriods
from stationwx.streaming.readings import BoundsAlerts, DistinctReadings, ExportIngest
from stationwx.streaming.rollups import DailyRollup, HourlyRollup

STREAMS = {
    "exports": ExportIngest,
    "distinct": DistinctReadings,
    "gap-fill": GapFill,
    "hourly": HourlyRollup,
    "daily": DailyRollup,
    "gate": MissingRateMonitor,
    "alerts": BoundsAlerts,
    "periods": ReportingPeriods,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, reusing the active SparkSession if there is one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationwx").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationwx", description="Weather-station data jobs."
    )
    jobs = parser.add_subparsers(required=True)
    full = jobs.add_parser(
        "full", help="clean, fill gaps, and write all tables and reports"
    )
    light = jobs.add_parser(
        "light", help="unite the files and remove duplicates, changing no cell"
    )
    refresh = jobs.add_parser(
        "refresh", help="keep the tables of 'full' current, run by run"
    )
    backfill = jobs.add_parser(
        "backfill", help="extend the archive store of 'full' into the past"
    )
    stream = jobs.add_parser(
        "stream", help="keep a stored table current as files arrive"
    )
    handlers = {
        full: _run_full,
        light: _light,
        refresh: _run_refresh,
        backfill: _run_backfill,
        stream: _run_stream,
    }
    for job, handler in handlers.items():
        job.add_argument(
            "--stations", help="the register, as Parquet or a .csv file with a header"
        )
        job.set_defaults(run=handler)

    def add_flag(
        name: str, help_text: str, *subparsers: argparse.ArgumentParser
    ) -> None:
        for subparser in subparsers:
            subparser.add_argument(name, action="store_true", help=help_text)

    backfill.add_argument("archive", help="folder of monthly archive downloads")
    for job in (full, light, refresh):
        job.add_argument(
            "exports", help="folder with one folder of CSV files per station"
        )
        job.add_argument(
            "--archive", help="folder of monthly archive downloads; needs --stations"
        )
    for job in (full, light, refresh, backfill):
        job.add_argument("output", help="folder for the job's tables")
        job.add_argument(
            "--archive-start", type=_month, default=ARCHIVE_START, metavar="YYYY-MM"
        )
    for job in (full, refresh):
        job.add_argument(
            "--hour-window", choices=get_args(HourWindow), default="first_half"
        )
        job.add_argument(
            "--flags", choices=("attempted", "filled"), default=FillRules.flags
        )
    ingest_jobs = (full, light, refresh, stream)
    add_flag(
        "--coalesce",
        "let a second column of the same name cover for the first",
        *ingest_jobs,
    )
    add_flag(
        "--discover-times",
        "find date and time columns by name, in more formats",
        *ingest_jobs,
    )
    add_flag("--deduplicate", "remove repeated rows first", full, refresh)
    add_flag("--local-times", "use the stations' time zones", full, refresh)
    add_flag("--fire-risk", "also write the daily fire risk", full)
    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder of Parquet observations, or of CSV for 'exports'"
    )
    stream.add_argument("output", help="folder for the job's tables and progress")
    mode = stream.add_mutually_exclusive_group()
    mode.add_argument(
        "--every", help="keep running, such as '5 minutes'; default: catch up once"
    )
    mode.add_argument(
        "--compact", action="store_true", help="write snapshots after catching up"
    )
    return parser


def _month(text: str) -> tuple[int, int]:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def _build_run_options(options: argparse.Namespace) -> RunOptions:
    overrides = {
        f.name: getattr(options, f.name)
        for f in fields(RunOptions)
        if f.name in options
    }
    flags = getattr(options, "flags", FillRules.flags)
    return RunOptions(**overrides, fill_rules=FillRules(flags=flags))


def _run_full(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.exports, options.archive, options.output)
    run = full_pipeline(
        spark,
        *paths,
        _read_station_registry(spark, options),
        _build_run_options(options),
    )
    if options.fire_risk:
        run.write_fire_risk()


def _light(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (options.exports, options.archive, options.output)
    light_pipeline(
        spark,
        *paths,
        _read_station_registry(spark, options),
        _build_run_options(options),
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    job = RefreshedRun(spark, options.output, _build_run_options(options))
    job.refresh(
        options.exports, options.archive, _read_station_registry(spark, options)
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    fetches = read_fetches(spark, options.archive)
    stations = _read_station_registry(spark, options)
    store = ArchiveStore(spark, f"{options.output}/archive_store")
    report_df = store.backfill(fetches, stations, options.archive_start)
    publish(report_df, options.output, "archive_account")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.kind == "exports":
        job = ExportIngest(spark, options.output, _build_run_options(options))
        stream_df = watch_file_tree(spark, options.inbox)
    else:
        extra_args = (
            [_read_station_registry(spark, options)] if options.kind == "alerts" else []
        )
        job = STREAMS[options.kind](spark, options.output, *extra_args)
        stream_df = read_parquet_stream(spark, options.inbox, SCHEMAS["observations"])
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(stream_df, **trigger).awaitTermination()
    if options.compact:
        job.compact()


def _read_station_registry(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.stations is None:
        if getattr(options, "archive", None) or getattr(options, "local_times", False):
            raise SystemExit(
                "--archive and --local-times need the register given by --stations"
            )
        return spark.createDataFrame([], SCHEMAS["stations"])
    reader = spark.read.schema(SCHEMAS["stations"])
    if options.stations.endswith(".csv"):
        return reader.csv(options.stations, header=True, escape='"', mode="FAILFAST")
    return reader.parquet(options.stations)


if __name__ == "__main__":
    main()
