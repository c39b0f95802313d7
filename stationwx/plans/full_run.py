"""Main pipeline: ingest, clean, impute, and publish all-data, quality, hourly and daily tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import (
    FLAG_SUFFIX,
    MEASURE_HEADERS,
    MEASURES,
    STATION,
    TIME,
    FillRules,
    RunOptions,
    flag_of,
)
from stationwx.functions.quoting import any_of, string, strings
from stationwx.functions.times import DAY
from stationwx.operators.cleaning import drop_duplicate_rows
from stationwx.operators.columns import derive, union_sources
from stationwx.operators.fire import (
    INDICES,
    NOON_WEATHER,
    START_VALUES,
    fire_weather_index,
    fire_weather_inputs,
)
from stationwx.operators.impute import (
    count_fills,
    fill_report,
    impute_tiered,
    skipped_stations,
)
from stationwx.operators.ordering import sort_by_station_time
from stationwx.operators.other_measures import (
    COMPARABLE_OTHERS,
    INTERPOLATED,
    OTHER_ENTRIES,
    OTHERS,
    count_other_cells,
    other_fill_counts,
    other_fills,
    with_other_fills,
    with_other_statistics,
)
from stationwx.operators.quality import repartition_by_station_month, quality_report
from stationwx.operators.rollup import (
    DATE,
    Statistics,
    daily_rollup,
    hourly_rollup,
    label_days,
    label_hours,
    rule_for,
)
from stationwx.plans.clean import (
    CORE_COLUMNS,
    CleaningResult,
    clean_sources,
    build_measure_expressions,
)
from stationwx.plans.diagnostics import (
    profile_stage,
    stage_columns,
    stage_stations,
    stage_summary,
)
from stationwx.plans.ingest import LINE_ID, SparseTable, Inputs, load_sources, publish
from stationwx.session import run_concurrently
from stationwx.sources.sinks import materialize_as_parquet
from stationwx.sources.workspace import materialize


def deduplicate_rows(cleaned: DataFrame) -> DataFrame:
    """Deduplicate cleaned rows on station, timestamp and all measures, keeping the first."""
    deduplicated = drop_duplicate_rows(
        derive(cleaned, {OTHERS: COMPARABLE_OTHERS}), LINE_ID
    )
    rows = derive(deduplicated.drop("copies"), {OTHERS: f"map_from_entries({OTHERS})"})
    return materialize_as_parquet(rows, "distinct")


def materialize_filled_rows(cleaned: DataFrame, rules: FillRules) -> DataFrame:
    """Materialize the output of :func:`fill_measures` as Parquet."""
    return materialize_as_parquet(fill_measures(cleaned, rules), "filled")


def fill_measures(cleaned: DataFrame, rules: FillRules) -> DataFrame:
    """Impute all measures of a materialized table and record the provenance of each fill."""
    core, others = run_concurrently(
        cleaned.sparkSession,
        lambda: impute_tiered(cleaned, MEASURES, rules, LINE_ID, traced=True),
        lambda: other_fills(cleaned, rules, LINE_ID),
    )
    return with_other_fills(core, others)


def roll_up_hours(filled: DataFrame, options: RunOptions) -> DataFrame:
    """Aggregate all measures by station and hour."""
    core = hourly_rollup(filled, MEASURES, options.hour_window)
    labelled = label_hours(filled, options.hour_window)
    return with_other_statistics(core, labelled, [STATION, TIME], with_range=False)


def roll_up_days(filled: DataFrame) -> DataFrame:
    """Aggregate all measures by station and UTC date."""
    core = daily_rollup(filled, MEASURES)
    return with_other_statistics(
        core, label_days(filled), [STATION, DATE], with_range=True
    )


class FullRun:
    """The stages of the main pipeline. Each is computed lazily and cached.

    Every ``write_`` method overwrites tables under ``output`` and returns the main table's rows.

    Args:
        archive_store: Directory for caching monthly archive data between runs.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        options: RunOptions = RunOptions(),
        archive_store: str | None = None,
    ):
        self.inputs = inputs
        self.output = output
        self.options = options
        self.archive_store = archive_store
        self._traces_losses = False

    @cached_property
    def cleaning(self) -> CleaningResult:
        """The unioned and cleaned sources. Skipped sources are reported during loading."""
        start = self.options.archive_start
        parts = load_sources(self.inputs, self.output, self.archive_store, start)
        return clean_sources(
            parts, self.options, self.inputs.stations, self._traces_losses
        )

    @cached_property
    def filled(self) -> DataFrame:
        """The cleaned rows with gaps filled."""
        self._filling = materialize_as_parquet(self._filling, "filled")
        return self._filling

    @cached_property
    def all_data(self) -> SparseTable:
        """The imputed rows in the output schema, with flags only for measures that had gaps."""
        measures_with_gaps = (
            self._fill_report.where("NOT is_total").select("measure").collect()
        )
        flagged = {row.measure for row in measures_with_gaps}
        exprs = build_measure_expressions(self.cleaning.measures)
        flags = {
            flag_of(name): self._flag(name, exprs[name])
            for name in exprs
            if name in flagged
        }
        flag = f"concat(e.key, {string(FLAG_SUFFIX)}), int(array_contains({INTERPOLATED}, e.key))"
        entries = [OTHER_ENTRIES, f"transform({OTHER_ENTRIES}, e -> struct({flag}))"]
        defaults = (
            dict.fromkeys(flags, "1")
            if self.options.fill_rules.flags == "attempted"
            else {}
        )
        return SparseTable(self.filled, exprs | flags, entries, defaults)

    @cached_property
    def hourly(self) -> SparseTable:
        """The hourly rollup, with one row per station and hour."""
        rows = materialize_as_parquet(
            roll_up_hours(self.filled, self.options), "hourly"
        )
        return self._statistics_table(rows, with_range=False)

    @cached_property
    def daily(self) -> SparseTable:
        """The daily rollup by station and UTC date. The date is also used as the time column."""
        rows = derive(
            materialize_as_parquet(roll_up_days(self.filled), "daily"), {TIME: DATE}
        )
        return self._statistics_table(rows, with_range=True)

    def daily_amounts(self) -> DataFrame:
        """Unpivot the daily table to one row per non-null statistic."""
        dense = {*self.daily.rows.columns, *self._totals}
        exprs = {
            h: sql for h, sql in self.daily.cells.items() if h in dense or sql in dense
        }
        dense_map = (
            f"map_from_arrays({strings(exprs)}, array({', '.join(exprs.values())}))"
        )
        sparse_map = f"map_filter({OTHERS}, (name, _) -> NOT array_contains({strings(exprs)}, name))"
        amounts = (
            f"explode(map_concat({sparse_map}, {dense_map})) AS (column_name, amount)"
        )
        return self.daily.rows.selectExpr(STATION, DATE, amounts).where(
            "amount IS NOT NULL"
        )

    def write_cleaned(self) -> DataFrame:
        """Write ``cleaned`` (the observations before imputation) and ``error_cells``."""
        cleaned = self.cleaning.cleaned
        self._together(
            partial(cleaned.publish, self.output, "cleaned"), self._write_error_cells
        )
        return cleaned.rows

    def write_all_data(self) -> DataFrame:
        """Write ``all_data``: all rows after imputation, with flags, sorted by station and time."""
        return self._publish_sorted(self.all_data, "all_data", LINE_ID)

    def write_hourly(self) -> DataFrame:
        """Write ``hourly``."""
        return self._publish_sorted(self.hourly, "hourly")

    def write_daily(self) -> DataFrame:
        """Write ``daily``."""
        return self._publish_sorted(self.daily, "daily")

    def write_quality_report(self) -> DataFrame:
        """Write ``quality_report``, sorted by station with totals last."""
        names = self.cleaning.measures
        core = {
            column: name for column, name in MEASURE_HEADERS.items() if name in names
        }
        columns = [*MEASURES, *map(flag_of, MEASURES), OTHERS, INTERPOLATED]
        rows = materialize_as_parquet(
            repartition_by_station_month(self._filling).select(STATION, *columns),
            "gathered",
        )
        flag = f"coalesce(flag, {self._unfilled_flag})"
        others = derive(self._other_cells(rows), {"flag": flag})
        report = materialize(quality_report(rows, core, others))
        indexed = derive(
            report, {"_place": f"array_position({strings(names)}, column)"}
        )
        ordered = indexed.orderBy("is_total", STATION, "_place")
        publish(ordered.drop("is_total", "_place"), self.output, "quality_report")
        return report

    def write_fill_report(self) -> DataFrame:
        """Write ``fill_report`` (fills and bounds per measure) and ``skipped_stations``."""
        skipped = skipped_stations(self._fill_counts, self.options.fill_rules)
        self._publish_all(fill_report=self._fill_report, skipped_stations=skipped)
        return self._fill_report

    def write_fire_risk(self) -> DataFrame:
        """Write ``fire_risk``: the daily indices, flagging days with imputed noon weather."""
        noon_filled = any_of(f"{flag_of(measure)} != 0" for measure in NOON_WEATHER)
        rows = derive(self._filling, {"noon_filled": noon_filled})
        days = fire_weather_inputs(
            rows, self.inputs.stations, LINE_ID, carry=["noon_filled"]
        )
        columns = [STATION, "local_date", "noon_filled", *START_VALUES, *INDICES]
        risk = materialize(fire_weather_index(days).select(*columns))
        publish(risk.orderBy(STATION, "local_date"), self.output, "fire_risk")
        return risk

    def write_diagnostics(self) -> DataFrame:
        """Write ``diagnostics`` for the five stages, and return one summary row per stage."""
        self._compute_tables()
        profiles = materialize(union_sources(*self._profiles()))
        reports = {
            "stages": stage_summary,
            "stations": stage_stations,
            "columns": stage_columns,
        }
        self._publish_all(
            **{f"diagnostics/{n}": report(profiles) for n, report in reports.items()}
        )
        return stage_summary(profiles)

    def write_everything(self) -> DataFrame:
        """Write ``all_data``, both rollups, and the quality, imputation and diagnostic reports."""
        self._compute_tables()
        self._together(
            self.write_all_data,
            self.write_quality_report,
            self.write_diagnostics,
            self.write_hourly,
            self.write_daily,
            self.write_fill_report,
            self._write_error_cells,
        )
        return self.filled

    def _compute_tables(self) -> None:
        """Precompute shared tables so that concurrent writer threads do not duplicate the work."""
        self._traces_losses = True
        run_concurrently(
            self.filled.sparkSession,
            lambda: self.all_data,
            lambda: self.hourly,
            lambda: self.daily,
        )

    @cached_property
    def _filling(self) -> DataFrame:
        """A single-pass view of ``filled``. Until materialized, only used columns are computed."""
        rows = self.cleaning.cleaned.rows
        rows = deduplicate_rows(rows) if self.options.deduplicate else rows
        return fill_measures(rows, self.options.fill_rules)

    def _other_cells(self, filled: DataFrame) -> DataFrame:
        names = [name for name in self.cleaning.measures if name not in CORE_COLUMNS]
        return count_other_cells(filled, names)

    @cached_property
    def _fill_counts(self) -> DataFrame:
        found = strings(CORE_COLUMNS.keys() & self.cleaning.measures)
        core = count_fills(self.filled, MEASURE_HEADERS).where(
            f"array_contains({found}, measure)"
        )
        return materialize(
            core.unionByName(other_fill_counts(self._other_cells(self.filled)))
        )

    @cached_property
    def _fill_report(self) -> DataFrame:
        return materialize(fill_report(self._fill_counts, self.options.fill_rules))

    @property
    def _totals(self) -> list[str]:
        """The non-core measures aggregated by sum, which default to 0 instead of null."""
        names = self.cleaning.measures
        return [
            name
            for name in names
            if name not in CORE_COLUMNS and rule_for(name) == "total"
        ]

    @property
    def _unfilled_flag(self) -> str:
        return "1" if self.options.fill_rules.flags == "attempted" else "NULL"

    def _flag(self, name: str, value_sql: str) -> str:
        if name in CORE_COLUMNS:
            return flag_of(value_sql)
        is_imputed = f"array_contains({INTERPOLATED}, {string(name)})"
        return f"if({value_sql} IS NULL, {self._unfilled_flag}, int({is_imputed}))"

    def _statistics_table(self, rows: DataFrame, with_range: bool) -> SparseTable:
        exprs = {}
        for name in self.cleaning.measures:
            statistics = Statistics.of(
                {CORE_COLUMNS.get(name, OTHERS): name}, with_range
            )
            for column, header in statistics.headers.items():
                exprs[header] = (
                    column if name in CORE_COLUMNS else f"{OTHERS}[{string(header)}]"
                )
        exprs |= {name: f"coalesce({exprs[name]}, 0D)" for name in self._totals}
        return SparseTable(
            rows, exprs, [OTHER_ENTRIES], dict.fromkeys(self._totals, "0.0")
        )

    def _profiles(self) -> list[DataFrame]:
        cleaning = self.cleaning
        value_cols = [*MEASURES, OTHERS]
        names = f"{OTHERS}.key"
        loaded, cleaned, filled = (
            derive(rows, {OTHERS: COMPARABLE_OTHERS})
            for rows in (cleaning.traced_lines, cleaning.cleaned.rows, self.filled)
        )
        flags = self.all_data.cells.keys() - cleaning.measures
        midnight = f"timestamp_micros(unix_date({DATE}) * {DAY}L)"
        rollup_args = {
            "listed": f"map_keys({OTHERS})",
            "compared": None,
            "complete": self._totals,
        }
        return [
            profile_stage(
                "loaded",
                loaded,
                build_measure_expressions(cleaning.found),
                f"concat({names}, lost.name)",
                [*value_cols, "lost"],
            ),
            profile_stage(
                "cleaned", cleaned, cleaning.cleaned.cells, names, value_cols
            ),
            profile_stage(
                "imputed",
                filled,
                self.all_data.cells,
                f"concat({names}, transform({names}, name -> concat(name, {string(FLAG_SUFFIX)})))",
                [*value_cols, *map(flag_of, MEASURES), INTERPOLATED],
                complete=flags if self.options.fill_rules.flags == "attempted" else (),
            ),
            profile_stage("hourly", self.hourly.rows, self.hourly.cells, **rollup_args),
            profile_stage(
                "daily",
                derive(self.daily.rows, {TIME: midnight}),
                self.daily.cells,
                **rollup_args,
            ),
        ]

    def _write_error_cells(self) -> None:
        publish(self.cleaning.error_cells(), self.output, "error_cells")

    def _publish_sorted(self, table: SparseTable, name: str, tiebreak=()) -> DataFrame:
        replace(table, rows=sort_by_station_time(table.rows, tiebreak)).publish(
            self.output, name
        )
        return table.rows

    def _publish_all(self, **tables: DataFrame) -> None:
        self._together(
            *(partial(publish, df, self.output, name) for name, df in tables.items())
        )

    def _together(self, *actions: Callable) -> list:
        return run_concurrently(self.inputs.files.sparkSession, *actions)


def full_pipeline(
    spark: SparkSession,
    exports_dir: str,
    archive_dir: str | None,
    output: str,
    stations: DataFrame,
    options: RunOptions = RunOptions(),
) -> FullRun:
    """Run the main pipeline on a directory of exports and a directory of archive downloads.

    Invalid files and months are skipped and reported; any later error fails the job. Rerunning
    overwrites the outputs and reuses the archive months cached in ``<output>/archive_store``.
    """
    inputs = Inputs.from_folders(spark, exports_dir, archive_dir, stations)
    run = FullRun(inputs, output, options, f"{output}/archive_store")
    run.write_everything()
    return run
