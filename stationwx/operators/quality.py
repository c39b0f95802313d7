"""Data quality metrics for the completeness and plausibility of each station's measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stationwx.config import ALL_STATIONS, BOUNDS, MEASURES, STATION, TIME, flag_of
from stationwx.functions.numeric import percent
from stationwx.functions.quoting import double, ident, string, strings
from stationwx.functions.times import DAY, HOUR, floor_div, month_bucket
from stationwx.functions.weather import relative_humidity
from stationwx.operators.blocks import running_total
from stationwx.operators.bounds import apply_bounds
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.rollup import Measures, round_measures
from stationwx.sources.workspace import materialize

REPORT_KEYS = (STATION, "is_total", "column")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Report columns that count flags 0, 1, 2 and 3.
FLAG_COUNTS = (
    "original_data_count",
    "interpolated_count",
    "forward_backward_filled_count",
    "calculated_count",
)
COUNT_COLUMNS = (
    "total_rows",
    "missing_count",
    "missing_percent",
    *FLAG_COUNTS,
    "total_imputed_count",
    "imputation_percent",
)
STATISTIC_COLUMNS = ("mean", "median", "min", "max", "q1", "q3", "iqr")

_COUNT_AGGREGATES = {
    "total_rows": "sum(cells)",
    "missing_count": "sum(if(value IS NULL, cells, 0))",
    **{
        name: f"sum(if(flag = {flag}, cells, 0))"
        for flag, name in enumerate(FLAG_COUNTS)
    },
}


def with_totals(
    per_station: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Append all-station total rows computed with ``aggregates``, and add an ``is_total`` flag."""
    per_station = materialize(per_station)
    combined = _union_totals(
        per_station, materialize(summarize(per_station, keys, aggregates))
    )
    return combined.select(STATION, "is_total", *map(ident, [*keys, *aggregates]))


def repartition_by_station_month(df: DataFrame) -> DataFrame:
    """Repartition by station and month so map-side aggregation can combine equal values.

    When every partition holds a few rows from every station, as after a row-level join, counting
    values shuffles nearly one record per cell. A high-volume station still spans many partitions.
    """
    return df.repartition(STATION, expr(month_bucket(TIME)))


def quality_report(
    df: DataFrame, measures: Measures = MEASURES, extra_counts: DataFrame | None = None
) -> DataFrame:
    """Report nulls, imputation flags and exact statistics per measure, by station and overall.

    Readings are first aggregated into value counts. Quartiles are then computed from the cumulative
    counts, so no task has to hold all of a group's values, as it would with ``percentile``.

    Args:
        measures: Column names, or a mapping from column names to report names. A measure
            without a flag column counts all its values as original.
        extra_counts: Precomputed ``cells`` counts for additional measures, per station, column,
            value and flag.
    """
    counts = _count_cells(_unpivot_measures(df, measures), extra_counts)
    ranked = running_total(
        counts, REPORT_KEYS, ["value", "flag"], "if(value IS NULL, 0, cells)"
    )

    def quantile(p: float) -> str:
        def value_at(round_fn: str) -> str:
            return f"min(if(running_total > {round_fn}({double(p)} * (group_total - 1)), value, NULL))"

        fraction = f"({double(p)} * (max(group_total) - 1)) % 1"
        return f"{value_at('floor')} + ({value_at('ceil')} - {value_at('floor')}) * ({fraction})"

    statistics = {
        "mean": "try_divide(sum(value * cells), max(group_total))",
        "min": "min(value)",
        "max": "max(value)",
        **{name: quantile(p) for name, p in QUARTILES.items()},
    }
    report = summarize(ranked, REPORT_KEYS, {**_COUNT_AGGREGATES, **statistics})
    report = round_measures(
        derive(_with_percentages(report), {"iqr": "q3 - q1"}), STATISTIC_COLUMNS
    )
    return report.select(*REPORT_KEYS, *COUNT_COLUMNS, *STATISTIC_COLUMNS)


def quality_counts(df: DataFrame, measures: Measures = MEASURES) -> DataFrame:
    """Return only the count columns of :func:`quality_report`, avoiding a sort."""
    presence = derive(
        _unpivot_measures(df, measures), {"value": "if(value IS NULL, NULL, 0)"}
    )
    report = _with_percentages(
        summarize(_count_cells(presence), REPORT_KEYS, _COUNT_AGGREGATES)
    )
    return report.select(*REPORT_KEYS, *COUNT_COLUMNS)


def quality_stats(df: DataFrame, measures: Measures = MEASURES) -> DataFrame:
    """Return only the summary statistics of :func:`quality_report`."""
    return quality_report(df, measures).select(*REPORT_KEYS, *STATISTIC_COLUMNS)


def quality_stats_approx(
    df: DataFrame, measures: Sequence[str] = MEASURES, rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles, per station and overall.

    Args:
        rank_error: Maximum error in a quartile's rank, as a fraction of the group's value count.
    """
    probabilities = ", ".join(map(double, QUARTILES.values()))
    # Reserve half the error tolerance for the error introduced by merging sketches.
    accuracy = int(2 / rank_error)
    sketches = {
        measure: f"struct(count({m}) AS n, min({m}) AS low, max({m}) AS high, "
        f"percentile_approx({m}, array({probabilities}), {accuracy}) AS quartiles)"
        for measure, m in zip(measures, map(ident, measures))
    }
    projections = [
        {
            "measure": string(m),
            "value_count": f"{ident(m)}.n",
            "min_value": f"{ident(m)}.low",
            "max_value": f"{ident(m)}.high",
            **{name: f"{ident(m)}.quartiles[{i}]" for i, name in enumerate(QUARTILES)},
        }
        for m in measures
    ]
    per_station = unpivot(summarize(df, [STATION], sketches), [STATION], projections)
    report = _union_totals(per_station, _overall_statistics(df, measures))
    return report.select(STATION, "is_total", *per_station.columns[1:])


def _overall_statistics(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute overall statistics from value counts to avoid merging all sketches in one task."""
    counts = summarize(
        _unpivot_measures(df, measures), ["column", "value"], {"cells": "count(value)"}
    )
    # Add placeholder rows so every measure is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({strings(measures)}) AS column",
        "CAST(NULL AS DOUBLE) AS value",
        "0L AS cells",
    )
    counts = materialize(counts.where("value IS NOT NULL").unionByName(placeholders))
    statistics = {
        "value_count": "sum(cells)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        **{
            name: f"min(if(running_total >= {double(p)} * group_total, value, NULL))"
            for name, p in QUARTILES.items()
        },
    }
    ranked = running_total(counts, ["column"], ["value"], "cells")
    return summarize(ranked, ["column"], statistics).withColumnRenamed(
        "column", "measure"
    )


def station_coverage_approx(df: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct counts of timestamps, hours and days, per station and overall.

    Theta sketches are exact up to ``2 ** log2_entries`` values. Beyond that, the standard error is
    0.8% at the default size. Results are unaffected by input order or duplicates.
    """
    units = {"distinct_times": 1, "distinct_hours": HOUR, "distinct_days": DAY}
    sketches = {
        name: f"theta_sketch_agg({floor_div(f'unix_micros({TIME})', unit)}, {log2_entries})"
        for name, unit in units.items()
    }
    per_station = summarize(df, [STATION], {"timed_rows": f"count({TIME})", **sketches})
    unions = {name: f"theta_union_agg({name}, {log2_entries})" for name in units}
    report = with_totals(
        per_station, [], {"timed_rows": "coalesce(sum(timed_rows), 0)", **unions}
    )
    return derive(report, {name: f"theta_sketch_estimate({name})" for name in units})


def humidity_consistency(df: DataFrame) -> DataFrame:
    """Summarize measured minus derived humidity per station and month to reveal sensor drift."""
    valid_df = apply_bounds(df, BOUNDS).dropna(
        subset=[TIME, "temperature", "rh", "dew"]
    )
    differences = derive(
        valid_df,
        {
            "month_start": month_bucket(TIME),
            "difference": f"rh - {relative_humidity('temperature', 'dew')}",
        },
    )
    return summarize(
        differences,
        [STATION, "month_start"],
        {
            "readings": "count(1)",
            "mean_diff": "avg(difference)",
            "mean_abs_diff": "avg(abs(difference))",
            "max_abs_diff": "max(abs(difference))",
        },
    )


def _union_totals(per_station: DataFrame, totals: DataFrame) -> DataFrame:
    totals = derive(totals, {STATION: string(ALL_STATIONS), "is_total": "true"})
    return derive(per_station, {"is_total": "false"}).unionByName(totals)


def _unpivot_measures(df: DataFrame, measures: Measures) -> DataFrame:
    """Unpivot to one row per reading and measure, with station, column, value and flag."""
    aliases = measures if isinstance(measures, Mapping) else {m: m for m in measures}
    if not aliases:
        return df.limit(0).selectExpr(
            STATION, "'' AS column", "0D AS value", "0 AS flag"
        )

    def flag_expr(measure: str) -> str:
        if flag_of(measure) in df.columns:
            return ident(flag_of(measure))
        return f"if({ident(measure)} IS NULL, NULL, 0)"

    projections = [
        {
            "column": string(name),
            "value": f"CAST({ident(m)} AS DOUBLE)",
            "flag": flag_expr(m),
        }
        for m, name in aliases.items()
    ]
    return unpivot(df, [STATION], projections)


def _count_cells(
    long_df: DataFrame, extra_counts: DataFrame | None = None
) -> DataFrame:
    keys = ["column", "value", "flag"]
    per_station = summarize(long_df, [STATION, *keys], {"cells": "count(1)"})
    if extra_counts is not None:
        per_station = per_station.unionByName(extra_counts)
    return with_totals(per_station, keys, {"cells": "sum(cells)"})


def _with_percentages(report: DataFrame) -> DataFrame:
    imputed = " + ".join(FLAG_COUNTS[1:])
    rates = {
        "missing_percent": percent("missing_count", "total_rows"),
        "imputation_percent": percent(imputed, "total_rows"),
    }
    return round_measures(
        derive(report, {"total_imputed_count": imputed, **rates}), list(rates)
    )
