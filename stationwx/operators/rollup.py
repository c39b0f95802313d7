"""Hourly, daily and monthly aggregates.

Every statistic is built from mergeable partial aggregates (sum, count, min and max). Spark combines
them map-side, so a station's shuffle volume scales with its number of hours or days, not its row
count. The streaming jobs store the same partial aggregates to merge late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationwx.config import MEASURES, STATION, TIME, HourWindow, flag_of
from stationwx.functions.numeric import round_even
from stationwx.functions.quoting import count_true, ident
from stationwx.functions.times import (
    MINUTE,
    day_bucket,
    hour_bucket,
    micros_into_hour,
    month_bucket,
)
from stationwx.functions.weather import (
    circular_mean,
    east_component,
    north_component,
    steadiness,
)
from stationwx.operators.columns import derive, summarize

DATE = "date_utc"
HALF_HOUR = 30 * MINUTE
IN_FIRST_HALF_HOUR = f"{micros_into_hour(TIME)} <= {HALF_HOUR}L"

# Keywords in a measure's name and their aggregation rules. The first match wins.
NAME_RULES = (
    ("gust speed", "peak"),
    ("rain", "total"),
    ("precipitation", "total"),
    ("wind direction", "direction"),
)

Measures = Sequence[str] | Mapping[str, str]


def rule_for(name: str) -> str:
    """Return a measure's aggregation rule: "peak", "total", "direction" or "level" (default)."""
    normalized = name.lower().replace("_", " ")
    return next(
        (rule for keyword, rule in NAME_RULES if keyword in normalized), "level"
    )


@dataclass(frozen=True)
class Statistics:
    """Rollup statistics, defined as mergeable partial aggregates and final expressions.

    Attributes:
        parts: The aggregate function and argument for each partial aggregate.
        formulas: The SQL expression over the partial aggregates for each output column.
        headers: The published name of each output column.
    """

    parts: Mapping[str, tuple[str, str]]
    formulas: Mapping[str, str]
    headers: Mapping[str, str]

    @classmethod
    def of(cls, measures: Measures, with_range: bool) -> Statistics:
        """Build the statistics for each measure based on its name.

        Args:
            measures: Column names, or a mapping from them to the headers that determine their rule.
            with_range: Compute min, max and mean for "level" measures instead of only the mean.
        """
        aliases = (
            measures if isinstance(measures, Mapping) else {m: m for m in measures}
        )
        parts = {"readings": ("count", "1")}
        formulas = {}
        headers = {}

        def add_partial(name: str, function: str, argument: str) -> str:
            parts[name] = (function, argument)
            return ident(name)

        for m, header in aliases.items():
            value, rule = ident(m), rule_for(header)
            if rule == "peak":
                results = {"": round_even(add_partial(f"{m}__max", "max", value))}
            elif rule == "total":
                results = {
                    "": round_even(
                        f"coalesce({add_partial(f'{m}__sum', 'sum', value)}, 0D)"
                    )
                }
            elif rule == "direction":
                east = add_partial(f"{m}__east", "sum", east_component(value))
                north = add_partial(f"{m}__north", "sum", north_component(value))
                results = {
                    "": circular_mean(
                        east, north, add_partial(f"{m}__count", "count", value)
                    )
                }
            else:
                total = add_partial(f"{m}__sum", "sum", value)
                count = add_partial(f"{m}__count", "count", value)
                extrema = ("min", "max") if with_range else ()
                results = {
                    f"_{fn}": round_even(add_partial(f"{m}__{fn}", fn, value))
                    for fn in extrema
                }
                results["_mean" if with_range else ""] = round_even(
                    f"try_divide({total}, {count})"
                )
            for suffix, formula in results.items():
                formulas[m + suffix], headers[m + suffix] = formula, header + suffix
        return cls(parts, formulas, headers)

    def gather(
        self, df: DataFrame, keys: Sequence[str], extra: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Compute the partial aggregates per key, along with any ``extra`` aggregates."""
        aggregates = {
            name: f"{function}({arg})" for name, (function, arg) in self.parts.items()
        }
        return summarize(df, keys, {**aggregates, **(extra or {})})

    def merge(self, partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial aggregates that share a key."""
        aggregates = {
            name: f"{'sum' if function == 'count' else function}({ident(name)})"
            for name, (function, _) in self.parts.items()
        }
        return summarize(partials, keys, aggregates)

    def finish(self, partials: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Select ``keep_columns`` followed by the final, rounded statistics."""
        results = (f"{sql} AS {ident(name)}" for name, sql in self.formulas.items())
        return partials.selectExpr(*map(ident, keep_columns), *results)


def filter_near_hour(df: DataFrame) -> DataFrame:
    """Keep the readings taken from :00:00 to :30:00, inclusive, of their UTC hour."""
    return df.where(f"{TIME} IS NOT NULL AND {IN_FIRST_HALF_HOUR}")


def label_hours(df: DataFrame, window: HourWindow) -> DataFrame:
    """Replace each timestamp with its hour bucket, dropping rows that fall in no bucket.

    Args:
        window: "first_half" covers :00:00 to :30:00, "full" the whole hour, and "centered" the
            30 minutes on either side of the start of the hour.
    """
    if window not in ("first_half", "full", "centered"):
        raise ValueError(f"Unknown hourly window: {window!r}")
    filtered = (
        filter_near_hour(df)
        if window == "first_half"
        else df.where(f"{TIME} IS NOT NULL")
    )
    return derive(
        filtered, {TIME: hour_bucket(TIME, HALF_HOUR if window == "centered" else 0)}
    )


def label_days(df: DataFrame) -> DataFrame:
    """Add the UTC date and drop rows with a null timestamp."""
    return derive(df.where(f"{TIME} IS NOT NULL"), {DATE: day_bucket(TIME)})


def hourly_rollup(
    df: DataFrame, measures: Measures = MEASURES, window: HourWindow = "first_half"
) -> DataFrame:
    """Aggregate by station and hour: count, peak gust, total rain, mean direction, other means."""
    statistics = Statistics.of(measures, with_range=False)
    partials = statistics.gather(label_hours(df, window), [STATION, TIME])
    return statistics.finish(partials, [TIME, STATION, "readings"])


def daily_rollup(
    df: DataFrame, measures: Measures = MEASURES, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate all readings by station and UTC date, with the hourly statistics plus min and max.

    Args:
        extra: Additional aggregates, placed after ``readings``.
    """
    statistics = Statistics.of(measures, with_range=True)
    partials = statistics.gather(label_days(df), [STATION, DATE], extra)
    return statistics.finish(partials, [STATION, DATE, "readings", *(extra or {})])


def daily_rollup_with_fill_counts(
    df: DataFrame, measures: Measures = MEASURES
) -> DataFrame:
    """Compute the daily rollup with counts of imputed and missing values.

    The flags in ``df`` must mark only values that were actually imputed.
    """
    counts = {
        "filled_cells": count_true(f"{ident(flag_of(m))} > 0" for m in measures),
        "missing_cells": count_true(f"{ident(m)} IS NULL" for m in measures),
    }
    return daily_rollup(
        df, measures, {name: f"sum({sql})" for name, sql in counts.items()}
    )


def prevailing_wind(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the circular mean of wind direction and its steadiness (0 to 1) per group."""
    statistics = Statistics.of(["wind_direction"], with_range=False)
    partials = statistics.gather(df.where("wind_direction IS NOT NULL"), keys)
    steadiness_expr = steadiness(
        "wind_direction__east", "wind_direction__north", "readings"
    )
    result = derive(partials, {**statistics.formulas, "steadiness": steadiness_expr})
    return result.select(*keys, "readings", "wind_direction", "steadiness")


def monthly_prevailing_wind(df: DataFrame) -> DataFrame:
    """Compute :func:`prevailing_wind` per station and UTC month."""
    with_month = derive(
        df.where(f"{TIME} IS NOT NULL"), {"month_start": month_bucket(TIME)}
    )
    return prevailing_wind(with_month, [STATION, "month_start"])


def rain_reconciliation(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum daily rain per station: total, inside and outside the hourly window, and deduplicated."""
    deduped = summarize(df, [STATION, TIME, *measures], {"copies": "count(1)"})
    amounts = {
        "daily_rain": "rain * copies",
        "hourly_rain": f"if({IN_FIRST_HALF_HOUR}, rain * copies, 0)",
        "discarded_rain": f"if({IN_FIRST_HALF_HOUR}, 0, rain * copies)",
        "distinct_rain": "rain",
    }
    totals = {name: f"coalesce(sum({sql}), 0D)" for name, sql in amounts.items()}
    return round_measures(
        summarize(label_days(deduped), [STATION, DATE], totals), list(amounts)
    )


def round_measures(
    df: DataFrame, measures: Sequence[str], digits: int = 2
) -> DataFrame:
    """Round columns half to even, matching the published tables."""
    return derive(
        df, {measure: round_even(ident(measure), digits) for measure in measures}
    )
