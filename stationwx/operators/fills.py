"""Individual gap-filling methods. :mod:`stationwx.operators.impute` combines them in tiers.

These operators never add or drop rows, change an original value, fill a row with a null timestamp,
or propagate values between stations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.config import (
    MEASURES,
    SLOW_VARYING_MEASURES,
    STATION,
    TIME,
    FillRules,
    flag_of,
)
from stationwx.functions.numeric import percent
from stationwx.functions.quoting import ident, string
from stationwx.functions.times import HOUR
from stationwx.functions.weather import (
    normalize_direction,
    relative_humidity,
    signed_angle_diff,
)
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.operators.series import (
    DEFAULT_TIEBREAK,
    SPAN,
    Gaps,
    has_previous_within,
    interpolate_linear,
    has_neighbour_within,
    passes_missing_threshold,
    has_next_within,
)
from stationwx.sources.workspace import materialize

# Measures that can be estimated by rule, without using other rows.
RULE_MEASURES = ("rh", "rain", "wind_gust_speed")


def imputation_eligibility(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    max_missing_percent: float = FillRules.max_missing_percent,
) -> DataFrame:
    """Report missing-value counts and imputation eligibility per station and measure."""
    null_count_exprs = {
        measure: f"count_if({ident(measure)} IS NULL)" for measure in measures
    }
    counts = summarize(df, [STATION], {"total_rows": "count(1)", **null_count_exprs})
    row_exprs = [
        {
            "measure": string(measure),
            "total_rows": "total_rows",
            "missing_count": ident(measure),
            "missing_percent": percent(ident(measure), "total_rows"),
            "eligible": passes_missing_threshold(
                ident(measure), "total_rows", max_missing_percent
            ),
        }
        for measure in measures
    ]
    return unpivot(counts, [STATION], row_exprs)


def interpolate_time(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    limit: int = FillRules.interpolate_rows,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Fill nulls within ``limit`` rows of a non-null value by linear interpolation over time.

    The other neighbour may be any distance away, so a long gap is filled at its edges. At either
    end of a series, the only available neighbour is copied.
    """
    gaps = Gaps(df, measures, tiebreak, reach=limit)
    return gaps.fill(
        interpolate_linear(), f"if({has_neighbour_within(limit)}, 1, NULL)"
    )


def interpolate_direction(
    df: DataFrame,
    measure: str = "wind_direction",
    limit: int = FillRules.interpolate_rows,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Interpolate like :func:`interpolate_time`, but along the shorter arc, and add ``filled``."""
    angle_expr = interpolate_linear(
        change=signed_angle_diff("_before.value", "_after.value")
    )
    gaps = Gaps(df, [measure], tiebreak, reach=limit)
    cells = derive(gaps.cells, {"_angle": angle_expr})
    rows = gaps.attach(
        cells,
        normalize_direction("_angle"),
        f"if({has_neighbour_within(limit)}, 1, NULL)",
    )
    fill_expr = f"{gaps.fill_of(measure)}.value"
    rows = derive(
        rows,
        {
            measure: f"coalesce({ident(measure)}, {fill_expr})",
            "filled": f"{fill_expr} IS NOT NULL",
        },
    )
    return rows.select(*map(ident, df.columns), "filled")


def carry_fill(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    forward_limit: int = FillRules.forward_rows,
    backward_limit: int = FillRules.backward_rows,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Forward-fill up to ``forward_limit`` rows, then backward-fill up to ``backward_limit``."""
    gaps = Gaps(df, measures, tiebreak, reach=max(forward_limit, backward_limit))
    return gaps.fill(
        f"if({has_previous_within(forward_limit)}, _before.value, _after.value)",
        f"if({has_previous_within(forward_limit)} OR {has_next_within(backward_limit)}, 2, NULL)",
    )


def forward_fill(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    limit: int = FillRules.forward_rows,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Forward-fill up to ``limit`` rows, without leaking future values into earlier rows."""
    return carry_fill(df, measures, limit, 0, tiebreak)


def backward_fill(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    limit: int = FillRules.backward_rows,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Backward-fill up to ``limit`` rows."""
    return carry_fill(df, measures, 0, limit, tiebreak)


def fill_by_elapsed_time(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    interpolate_hours: float = 3,
    carry_hours: float = 6,
    max_missing_percent: float = FillRules.max_missing_percent,
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Fill entire interior gaps based on duration, regardless of the station's reporting interval.

    Gaps under ``interpolate_hours`` are interpolated (flag 1), and others under ``carry_hours``
    are forward-filled (flag 2). A cell that stays null has a null flag.
    """
    is_short_gap = f"{SPAN} < {int(interpolate_hours * HOUR)}L"
    return Gaps(df, measures, tiebreak, max_missing_percent=max_missing_percent).fill(
        f"if({is_short_gap}, {interpolate_linear()}, _before.value)",
        f"CASE WHEN {is_short_gap} THEN 1 WHEN {SPAN} < {int(carry_hours * HOUR)}L THEN 2 END",
        with_flags=True,
    )


def physical_estimates(value_exprs: Mapping[str, str]) -> dict[str, str]:
    """Return SQL expressions that estimate rain, gust speed and humidity within a single row.

    Args:
        value_exprs: SQL for each available measure. Rules with missing inputs are omitted.
    """
    estimates = {"rain": "0D"}
    if "wind_speed" in value_exprs:
        estimates["wind_gust_speed"] = value_exprs["wind_speed"]
    if "temperature" in value_exprs and "dew" in value_exprs:
        estimates["rh"] = relative_humidity(
            value_exprs["temperature"], value_exprs["dew"]
        )
    return {
        measure: estimates[measure] for measure in value_exprs if measure in estimates
    }


def fill_by_rules(
    df: DataFrame,
    measures: Sequence[str] = RULE_MEASURES,
    max_missing_percent: float = FillRules.max_missing_percent,
) -> DataFrame:
    """Fill rain with zero, gusts from wind speed, and humidity from temperature and dew point.

    Flags are 0 for an original value, 3 for a fill and 1 for a cell that stays null. The rules
    need no ordering, so rows are not shuffled unless there are too many stations to broadcast.
    """
    estimates = physical_estimates({m: m for m in MEASURES if m in df.columns})
    eligibility_exprs = {
        f"_may_fill_{m}": passes_missing_threshold(
            f"count_if({m} IS NULL)", "count(1)", max_missing_percent
        )
        for m in measures
    }
    rows = join_lookup(
        df, materialize(summarize(df, [STATION], eligibility_exprs)), [STATION]
    )
    values, flags = {}, {}
    for m in measures:
        fill_expr = f"if(_may_fill_{m} AND {TIME} IS NOT NULL, {estimates.get(m, 'NULL')}, NULL)"
        values[m] = f"coalesce({m}, {fill_expr})"
        flags[flag_of(m)] = f"if({m} IS NULL, if({fill_expr} IS NULL, 1, 3), 0)"
    return derive(rows, {**values, **flags}).select(*map(ident, [*df.columns, *flags]))
