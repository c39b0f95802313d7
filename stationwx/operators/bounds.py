"""Range checks that remove, count and list physically impossible readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.config import BOUNDS, Bound, flag_of
from stationwx.functions.quoting import any_of, count_true, ident, string
from stationwx.functions.weather import apply_bound, out_of_bounds
from stationwx.operators.columns import derive, unpivot, summarize


def apply_bounds(
    df: DataFrame, bounds: Mapping[str, Bound] = BOUNDS, count_as: str | None = None
) -> DataFrame:
    """Null or clip values outside their measure's range.

    Args:
        count_as: Name of an optional output column counting the values changed in each row.
    """
    conditions = _violation_conditions(df, bounds)
    updates = {
        measure: apply_bound(ident(measure), bounds[measure]) for measure in conditions
    }
    for measure, condition in conditions.items():
        if bounds[measure].resets_flag and flag_of(measure) in df.columns:
            updates[flag_of(measure)] = f"if({condition}, 0, {ident(flag_of(measure))})"
    if count_as:
        updates[count_as] = count_true(conditions.values())
    return derive(df, updates)


def out_of_bounds_counts(
    df: DataFrame, bounds: Mapping[str, Bound] = BOUNDS
) -> DataFrame:
    """Return a single row with the out-of-bounds count for each bounded measure.

    The predicates are pushed down to the scan, which skips row groups and pages with no violations.
    """
    conditions = _violation_conditions(df, bounds)
    invalid_rows = df.where(any_of(conditions.values()))
    return summarize(
        invalid_rows, [], {m: f"count_if({cond})" for m, cond in conditions.items()}
    )


def out_of_bounds_readings(
    df: DataFrame, id_columns: Sequence[str], bounds: Mapping[str, Bound] = BOUNDS
) -> DataFrame:
    """Return one row per out-of-bounds value, with ``id_columns``, measure, reading and action."""
    conditions = _violation_conditions(df, bounds)
    row_exprs = [
        {
            "measure": string(measure),
            "reading": ident(measure),
            "action": string("clipped" if bounds[measure].clip else "nulled"),
            "_violates": condition,
        }
        for measure, condition in conditions.items()
    ]
    invalid_rows = df.where(any_of(conditions.values()))
    return (
        unpivot(invalid_rows, id_columns, row_exprs)
        .where("_violates")
        .drop("_violates")
    )


def _violation_conditions(df: DataFrame, bounds: Mapping[str, Bound]) -> dict[str, str]:
    return {
        m: out_of_bounds(ident(m), bound)
        for m, bound in bounds.items()
        if m in df.columns
    }
