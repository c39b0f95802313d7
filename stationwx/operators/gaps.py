"""Gap detection and imputation error estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationwx.config import MEASURES, SLOW_VARYING_MEASURES, STATION, TIME
from stationwx.functions.quoting import ident, string, strings
from stationwx.operators.blocks import drop_halo_rows
from stationwx.operators.bounds import apply_bounds
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.series import (
    Gaps,
    deduplicate_by_station_time,
    interpolate_linear,
    with_neighbours,
)


def gap_inventory(
    df: DataFrame, measures: Sequence[str] = MEASURES, row_id: str = "obs_id"
) -> DataFrame:
    """Return one row per run of consecutive nulls in a station's series.

    Each run is keyed by the last non-null row before it, so a regular group-by can aggregate a run
    of any length, even when its rows span multiple partitions.
    """
    gaps = Gaps(df.where(f"{TIME} IS NOT NULL"), measures, [row_id], reach=1)
    quoted_row_id = ident(row_id)
    cells = derive(
        gaps.cells,
        {
            "measure": f"{strings(measures)}[_measure]",
            "_after_id": gaps.previous(f"if(_value IS NULL, NULL, {quoted_row_id})"),
            "_opens": f"coalesce({gaps.previous('_value IS NOT NULL')}, true)",
            "_closed": f"{gaps.next('_value')} IS NOT NULL",
        },
    )
    null_runs = summarize(
        drop_halo_rows(cells).where("_value IS NULL"),
        [STATION, "measure", "_after_id", "_closed"],
        {
            f"first_{row_id}": f"max(if(_opens, {quoted_row_id}, NULL))",
            "first_time": f"min({TIME})",
            "last_time": f"max({TIME})",
            "gap_rows": "count(1)",
        },
    )
    placement_expr = """CASE
        WHEN _after_id IS NULL THEN if(_closed, 'leading', 'whole')
        ELSE if(_closed, 'inner', 'trailing')
    END"""
    return derive(null_runs, {"placement": placement_expr}).drop("_after_id", "_closed")


def interpolation_error(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    row_id: str = "obs_id",
) -> DataFrame:
    """Compute the leave-one-out MAE of interpolation and forward fill per station and measure.

    Rows are first deduplicated by station and time, keeping the lowest ``row_id``, and outliers
    are removed.
    """
    series = with_neighbours(
        apply_bounds(deduplicate_by_station_time(df, measures, row_id)), measures
    )
    aggregates, row_exprs = {}, []
    for i, measure in enumerate(measures):
        value = ident(measure)
        before = f"_before_{i}"
        after = f"_after_{i}"
        filter_clause = f"FILTER (WHERE {before} IS NOT NULL AND {after} IS NOT NULL)"
        metrics = {
            "tested": f"count({value}) {filter_clause}",
            "interpolation_mae": f"avg(abs({value} - {interpolate_linear(before, after)})) {filter_clause}",
            "carry_mae": f"avg(abs({value} - {before}.value)) {filter_clause}",
        }
        aggregates |= {f"{name}_{i}": sql for name, sql in metrics.items()}
        row_exprs.append(
            {"measure": string(measure), **{name: f"{name}_{i}" for name in metrics}}
        )
    return unpivot(
        summarize(series, [STATION], aggregates), [STATION], row_exprs
    ).where("tested > 0")
