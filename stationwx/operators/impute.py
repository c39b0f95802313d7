"""Three-tier imputation, with a flag recording the origin of each value.

1. Interpolate over time near original values.
2. Extend that result with a limited forward and backward fill, for slowly varying measures.
3. Estimate rain, gusts and humidity from the rest of the row.

Bounds that remove values apply between tiers 2 and 3, so an outlier never feeds an estimate. It can
still be an interpolation endpoint; :func:`impute_screened` removes outliers before any filling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from stationwx.config import (
    MEASURES,
    SLOW_VARYING_MEASURES,
    STATION,
    TIME,
    FillRules,
    flag_of,
)
from stationwx.functions.numeric import TIE_TOLERANCE, percent
from stationwx.functions.quoting import ident, string
from stationwx.functions.weather import apply_bound, out_of_bounds
from stationwx.operators.bounds import apply_bounds
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.fills import RULE_MEASURES, physical_estimates
from stationwx.operators.series import (
    DEFAULT_TIEBREAK,
    Gaps,
    has_previous_within,
    interpolate_linear,
    has_neighbour_within,
    passes_missing_threshold,
    has_next_within,
)
from stationwx.sources.workspace import materialize

ALL_MEASURES = "ALL_MEASURES"

_TIER_COUNTS = {tier: f"tier{tier}_imputed" for tier in (1, 2, 3)}


def impute_tiered(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    rules: FillRules = FillRules(),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
    traced: bool = False,
    bypass: bool = False,
) -> DataFrame:
    """Impute the measures, apply bounds, and add a ``<measure>_imputed`` flag for each.

    Flags are 0 for an original value and otherwise a tier number; see ``FillRules.flags``.

    Args:
        traced: Also add the columns :func:`count_fills` needs: ``<measure>_origin`` (0, the tier
            that actually filled the cell, or null) and ``<measure>_impossible`` (out of bounds).
        bypass: Shuffle only fillable rows for the join with the fill values, and rescan the input
            for the rest. This helps most when the result is aggregated by station.
    """
    rows, tier_exprs = _apply_tiers(df, measures, rules, tiebreak, bypass)
    values = {measure: exprs.final for measure, exprs in tier_exprs.items()}
    flags = {
        flag_of(measure): _flag(measure, exprs, rules)
        for measure, exprs in tier_exprs.items()
    }
    for measure, exprs in tier_exprs.items() if traced else ():
        fill_tier = (
            f"if({exprs.tier} = 3 AND {exprs.estimate} IS NULL, NULL, {exprs.tier})"
        )
        flags[f"{measure}_origin"] = f"nvl2({exprs.original}, 0, {fill_tier})"
        flags[f"{measure}_impossible"] = exprs.impossible
    return derive(rows, {**values, **flags}).select(*map(ident, [*df.columns, *flags]))


def impute_screened(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    rules: FillRules = FillRules(),
    row_id: str = "obs_id",
) -> DataFrame:
    """Deduplicate rows and remove outliers, then impute, flagging only cells actually filled.

    Among duplicate readings, the lowest ``row_id`` is kept. Columns other than ``row_id``, station,
    time and the measures are dropped.
    """
    deduplicated = summarize(
        df, [STATION, TIME, *measures], {row_id: f"min({ident(row_id)})"}
    )
    deduplicated = deduplicated.select(*map(ident, [row_id, STATION, TIME, *measures]))
    screened = materialize(apply_bounds(deduplicated, rules.bounds))
    strict_rules = replace(rules, skip_complete=False, flags="filled")
    return impute_tiered(screened, measures, strict_rules, [row_id], bypass=True)


def interpolate_and_carry(
    df: DataFrame,
    measures: Sequence[str] = SLOW_VARYING_MEASURES,
    rules: FillRules = FillRules(),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Apply only tiers 1 and 2 to every station, without bounds or flags."""
    relaxed_rules = replace(rules, max_missing_percent=None, bounds={})
    rows, tier_exprs = _apply_tiers(df, measures, relaxed_rules, tiebreak)
    values = {measure: exprs.carried for measure, exprs in tier_exprs.items()}
    return derive(rows, values).select(*map(ident, df.columns))


def imputation_stats(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    rules: FillRules = FillRules(),
    tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
) -> DataFrame:
    """Count the cells filled by each tier and those still missing, for each measure with gaps."""
    traced_df = impute_tiered(df, measures, rules, tiebreak, traced=True)
    counts = count_fills(traced_df, {measure: measure for measure in measures})
    return _aggregate_by_measure(counts, rules).drop("out_of_bounds")


def count_fills(traced: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Count missing, imputed and out-of-bounds values per station and ``measure``.

    ``cells`` is the total, and ``were`` and ``are`` count nulls before and after imputation.

    Args:
        measures: Mapping from column name to the name used in the report.
    """
    aggregates, row_exprs = {"cells": "count(1)"}, []
    for i, (measure, report_name) in enumerate(measures.items()):
        origin = ident(f"{measure}_origin")
        metrics = {
            "were": f"count_if({origin} IS DISTINCT FROM 0)",
            "are": f"count(1) - count({ident(measure)})",
            **{
                column: f"count_if({origin} = {tier})"
                for tier, column in _TIER_COUNTS.items()
            },
            "out_of_bounds": f"count_if({ident(f'{measure}_impossible')})",
        }
        aggregates |= {f"{column}_{i}": sql for column, sql in metrics.items()}
        row_exprs.append(
            {
                "measure": string(report_name),
                **{column: f"{column}_{i}" for column in metrics},
            }
        )
    return unpivot(
        summarize(traced, [STATION], aggregates), [STATION, "cells"], row_exprs
    )


def fill_report(counts: DataFrame, rules: FillRules = FillRules()) -> DataFrame:
    """Aggregate :func:`count_fills` output for each measure that had gaps, and add a total row."""
    stats = _aggregate_by_measure(counts, rules)
    non_additive = (
        "measure",
        "original_pct",
        "final_pct",
        "imputation_rate",
        "stations_skipped",
    )
    sum_exprs = {
        c: f"coalesce(sum({c}), 0)" for c in stats.columns if c not in non_additive
    }
    total_exprs = {
        "measure": string(ALL_MEASURES),
        "is_total": "true",
        "imputation_rate": percent("total_imputed", "original_missing"),
    }
    measure_rows = stats.selectExpr("measure", "false AS is_total", *stats.columns[1:])
    total_row = derive(summarize(stats, [], sum_exprs), total_exprs)
    return measure_rows.unionByName(total_row, allowMissingColumns=True)


def skipped_stations(counts: DataFrame, rules: FillRules = FillRules()) -> DataFrame:
    """List stations in :func:`count_fills` output with too many nulls to impute, per measure."""
    skipped = counts.where(
        f"NOT {passes_missing_threshold('were', 'cells', rules.max_missing_percent)}"
    )
    return skipped.selectExpr(
        "measure", STATION, f"{percent('were', 'cells')} AS missing_percent"
    )


def _aggregate_by_measure(counts: DataFrame, rules: FillRules) -> DataFrame:
    is_eligible = passes_missing_threshold("were", "cells", rules.max_missing_percent)
    aggregates = {
        "original_missing": "sum(were)",
        "original_pct": percent("sum(were)", "sum(cells)"),
        **{name: f"sum({name})" for name in (*_TIER_COUNTS.values(), "out_of_bounds")},
        "total_imputed": "sum(were - are)",
        "final_missing": "sum(are)",
        "final_pct": percent("sum(are)", "sum(cells)"),
        "imputation_rate": percent("sum(were - are)", "sum(were)"),
        "stations_skipped": f"count_if(NOT {is_eligible})",
    }
    return summarize(counts, ["measure"], aggregates).where("original_missing > 0")


def imputation_summary(stats: DataFrame) -> DataFrame:
    """Aggregate :func:`imputation_stats` output into a single summary row."""
    source_columns = {
        "total_original": "original_missing",
        "total_imputed": "total_imputed",
        "total_remaining": "final_missing",
        **{f"tier{tier}_total": f"tier{tier}_imputed" for tier in (1, 2, 3)},
    }
    totals = summarize(
        stats,
        [],
        {name: f"coalesce(sum({c}), 0)" for name, c in source_columns.items()},
    )
    return derive(
        totals, {"imputation_pct": percent("total_imputed", "total_original")}
    )


@dataclass(frozen=True)
class _TierExpressions:
    """SQL expressions for one measure at each stage of imputation.

    Attributes:
        tier: 1 or 2 if that tier filled the cell, 3 if it is eligible for an estimate, else null.
        carried: The value after tier 2.
        impossible: Whether a bound removed or clipped the value by more than a rounding error.
    """

    original: str
    tier: str
    carried: str
    estimate: str
    final: str
    impossible: str


def _apply_tiers(
    df: DataFrame,
    measures: Sequence[str],
    rules: FillRules,
    tiebreak: Sequence[str],
    bypass: bool = False,
) -> tuple[DataFrame, dict[str, _TierExpressions]]:
    bounds = {
        measure: bound for measure, bound in rules.bounds.items() if measure in measures
    }
    gaps = Gaps(
        df,
        measures,
        tiebreak,
        reach=rules.reach,
        max_missing_percent=rules.max_missing_percent,
        watched=list(bounds),
    )
    if rules.skip_complete:
        bounds = {
            measure: bound
            for measure, bound in bounds.items()
            if measure in gaps.incomplete
        }
    fill_tier = f"""CASE
        WHEN _tier1 IS NOT NULL THEN 1
        WHEN _tier2 IS NOT NULL THEN 2
        WHEN {gaps.is_one_of(RULE_MEASURES)} THEN 3
    END"""
    rows = gaps.attach(_apply_first_two_tiers(gaps, rules), "_tier2", fill_tier, bypass)

    stages = ("tier", "carried", "estimate", "final", "impossible")
    tier_exprs = {
        m: _TierExpressions(ident(m), *(f"_{s}_{i}" for s in stages))
        for i, m in enumerate(measures)
    }

    def apply_measure_bound(measure: str, value: str) -> str:
        return apply_bound(value, bounds[measure]) if measure in bounds else value

    rule_estimates = physical_estimates(
        {m: apply_measure_bound(m, exprs.carried) for m, exprs in tier_exprs.items()}
    )
    # Whole-stage codegen does not cross a lambda. Without this one, the join and all downstream
    # steps would be fused into a single method, too large for the JVM to compile.
    carried = {"_tiers": gaps.tiers()}
    tiers = {}
    estimated = {}
    final = {}
    for measure, exprs in tier_exprs.items():
        tiers[exprs.tier] = f"get(_tiers, {list(measures).index(measure)})"
        carried[exprs.carried] = (
            f"coalesce({exprs.original}, {gaps.fill_of(measure)}.value)"
        )
        estimated[exprs.estimate] = (
            f"if({exprs.tier} = 3, {rule_estimates.get(measure, 'NULL')}, NULL)"
        )
        value = f"coalesce({exprs.carried}, {exprs.estimate})"
        final[exprs.final], final[exprs.impossible] = (
            apply_measure_bound(measure, value),
            "false",
        )
        if bound := bounds.get(measure):
            relaxed_bound = replace(
                bound, low=bound.low - TIE_TOLERANCE, high=bound.high + TIE_TOLERANCE
            )
            final[exprs.impossible] = out_of_bounds(value, relaxed_bound)
    return reduce(derive, (carried, tiers, estimated, final), rows), tier_exprs


def _apply_first_two_tiers(gaps: Gaps, rules: FillRules) -> DataFrame:
    """Return the cells with their values after each tier, as ``_tier1`` and ``_tier2``."""
    tier1_limit = (
        f"if({gaps.is_one_of(rules.not_interpolated)}, 0, {rules.interpolate_rows})"
    )
    tier1 = f"if(_value IS NULL AND {has_neighbour_within(tier1_limit)}, {interpolate_linear()}, _value)"
    # Tier 1 ends exactly `tier1_limit` rows from an original value, so tier 2 limits start there.
    tier2 = f"""CASE
        WHEN _tier1 IS NOT NULL OR NOT {gaps.is_one_of(rules.carried)} THEN _tier1
        WHEN {has_previous_within(f"{tier1_limit} + {rules.forward_rows}")} THEN {gaps.previous("_tier1")}
        WHEN {has_next_within(f"{tier1_limit} + {rules.backward_rows}")} THEN {gaps.next("_tier1")}
    END"""
    return derive(derive(gaps.cells, {"_tier1": tier1}), {"_tier2": tier2})


def _flag(measure: str, exprs: _TierExpressions, rules: FillRules) -> str:
    if rules.flags == "filled":
        return f"if({exprs.final} IS NULL, NULL, coalesce({exprs.tier}, 0))"
    bound = rules.bounds.get(measure)
    resets_flag = (
        out_of_bounds(exprs.carried, bound) if bound and bound.resets_flag else "false"
    )
    return f"""CASE
        WHEN {exprs.original} IS NOT NULL OR {resets_flag} THEN 0
        WHEN {exprs.estimate} IS NOT NULL THEN 3
        WHEN {exprs.tier} = 1 THEN 1
        ELSE {2 if measure in rules.carried else 1}
    END"""
