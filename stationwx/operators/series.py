"""Gap detection for station time series, with the nearest non-null values around each gap."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from stationwx.config import STATION, TIME, flag_of
from stationwx.functions.quoting import any_of, double, ident
from stationwx.operators.blocks import prepare_ordered_groups, drop_halo_rows
from stationwx.operators.columns import derive, derive_once, summarize
from stationwx.operators.lookup import can_broadcast
from stationwx.sources.workspace import materialize

DEFAULT_TIEBREAK = ("obs_id",)

# Microseconds between a cell's previous and next non-null values.
SPAN = "(_after.micros - _before.micros)"

_BITS_PER_WORD = 63


class Gaps:
    """A long-format view of a table's null cells, used to compute fills and join them back.

    Most cells are not near a gap. A single narrow window selects the cells that are null or
    adjacent to a null, and only those go through the imputation windows. Cost therefore scales with
    the number of gaps, and the query plan is the same for any number of measures. Very long series
    are split across tasks; see :mod:`stationwx.operators.blocks`.

    Rows with a null timestamp count toward the missing-value threshold, but are never filled or
    used as neighbours.

    Args:
        tiebreak: Non-null columns that strictly order a station's rows with the same timestamp.
        reach: The maximum lookback or lookahead distance needed, in rows.
        max_missing_percent: Optional missing-value threshold. A station's measure is skipped if at
            least this percentage of its values is missing.
        keys: Non-null columns that identify a series.
        watched: Measures to check for the presence of nulls.

    Attributes:
        incomplete: The measures in ``watched`` that contain nulls.
        cells: One row per cell, with its row keys, ``_position``, ``_measure`` (the measure index),
            ``_value``, and the nearest non-null points ``_before`` and ``_after``, if any.
    """

    def __init__(
        self,
        df: DataFrame,
        measures: Sequence[str],
        tiebreak: Sequence[str] = DEFAULT_TIEBREAK,
        *,
        reach: int = 0,
        max_missing_percent: float | None = None,
        keys: Sequence[str] = (STATION,),
        watched: Sequence[str] = (),
    ):
        self._df = df
        self._measures = list(measures)
        self._keys = list(keys)
        # Joins sort on these keys, which is only fast if the first key's leading bytes differ.
        self._row = [TIME, *tiebreak, *keys]
        measure_cols = [ident(measure) for measure in measures]
        counts, eligible = {}, ["true"] * len(measure_cols)
        if max_missing_percent is not None:
            # Counting nulls with count_if would alias each condition in the bitmasks below, and
            # the optimizer's set of inferred constraints would double with every measure.
            counts = {
                f"_known_{i}": f"count({column})"
                for i, column in enumerate(measure_cols)
            }
            eligible = [
                passes_missing_threshold(f"(_rows - {n})", "_rows", max_missing_percent)
                for n in counts
            ]
            counts["_rows"] = "count(1)"

        offset_exprs, candidate_masks = {}, []
        null_masks = _build_bitmasks(f"{column} IS NULL" for column in measure_cols)
        for i, (null_mask, eligible_mask) in enumerate(
            zip(null_masks, _build_bitmasks(eligible))
        ):
            offset_exprs |= {
                f"_{fn}_{i}": f"{fn}({null_mask}, 1, 0L)" for fn in ("lag", "lead")
            }
            candidate_masks.append(
                f"({null_mask} | _lag_{i} | _lead_{i}) & {eligible_mask}"
            )
        groups = prepare_ordered_groups(
            df.select(*map(ident, self._row), *measure_cols),
            keys,
            [TIME, *tiebreak],
            reach=reach,
            anchors=[is_known(measure) for measure in measures],
            sums=counts,
            offsets=offset_exprs,
            tallies={
                f"_gaps_{i}": f"count(1) - count({ident(m)})"
                for i, m in enumerate(watched)
            },
        )
        self._sizes = groups.sizes
        self._eligible = eligible
        self.incomplete = {
            m for m, gaps in zip(watched, groups.totals.values()) if gaps
        }
        rows = derive_once(
            groups.rows, {"_wanted": f"array({', '.join(candidate_masks)})"}
        )
        rows = rows.where(f"{TIME} IS NOT NULL AND array_max(_wanted) > 0")
        doubles = ", ".join(f"CAST({column} AS DOUBLE)" for column in measure_cols)
        cells = rows.selectExpr(
            "*", f"posexplode(array({doubles})) AS (_measure, _value)"
        )
        mask_index = f"int(_measure DIV {_BITS_PER_WORD})"
        bit = f"_measure % {_BITS_PER_WORD}"
        cells = cells.where(f"bit_get(_wanted[{mask_index}], {bit}) = 1")

        self._window = f"PARTITION BY {groups.partition}, _measure ORDER BY _position"
        point = known_point("_value")
        self.cells = derive(
            cells, {"_before": self.previous(point), "_after": self.next(point)}
        )

    def previous(self, expression: str) -> str:
        """Return SQL for an expression's previous non-null value within the same measure."""
        return f"lag({expression}) IGNORE NULLS OVER ({self._window})"

    def next(self, expression: str) -> str:
        """Return SQL for an expression's next non-null value within the same measure."""
        # Use lead because an UNBOUNDED FOLLOWING frame would take quadratic time.
        return f"lead({expression}) IGNORE NULLS OVER ({self._window})"

    def is_one_of(self, measures: Iterable[str]) -> str:
        """Return a SQL predicate for cells that belong to any of the given measures."""
        selected = set(measures)
        return any_of(
            f"_measure = {i}" for i, m in enumerate(self._measures) if m in selected
        )

    def attach(
        self, cells: DataFrame, value: str, tier: str, bypass: bool = False
    ) -> DataFrame:
        """Join the computed fills to the input rows. Use :meth:`fill_of` to access them.

        Args:
            cells: ``self.cells``, or a DataFrame derived from it.
            value: Non-window SQL expression for the fill value of a null cell.
            tier: Non-window SQL expression for the imputation tier, or null to skip the cell.
            bypass: Skip the join for rows that cannot be filled. This avoids shuffling them and
                preserves their locality, at the cost of an extra scan of the input.
        """
        fills = derive(
            drop_halo_rows(cells).where("_value IS NULL"),
            {"_fill": value, "_tier": tier},
        )
        entry = "struct(_measure, struct(_fill AS value, _tier AS tier))"
        aggregations = {"_fills": f"map_from_entries(collect_list({entry}))"}
        fills = summarize(fills.where("_tier IS NOT NULL"), self._row, aggregations)
        if not bypass:
            return self._df.join(fills, self._row, "left")
        fillable, others = self._split()
        return fillable.join(fills, self._row, "left").unionByName(
            others, allowMissingColumns=True
        )

    def fill_of(self, measure: str) -> str:
        """Return SQL for the ``(value, tier)`` struct from :meth:`attach`; null if unfilled."""
        return f"_fills[{self._measures.index(measure)}]"

    def tiers(self) -> str:
        """Return SQL for an array of per-measure tiers from :meth:`attach`; null if no fills."""
        tiers_sql = (
            f"transform(sequence(0, {len(self._measures) - 1}), i -> _fills[i].tier)"
        )
        return f"if(_fills IS NULL, NULL, {tiers_sql})"

    def fill(self, value: str, tier: str, with_flags: bool = False) -> DataFrame:
        """Return the input with gaps filled. See :meth:`attach` for ``value`` and ``tier``.

        Args:
            with_flags: Add a flag per measure: 0 if original, the tier if imputed, otherwise null.
        """
        fills = {measure: self.fill_of(measure) for measure in self._measures}
        columns = {name: ident(name) for name in self._df.columns}
        columns |= {
            m: f"coalesce({ident(m)}, {fill}.value)" for m, fill in fills.items()
        }
        if with_flags:
            columns |= {
                flag_of(m): f"nvl2({ident(m)}, 0, {f}.tier)" for m, f in fills.items()
            }
        rows = self.attach(self.cells, value, tier)
        return rows.selectExpr(
            *(f"{sql} AS {ident(name)}" for name, sql in columns.items())
        )

    def _split(self) -> tuple[DataFrame, DataFrame]:
        """Split the input into potentially fillable rows and all other rows."""
        rows, gaps = self._df, [
            f"{ident(measure)} IS NULL" for measure in self._measures
        ]
        skip_flags = {
            f"_barred_{i}": f"NOT {sql}" for i, sql in enumerate(self._eligible)
        }
        ineligible = derive(self._sizes, skip_flags).where(any_of(skip_flags))
        ineligible = ineligible.select(*self._keys, *skip_flags)
        # A failed or absent sensor leaves a null in every row, but the missing-value threshold
        # prevents filling them. If there are too many such series to broadcast, their rows go
        # through the fill join.
        if can_broadcast(ineligible):
            rows = rows.join(broadcast(ineligible), self._keys, "left")
            gaps = [f"{gap} AND _barred_{i} IS NOT TRUE" for i, gap in enumerate(gaps)]
        is_fillable = any_of(gaps)
        columns = [ident(name) for name in self._df.columns]
        return (
            rows.where(is_fillable).select(*columns),
            rows.where(f"NOT {is_fillable}").select(*columns),
        )


def deduplicate_by_station_time(
    df: DataFrame, measures: Sequence[str], row_id: str = "obs_id"
) -> DataFrame:
    """Return the measures from the row with the lowest ``row_id`` per station and timestamp."""
    aggregations = {m: f"min_by({ident(m)}, {ident(row_id)})" for m in measures}
    return summarize(df.where(f"{TIME} IS NOT NULL"), [STATION, TIME], aggregations)


def with_neighbours(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each measure's nearest non-null points as ``_before_<i>`` and ``_after_<i>``.

    Args:
        readings: One row per station and timestamp.
    """
    anchors = [is_known(measure) for measure in measures]
    series = prepare_ordered_groups(
        materialize(readings), [STATION], [TIME], anchors=anchors
    )
    neighbours = {
        f"_{side}_{i}": f"{fn}({known_point(ident(m))}) IGNORE NULLS OVER ({series.window})"
        for i, m in enumerate(measures)
        for side, fn in (("before", "lag"), ("after", "lead"))
    }
    return drop_halo_rows(derive(series.rows, neighbours))


def passes_missing_threshold(
    null_count: str, row_count: str, max_missing_percent: float | None
) -> str:
    """Return a SQL predicate for a missing percentage below the imputation threshold."""
    if max_missing_percent is None:
        return "true"
    return f"(100D * {null_count} < {double(max_missing_percent)} * {row_count})"


def is_known(measure: str) -> str:
    """Return a SQL predicate for rows where both the measure and the timestamp are non-null."""
    return f"({ident(measure)} IS NOT NULL AND {TIME} IS NOT NULL)"


def known_point(value: str) -> str:
    """Return SQL for a struct of row position, timestamp and value; null if the value is null."""
    point = f"struct(_position AS position, unix_micros({TIME}) AS micros, {value} AS value)"
    return f"if({value} IS NULL, NULL, {point})"


def has_previous_within(max_rows: int | str) -> str:
    """Return a SQL predicate for a non-null value at most ``max_rows`` rows before a cell."""
    return f"(_position - _before.position <= {max_rows})"


def has_next_within(max_rows: int | str) -> str:
    """Return a SQL predicate for a non-null value at most ``max_rows`` rows after a cell."""
    return f"(_after.position - _position <= {max_rows})"


def has_neighbour_within(max_rows: int | str) -> str:
    """Return a SQL predicate for a non-null value within ``max_rows`` rows in either direction."""
    return f"({has_previous_within(max_rows)} OR {has_next_within(max_rows)})"


def interpolate_linear(
    before: str = "_before", after: str = "_after", change: str | None = None
) -> str:
    """Return SQL that interpolates linearly in time between two points.

    If only one of the points exists, its value is used.

    Args:
        change: SQL for the total change between the points. Defaults to their difference.
    """
    row_micros = f"unix_micros({TIME})"
    fraction = f"({row_micros} - {before}.micros) / ({after}.micros - {before}.micros)"
    return f"""CASE
        WHEN {before} IS NULL OR {row_micros} = {after}.micros THEN {after}.value
        WHEN {after} IS NULL THEN {before}.value
        ELSE {before}.value + ({change or f"{after}.value - {before}.value"}) * ({fraction})
    END"""


def _build_bitmasks(conditions: Iterable[str]) -> list[str]:
    """Return SQL for integer bitmasks with one bit per condition."""
    bits = (
        f"if({c}, {1 << i % _BITS_PER_WORD}L, 0L)" for i, c in enumerate(conditions)
    )
    return [f"({' + '.join(word)})" for word in batched(bits, _BITS_PER_WORD)]
