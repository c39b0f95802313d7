"""Incremental imputation of short gaps in streaming observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import SLOW_VARYING_MEASURES, STATION, TIME, FillRules
from stationwx.functions.quoting import any_of
from stationwx.operators.blocks import FRAME_BEFORE_CURRENT_ROW, FRAME_TO_CURRENT_ROW
from stationwx.operators.columns import derive, summarize
from stationwx.operators.impute import interpolate_and_carry
from stationwx.operators.lookup import join_lookup
from stationwx.operators.rollup import DATE, label_days
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import build_schema_ddl
from stationwx.sources.workspace import materialize
from stationwx.streaming.feed import StreamingJob

_STATION_DAY_KEYS = [STATION, DATE]
_COUNT_COLUMNS = ("row_count", *SLOW_VARYING_MEASURES)
_ROW_ID_COLUMNS = ("obs_id", STATION, TIME, DATE)
_MONTH_EXPR = f"trunc({DATE}, 'month')"
_FILLS_STRUCT_EXPR = f"struct({', '.join(SLOW_VARYING_MEASURES)})"


class GapFill(StreamingJob):
    """Interpolates and carries values as rows arrive, updating the fills that new rows affect.

    An imputed value depends on a few neighboring rows and on the nearest non-null original values,
    which may be months away. Monthly counts per station locate the months containing those values,
    and daily counts narrow them down to days. Each batch therefore reads only the days it can
    change and the days those depend on, never a whole series, and writes only new or changed rows.

    Attributes:
        days: Counts of rows and non-null original values per station, date and batch.
        months: The same counts per month, keyed by the first day of the month.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FillRules = FillRules()
    ):
        super().__init__(spark, folder)
        self.rules = rules
        station_day_ddl = f"{STATION} string, {DATE} date"
        index_schema = (
            f"{station_day_ddl}, {build_schema_ddl(_COUNT_COLUMNS, 'bigint')}"
        )
        self.days = StoredTable(spark, f"{folder}/days", index_schema, date=_MONTH_EXPR)
        self.months = StoredTable(
            spark, f"{folder}/months", index_schema, rebalance=False
        )
        measures_ddl = build_schema_ddl(
            [*SLOW_VARYING_MEASURES, *map(_original, SLOW_VARYING_MEASURES)], "double"
        )
        schema = f"obs_id bigint, {station_day_ddl}, {TIME} timestamp, {measures_ddl}"
        self.table = StoredTable(spark, f"{folder}/filled", schema, ["obs_id"], DATE)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the micro-batch so that each action does not re-read its files.
        incoming_df = materialize(
            label_days(batch_df).select(*_ROW_ID_COLUMNS, *SLOW_VARYING_MEASURES)
        )
        self._index(incoming_df, batch_id)
        null_fills_expr = (
            f"CAST(NULL AS STRUCT<{build_schema_ddl(SLOW_VARYING_MEASURES, 'double')}>)"
        )
        df = derive(incoming_df, {"revised": "true", "_stored": null_fills_expr})
        if batch_id > 0:
            df = df.unionByName(self._held(batch_id))

        # Only rows with a gap are joined to their fills. Complete rows are written as they arrive.
        original_cols = {_original(m): m for m in SLOW_VARYING_MEASURES}
        df = derive(df, original_cols)
        has_gap = any_of(f"{c} IS NULL" for c in original_cols)
        filled_df = interpolate_and_carry(df, SLOW_VARYING_MEASURES, self.rules).where(
            has_gap
        )
        changed_df = filled_df.where(
            f"revised AND _stored IS DISTINCT FROM {_FILLS_STRUCT_EXPR}"
        )
        complete_df = df.where(f"_stored IS NULL AND NOT {has_gap}")
        self.table.commit(changed_df.unionByName(complete_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select("obs_id", STATION, TIME, *SLOW_VARYING_MEASURES)

    def _index(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's daily and monthly counts to the index tables."""
        count_exprs = {
            "row_count": "count(1)",
            **{m: f"count({m})" for m in SLOW_VARYING_MEASURES},
        }
        self.days.commit(
            summarize(incoming_df, _STATION_DAY_KEYS, count_exprs), batch_id
        )
        if self.months.next_version() < batch_id:
            raise ValueError(
                f"{self.months.path} lacks earlier batches; rebuild the stream"
            )
        days_df = self.days.added_in(batch_id)
        sum_exprs = {c: f"sum({c})" for c in _COUNT_COLUMNS}
        self.months.commit(
            summarize(
                derive(days_df, {DATE: _MONTH_EXPR}), _STATION_DAY_KEYS, sum_exprs
            ),
            batch_id,
        )

    def _held(self, batch_id: int) -> DataFrame:
        """Read the existing rows a batch needs, with original values and ``_stored`` fills."""
        required_days_df = self._plan(batch_id)
        existing_df = self.table.read(
            before=batch_id,
            dates_of=required_days_df,
            matching=required_days_df.select(*_STATION_DAY_KEYS),
        )
        original_exprs = (f"{_original(m)} AS {m}" for m in SLOW_VARYING_MEASURES)
        existing_df = existing_df.selectExpr(
            *_ROW_ID_COLUMNS, f"{_FILLS_STRUCT_EXPR} AS _stored", *original_exprs
        )
        return materialize(
            join_lookup(existing_df, required_days_df, _STATION_DAY_KEYS)
        )

    def _plan(self, batch_id: int) -> DataFrame:
        """Return the stored station-days to read, with ``revised`` set where fills may change."""
        batch_months_df = self.months.added_in(batch_id)
        existing_months_df = self.months.read(
            before=batch_id, matching=batch_months_df.select(STATION).distinct()
        )
        candidate_days_df = self.days.read(
            before=batch_id, dates_of=self._around(batch_months_df, existing_months_df)
        )
        return self._around(self.days.added_in(batch_id), candidate_days_df)

    def _around(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the existing days or months affected by new rows, plus those they depend on."""
        window_spec = f"PARTITION BY {STATION} ORDER BY {DATE}"
        index_df = derive(incoming_df, {"touched": "true"})
        index_df = index_df.unionByName(derive(existing_df, {"touched": "false"}))
        # The counts are pre-aggregated, so one shuffle serves both the grouping and the windows.
        counts_df = summarize(
            index_df.repartition(STATION),
            _STATION_DAY_KEYS,
            {
                "held": "bool_or(NOT touched)",
                "touched": "bool_or(touched)",
                **{c: f"sum({c})" for c in _COUNT_COLUMNS},
                **{
                    f"{c}_through": f"sum(sum({c})) OVER ({window_spec} {FRAME_TO_CURRENT_ROW})"
                    for c in _COUNT_COLUMNS
                },
            },
        )
        counts_df = _mark_neighbor_days(
            counts_df, "touched", "revised", self.rules.reach
        )
        counts_df = _mark_neighbor_days(
            counts_df, "revised", "needed", self.rules.reach
        )
        return materialize(
            counts_df.where("needed AND held").select(*_STATION_DAY_KEYS, "revised")
        )


def _original(measure: str) -> str:
    return f"{measure}_original"


def _mark_neighbor_days(
    days_df: DataFrame, seed_col: str, output_col: str, max_rows: int
) -> DataFrame:
    """Flag seed days, each measure's nearest non-null days, and days within ``max_rows`` of either."""
    anchors_df = _mark_days_within_limits(
        days_df, seed_col, {measure: 1 for measure in SLOW_VARYING_MEASURES}, "_anchor"
    )
    return _mark_days_within_limits(
        anchors_df, "_anchor", {"row_count": max_rows}, output_col
    )


def _mark_days_within_limits(
    days_df: DataFrame, seed_col: str, limits: dict[str, int], output_col: str
) -> DataFrame:
    """Flag seed days and days containing any of the nearest N rows or values on either side.

    ``limits`` maps each count column to its N.
    """
    window_spec = f"PARTITION BY {STATION} ORDER BY {DATE}"
    end_offsets = ", ".join(f"{c}_through AS {c}" for c in limits)
    start_offsets = ", ".join(f"{c}_through - {c} AS {c}" for c in limits)
    nearest_seed_exprs = {
        "_previous": f"last(if({seed_col}, struct({end_offsets}), NULL), true) OVER ({window_spec} {FRAME_BEFORE_CURRENT_ROW})",
        "_next": f"lead(if({seed_col}, struct({start_offsets}), NULL)) IGNORE NULLS OVER ({window_spec})",
    }
    within_limit = any_of(
        f"{c} > 0 AND least({c}_through - {c} - _previous.{c}, _next.{c} - {c}_through) < {limit}"
        for c, limit in limits.items()
    )
    return derive(
        derive(days_df, nearest_seed_exprs),
        {output_col: f"{seed_col} OR {within_limit} IS TRUE"},
    ).drop(*nearest_seed_exprs)
