"""Persisted tables that are updated incrementally from batches of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES, STATION, TIME
from stationwx.functions.times import DAY, HOUR, day_bucket
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.operators.rollup import DATE, Statistics, daily_rollup, label_days
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import SCHEMAS, build_schema_ddl
from stationwx.sources.workspace import materialize


class CurrentReadings:
    """The most recently received reading for each station and timestamp.

    The merge uses only maxima and minima, so it is idempotent and independent of batch order.

    Attributes:
        table: The current readings, each with the time its key was first received.
        quarantine: Rows with a null timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{STATION} string, {TIME} timestamp, obs_id bigint, {build_schema_ddl(MEASURES, 'double')}, "
            "received_at timestamp, first_received_at timestamp"
        )
        self.table = StoredTable(
            spark, f"{folder}/current", schema, [STATION, TIME], day_bucket(TIME)
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/untimed", SCHEMAS["observations"], ["obs_id"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, reading only the affected station-days and writing only changed rows."""
        self.quarantine.commit(batch_df.where(f"{TIME} IS NULL").distinct())
        valid_df = batch_df.where(f"{TIME} IS NOT NULL")
        record_sql = f"struct(received_at, obs_id, {', '.join(MEASURES)})"
        incoming_df = summarize(
            valid_df,
            [STATION, TIME],
            {"new": f"max({record_sql})", "since": "min(received_at)"},
        )
        existing_df = self.table.read(dates_of=valid_df).selectExpr(
            STATION, TIME, f"{record_sql} AS old", "first_received_at"
        )
        changed_df = incoming_df.join(existing_df, [STATION, TIME], "left").where(
            "old IS NULL OR new > old OR since < first_received_at"
        )
        merge_exprs = {
            "latest": "greatest(old, new)",
            "first_received_at": "least(first_received_at, since)",
        }
        self.table.commit(derive(changed_df, merge_exprs).select("*", "latest.*"))


class DailyTable:
    """A persisted daily rollup that is refreshed with late-arriving data.

    In addition to the statistics, ``late_rows`` counts each day's late readings, and ``outcome``
    records their effect on the daily row: 'kept', 'updated' or 'inserted'.

    Args:
        late_after_hours: A reading is late if it arrives more than this long after its event time.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 48):
        delay_sql = f"unix_micros(received_at) - unix_micros({TIME})"
        self.is_late = f"{delay_sql} > {late_after_hours * HOUR}L"
        stats_ddl = build_schema_ddl(
            Statistics.of(MEASURES, with_range=True).formulas, "double"
        )
        schema = f"{STATION} string, {DATE} date, outcome string, late_rows bigint, {stats_ddl}"
        self.table = StoredTable(
            spark, f"{folder}/daily", schema, [STATION, DATE], DATE
        )

    def build(self, observations_df: DataFrame) -> None:
        """Aggregate observations by station and day, replacing stored rows for the same dates."""
        daily_df = daily_rollup(
            observations_df, extra={"late_rows": f"count_if({self.is_late})"}
        )
        outcome_sql = (
            "if(late_rows = 0, 'kept', if(late_rows = readings, 'inserted', 'updated'))"
        )
        self.table.commit(derive(daily_df, {"outcome": outcome_sql}))

    def refresh(self, observations_df: DataFrame, batch_df: DataFrame) -> None:
        """Recompute the station-days in ``batch_df`` from all their rows in ``observations_df``."""
        affected_days_df = materialize(
            label_days(batch_df).select(STATION, DATE).distinct()
        )
        first_day, last_day = affected_days_df.selectExpr(
            f"unix_date(min({DATE}))", f"unix_date(max({DATE}))"
        ).first()
        if first_day is None:
            return
        # A plain timestamp range predicate is pushed down to the scan, which skips older files.
        start, end = (
            f"timestamp_micros({day * DAY}L)" for day in (first_day, last_day + 1)
        )
        in_range_df = label_days(
            observations_df.where(f"{TIME} >= {start} AND {TIME} < {end}")
        )
        self.build(
            join_lookup(in_range_df, affected_days_df, [STATION, DATE], "left_semi")
        )


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive arrival-time ranges with roughly equal row counts."""
    quantiles_sql = ", ".join(
        f"{i}D / {num_batches}" for i in range(1, num_batches + 1)
    )
    batch_ends = df.selectExpr(
        f"percentile_approx(unix_micros({arrival_col}), array({quantiles_sql}), 100)"
    ).first()[0]
    cutoffs = [
        f"timestamp_micros({micros}L)"
        for micros in sorted(set((batch_ends or [])[:-1]))
    ]
    lower_bounds = ["true", *(f"{arrival_col} > {cutoff}" for cutoff in cutoffs)]
    upper_bounds = [*(f"{arrival_col} <= {cutoff}" for cutoff in cutoffs), "true"]
    return [
        df.where(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
