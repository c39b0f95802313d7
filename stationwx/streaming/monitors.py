"""Streaming jobs that monitor station and sensor health.

Both jobs aggregate a batch to at most a few rows per station and day before applying window
functions, so window partition size is bounded by the number of days, not by reporting frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES, STATION, TIME, FillRules
from stationwx.functions.quoting import string
from stationwx.functions.times import HOUR, day_bucket, floor_div
from stationwx.operators.blocks import FRAME_BEFORE_CURRENT_ROW, FRAME_TO_CURRENT_ROW
from stationwx.operators.columns import derive, unpivot, summarize, union_sources
from stationwx.operators.series import passes_missing_threshold
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import build_schema_ddl
from stationwx.sources.workspace import materialize, materialize_with_counts
from stationwx.streaming.feed import StreamingJob

_COUNT_COLUMNS = ("total_rows", *MEASURES)


class MissingRateMonitor(StreamingJob):
    """Records the dates on which a sensor's cumulative missing rate crosses the imputation threshold.

    Each batch reads daily counts from its earliest date onward. Earlier counts are derived from
    the totals.

    Attributes:
        counts: Row and null counts per station, arrival date and batch.
        totals: The same counts summed per station.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_missing_percent: float = FillRules.max_missing_percent,
    ):
        super().__init__(spark, folder)
        self.max_missing_percent = max_missing_percent
        counts_ddl = f"{STATION} string, {build_schema_ddl(_COUNT_COLUMNS, 'bigint')}"
        self.counts = StoredTable(
            spark,
            f"{folder}/counts",
            f"{counts_ddl}, received_date date",
            date="received_date",
        )
        self.totals = StoredTable(spark, f"{folder}/totals", counts_ddl, [STATION])
        self.table = StoredTable(
            spark,
            f"{folder}/crossings",
            f"{STATION} string, measure string, received_date date, total_rows bigint, "
            "missing_count bigint, eligible boolean",
            [STATION, "measure", "received_date"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            "total_rows": "count(1)",
            **{m: f"count_if({m} IS NULL)" for m in MEASURES},
        }
        dated_df = derive(batch_df, {"received_date": day_bucket("received_at")})
        self.counts.commit(
            summarize(dated_df, [STATION, "received_date"], count_exprs), batch_id
        )
        batch_counts_df = self.counts.added_in(batch_id)
        min_date = batch_counts_df.selectExpr("string(min(received_date))").first()[0]
        if min_date is None:
            return
        stations_df = materialize(batch_counts_df.select(STATION).distinct())
        existing_totals_df = self.totals.read(before=batch_id, matching=stations_df)
        sum_exprs = {c: f"sum({c})" for c in _COUNT_COLUMNS}
        self.totals.commit(
            summarize(
                union_sources(batch_counts_df, existing_totals_df), [STATION], sum_exprs
            ),
            batch_id,
        )

        read_filters = {
            "matching": stations_df,
            "where": f"received_date >= DATE{string(min_date)}",
        }
        recent_df = self.counts.read(before=batch_id + 1, **read_filters)
        # Totals minus recent counts give the baseline. These rows have null dates, so they sort first.
        negated_recent_df = recent_df.selectExpr(
            STATION, *(f"-{c} AS {c}" for c in _COUNT_COLUMNS)
        )
        history_df = union_sources(
            recent_df, self.totals.added_in(batch_id), negated_recent_df
        )
        existing_crossings_df = self.table.read(before=batch_id, **read_filters)
        self.table.replace(existing_crossings_df, self._crossings(history_df), batch_id)

    def _crossings(self, history_df: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY {STATION} ORDER BY received_date"
        running_totals = {
            c: f"sum(sum({c})) OVER ({window_spec} {FRAME_TO_CURRENT_ROW})"
            for c in _COUNT_COLUMNS
        }
        daily_df = summarize(
            history_df, [STATION, "received_date"], running_totals
        ).where("total_rows > 0")
        threshold_checks = {
            m: passes_missing_threshold(m, "total_rows", self.max_missing_percent)
            for m in MEASURES
        }
        daily_df = derive(
            daily_df,
            {
                f"{m}_was": f"lag({check}) OVER ({window_spec})"
                for m, check in threshold_checks.items()
            },
        )
        measure_exprs = [
            {
                "measure": string(m),
                "missing_count": m,
                "eligible": check,
                "was": f"{m}_was",
            }
            for m, check in threshold_checks.items()
        ]
        eligibility_df = unpivot(
            daily_df, [STATION, "received_date", "total_rows"], measure_exprs
        )
        return eligibility_df.where(
            "eligible IS DISTINCT FROM was AND received_date IS NOT NULL"
        )


class ReportingPeriods(StreamingJob):
    """Sessionizes each station's readings into periods. Late rows may extend or merge periods.

    Args:
        max_silence_hours: The maximum gap between consecutive readings in the same period.
    """

    def __init__(self, spark: SparkSession, folder: str, max_silence_hours: int = 3):
        super().__init__(spark, folder)
        self.max_silence = max_silence_hours * HOUR
        schema = f"{STATION} string, first_time timestamp, last_time timestamp, readings bigint"
        self.table = StoredTable(
            spark, f"{folder}/periods", schema, [STATION, "first_time"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Buckets are as wide as the maximum gap, so readings in one bucket always share a period.
        bucket_expr = floor_div(f"unix_micros({TIME})", self.max_silence)
        intervals_df = summarize(
            derive(batch_df.where(f"{TIME} IS NOT NULL"), {"slot": bucket_expr}),
            [STATION, "slot"],
            {
                "first_time": f"min({TIME})",
                "last_time": f"max({TIME})",
                "readings": "count(1)",
            },
        )
        intervals_df, batch_start = materialize_with_counts(
            intervals_df.drop("slot"), {"micros": "min(unix_micros(first_time))"}
        )
        # Periods that ended more than the maximum gap before the batch starts cannot change.
        existing_df = self.table.read(
            before=batch_id,
            matching=intervals_df.select(STATION).distinct(),
            where=f"last_time >= timestamp_micros({batch_start['micros'] - self.max_silence}L)",
        )
        self.table.replace(
            existing_df, self._join_up(intervals_df.unionByName(existing_df)), batch_id
        )

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        window_spec = f"PARTITION BY {STATION} ORDER BY first_time"
        previous_end = f"max(last_time) OVER ({window_spec} {FRAME_BEFORE_CURRENT_ROW})"
        gap_micros = f"unix_micros(first_time) - unix_micros({previous_end})"
        flagged_df = derive(
            intervals_df, {"resumes": f"{gap_micros} > {self.max_silence}L"}
        )
        return summarize(
            derive(flagged_df, {"period": f"count_if(resumes) OVER ({window_spec})"}),
            [STATION, "period"],
            {
                "first_time": "min(first_time)",
                "last_time": "max(last_time)",
                "readings": "sum(readings)",
            },
        )
