"""Incremental hourly and daily rollups that account for late-arriving readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import MEASURES, STATION, TIME
from stationwx.functions.times import day_bucket
from stationwx.operators.rollup import DATE, Statistics, label_days, label_hours
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.workspace import materialize
from stationwx.streaming.feed import StreamingJob
from stationwx.streaming.readings import DistinctReadings


class HourlyRollup(StreamingJob):
    """Incrementally maintains full-hour aggregates.

    The table stores sums and counts rather than means, so a late row can be merged into its hour
    without re-reading that hour's readings.
    """

    statistics = Statistics.of(MEASURES, with_range=False)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{STATION} string, {TIME} timestamp, {_build_partial_agg_ddl(self.statistics)}"
        self.table = StoredTable(
            spark, f"{folder}/hourly", schema, [STATION, TIME], day_bucket(TIME)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _upsert_aggregates(
            self.table, self.statistics, label_hours(batch_df, "full"), batch_id
        )

    def result(self) -> DataFrame:
        return self.statistics.finish(self.table.read(), [TIME, STATION, "readings"])


class DailyRollup(StreamingJob):
    """Incrementally maintains daily aggregates over deduplicated readings."""

    statistics = Statistics.of(MEASURES, with_range=True)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            f"{STATION} string, {DATE} date, {_build_partial_agg_ddl(self.statistics)}"
        )
        self.table = StoredTable(
            spark, f"{folder}/daily", schema, [STATION, DATE], DATE
        )
        self._distinct = DistinctReadings(spark, folder)
        self.readings = self._distinct.table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._distinct.apply(batch_df.where(f"{TIME} IS NOT NULL"), batch_id)
        _upsert_aggregates(
            self.table,
            self.statistics,
            label_days(self.readings.added_in(batch_id)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.statistics.finish(self.table.read(), [STATION, DATE, "readings"])


def _build_partial_agg_ddl(statistics: Statistics) -> str:
    return ", ".join(
        f"{name} {'bigint' if agg_func == 'count' else 'double'}"
        for name, (agg_func, _) in statistics.parts.items()
    )


def _upsert_aggregates(
    table: StoredTable, statistics: Statistics, readings_df: DataFrame, batch_id: int
) -> None:
    batch_agg_df = materialize(statistics.gather(readings_df, table.keys))
    existing_df = table.read(
        before=batch_id,
        dates_of=batch_agg_df,
        matching=batch_agg_df.select(*table.keys),
    )
    table.commit(
        statistics.merge(batch_agg_df.unionByName(existing_df), table.keys), batch_id
    )
