"""Append-only streaming jobs for export ingestion, deduplication and out-of-bounds alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import (
    BOUNDS,
    MEASURES,
    READING_COLUMNS,
    STATION,
    TIME,
    Bound,
    RunOptions,
)
from stationwx.functions.times import day_bucket
from stationwx.operators.bounds import out_of_bounds_readings
from stationwx.operators.columns import derive, summarize, union_sources
from stationwx.operators.lookup import join_lookup
from stationwx.operators.other_measures import OTHERS
from stationwx.plans.clean import drop_empty_lines, resolve_field_names, parse_lines
from stationwx.plans.ingest import union_source_parts, get_skipped_sources
from stationwx.sources.exports import read_export_parts
from stationwx.sources.file_tree import LISTING_SCHEMA, WATCHED_TREE, read_file_tree
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import build_schema_ddl
from stationwx.sources.workspace import materialize
from stationwx.streaming.feed import StreamingJob

_READING_SCHEMA = (
    f"{STATION} string, {TIME} timestamp, {build_schema_ddl(MEASURES, 'double')}"
)


class ExportIngest(StreamingJob):
    """Cleans exports from a watched directory or streaming file table and appends them exactly once.

    Non-core measures are stored in the ``other_measures`` map, so a new header layout does not
    change the schema.

    Attributes:
        skipped: The exports that were empty or unreadable.
        taken: The files ingested from a watched directory, recorded under their batch ID.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: RunOptions = RunOptions()
    ):
        super().__init__(spark, folder)
        self.options = options
        schema = f"file_path string, line_no int, {_READING_SCHEMA}, other_measures map<string, double>"
        self.table = StoredTable(
            spark, f"{folder}/observations", schema, date=day_bucket(TIME)
        )
        self.skipped = StoredTable(
            spark,
            f"{folder}/skipped",
            f"file_path string, {STATION} string, outcome string",
        )
        self.taken = StoredTable(spark, f"{folder}/taken", LISTING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = (
            self._new_files(batch_df, batch_id)
            if WATCHED_TREE in batch_df.columns
            else batch_df
        )
        if files_df is None:
            return
        parts_df = materialize(read_export_parts(files_df))
        self.skipped.commit(get_skipped_sources(parts_df, "file_path"), batch_id)
        parsed_df = parse_lines(
            resolve_field_names(union_source_parts(parts_df), self.options),
            self.options,
            None,
        )
        observations_df = derive(
            drop_empty_lines(parsed_df),
            {"file_path": "source", "other_measures": OTHERS},
        )
        self.table.commit(observations_df, batch_id)

    def _new_files(self, trigger_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the batch's new files, committing the list first so a replay gets the same files."""
        for (root,) in (
            trigger_df.collect() if self.taken.next_version() <= batch_id else ()
        ):
            listing_df = read_file_tree(self.spark, root)
            new_files_df = materialize(
                listing_df.join(self.taken.read(), "file_path", "left_anti")
            )
            if not new_files_df.isEmpty():
                self.taken.commit(new_files_df, batch_id)
        return (
            self.taken.added_in(batch_id)
            if self.taken.next_version() > batch_id
            else None
        )


class DistinctReadings(StreamingJob):
    """Appends deduplicated readings, regardless of how late duplicates arrive.

    Duplicates share a station and date, so only the batch's station-days are looked up.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/readings", _READING_SCHEMA, date=day_bucket(TIME)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read(before=batch_id, dates_of=batch_df)
        combined_df = union_sources(
            batch_df.select(*READING_COLUMNS), derive(existing_df, {"seen": "true"})
        )
        # Unlike an anti-join, an aggregation collapses duplicates before the shuffle.
        distinct_df = summarize(
            combined_df, READING_COLUMNS, {"times_seen": "count(seen)"}
        )
        self.table.commit(distinct_df.where("times_seen = 0"), batch_id)


class BoundsAlerts(StreamingJob):
    """Appends an alert for each out-of-bounds reading, enriched with its station's area ID."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stations: DataFrame,
        bounds: Mapping[str, Bound] = BOUNDS,
    ):
        super().__init__(spark, folder)
        self.areas = stations.select(STATION, "area_id")
        self.bounds = bounds
        schema = (
            f"obs_id bigint, {STATION} string, {TIME} timestamp, area_id bigint, "
            "measure string, reading double, action string"
        )
        self.table = StoredTable(spark, f"{folder}/alerts", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = out_of_bounds_readings(
            batch_df, ["obs_id", STATION, TIME], self.bounds
        )
        self.table.commit(join_lookup(alerts_df, self.areas, [STATION]), batch_id)
