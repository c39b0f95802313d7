"""Restart-safe appends and upserts on plain Parquet.

Each commit is written to its own ``version=<n>`` folder and becomes visible only once Spark writes
the ``_SUCCESS`` marker. Nothing is rewritten in place, so an interrupted write leaves the table
unchanged, and write cost is proportional to the rows changed. Reads return the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType, StructField, StructType

from stationwx.config import STATION
from stationwx.functions.quoting import ident, idents, string
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.workspace import children, exists

_METADATA_SCHEMA = "_removed boolean, _day int, _month string, version bigint"
_NULL_DAY_SENTINEL = -(2**31) + 1

# Number of versions covered by one folder of each kind. Merged folders encode this in their name.
_SPANS = {"changes": 1, "snapshots": 2**63}
_MERGED_PREFIX = "merged-"


class StoredTable:
    """A versioned Parquet table that supports one writer at a time.

    Args:
        schema: The table schema as a DDL string.
        keys: Non-null key columns for upserts. Without keys the table is append-only.
        date: SQL expression for a row's date, which must not change between versions of a key. Rows
            are partitioned by month and sorted by day and station to enable data skipping.
        rebalance: Shuffle each commit into evenly sized files. Best disabled for rows that are
            already evenly partitioned and have no date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        date: str | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.date = date
        self.rebalance = rebalance
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.fieldNames()
        self._station = [STATION] if STATION in self.columns else []

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return (
            next((v for v in self._versions() if self._is_complete("changes", v)), -1)
            + 1
        )

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Append or upsert rows. Committing an existing version is a no-op."""
        self._commit(
            derive(df.select(*map(ident, self.columns)), {"_removed": "false"}), version
        )

    def replace(
        self, old: DataFrame, new: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        self._commit(self.differences(old, new), version)

    def differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return inserted and updated rows, plus tombstones (``_removed``) for deleted keys."""

        def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.selectExpr(
                *map(ident, self.keys), f"struct({idents(self.columns)}) AS {alias}"
            )

        def is_unchanged(field: StructField) -> str:
            template = (
                "sort_array(map_entries({}))"
                if isinstance(field.dataType, MapType)
                else "{}"
            )
            return " <=> ".join(
                template.format(f"{side}.{ident(field.name)}")
                for side in ("_old", "_new")
            )

        joined_df = pack_as_struct(old, "_old").join(
            pack_as_struct(new, "_new"), list(self.keys), "full"
        )
        changes = joined_df.where(
            f"NOT ({' AND '.join(map(is_unchanged, self._fields))})"
        ).selectExpr("coalesce(_new, _old) AS _row", "_new IS NULL AS _removed")
        return changes.select("_row.*", "_removed")

    def read(
        self,
        *,
        before: int | None = None,
        dates_of: DataFrame | None = None,
        matching: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Return the table's current rows, optionally filtered.

        Args:
            before: Exclude this version and later ones.
            dates_of: Read only the dates in this DataFrame, each restricted to its own stations.
            matching: Distinct rows to semi-join against, using all their columns as the join key.
            where: A predicate applied at scan time. If a row satisfies it, all later rows with the
                same key must too.
        """
        folders = self._folders(before)
        if not folders:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._scan(folders).where(where)
        if dates_of is not None:
            dated_df = derive(dates_of, self._filing())
            df = df.where(self._same_dates(dated_df))
            if matching is None and self._station:
                matching = dated_df.select(STATION, "_day").distinct()
        if matching is not None and set(matching.columns) == set(self.keys):
            df = df.join(matching, matching.columns, "left_semi")
        elif matching is not None:
            df = join_lookup(df, matching, matching.columns, "left_semi")
        if sum(map(len, folders.values())) > 1:
            df = self._latest(df)
        return df.where("NOT _removed").select(*map(ident, self.columns))

    def added_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in a committed version."""
        return self.changed_in(version).where("NOT _removed").drop("_removed")

    def changed_in(self, version: int) -> DataFrame:
        """Return all changes in a committed version, with deletes flagged as ``_removed``."""
        return self._scan({"changes": [version]}).select(
            *map(ident, self.columns), "_removed"
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot, so that later reads skip the changes before it."""
        version = self.next_version() - 1
        if version >= 0 and not self._is_complete("snapshots", version):
            df = self.read(before=version + 1)
            self._write(derive(df, {"_removed": "false"}), "snapshots", version)

    def merge_recent(self, version: int, fan_in: int = 8) -> None:
        """Run tiered compaction: merge the last 8 versions every 8th, the last 64 every 64th, etc.

        When called once per version, this keeps both read amplification (folders opened) and write
        amplification (rewrites per row) logarithmic in the number of versions.
        """
        span = 1
        while (version + 1) % (span * fan_in) == 0:
            span *= fan_in
        folders = (
            self._folders(version + 1, since=version + 1 - span) if span > 1 else {}
        )
        versions = [v for kind_versions in folders.values() for v in kind_versions]
        if len(versions) > 1:
            kind = "snapshots" if "snapshots" in folders else f"{_MERGED_PREFIX}{span}"
            df = self._latest(self._scan(folders)).select(
                *map(ident, self.columns), "_removed"
            )
            self._write(df, kind, max(versions))

    def _commit(self, df: DataFrame, version: int | None) -> None:
        next_version = self.next_version()
        if version is None or version >= next_version:
            self._write(df, "changes", next_version if version is None else version)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        dated_df = derive(df, self._filing())
        if self.rebalance:
            # Rebalancing coalesces small days into one file and splits skewed days across tasks.
            dated_df = dated_df.hint("rebalance", *(["_day"] if self.date else []))
        sorted_df = dated_df.sortWithinPartitions("_month", "_day", *self._station)
        writer = sorted_df.write.partitionBy("_month")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer = writer.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.parquet(f"{self.path}/{kind}/version={version}")

    def _filing(self) -> dict[str, str]:
        date = self.date or "CAST(NULL AS DATE)"
        return {
            "_day": f"coalesce(unix_date({date}), {_NULL_DAY_SENTINEL})",
            "_month": f"coalesce(left(CAST({date} AS STRING), 7), 'none')",
        }

    def _same_dates(self, dated_df: DataFrame) -> str:
        """Build a partition and row group pruning filter, bounded in size by the distinct dates."""
        station = STATION if self._station else "''"
        station_bounds = {"first": f"min({station})", "last": f"max({station})"}
        dates = summarize(dated_df, ["_month", "_day"], station_bounds).collect()
        if not dates:
            return "false"
        months, days, min_stations, max_stations = zip(*dates)
        return (
            f"_month IN ({', '.join(map(string, sorted(set(months))))}) "
            f"AND _day IN ({', '.join(map(str, days))}) "
            f"AND {station} BETWEEN {string(min(min_stations))} AND {string(max(max_stations))}"
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        version_rank = f"row_number() OVER (PARTITION BY {idents(self.keys)} ORDER BY version DESC)"
        return derive(df, {"_age": version_rank}).where("_age = 1")

    def _scan(self, folders: dict[str, list[int]]) -> DataFrame:
        def scan(kind: str) -> DataFrame:
            reader = self.spark.read.schema(f"{self.schema}, {_METADATA_SCHEMA}")
            paths = (
                f"{self.path}/{kind}/version={version}" for version in folders[kind]
            )
            return reader.option("basePath", f"{self.path}/{kind}").parquet(*paths)

        return reduce(DataFrame.unionByName, map(scan, folders))

    def _folders(self, before: int | None, since: int = 0) -> dict[str, list[int]]:
        """Return the fewest committed folders that cover a version range, grouped by kind."""
        spans = {
            kind: _SPANS.get(kind) or int(kind.removeprefix(_MERGED_PREFIX))
            for kind in children(self.spark, self.path)
            if kind in _SPANS or kind.startswith(_MERGED_PREFIX)
        }
        kinds_by_span_desc = sorted(spans, key=spans.get, reverse=True)
        folders = {}
        for version in self._versions():
            if version >= since and (before is None or version < before):
                if kind := next(
                    (k for k in kinds_by_span_desc if self._is_complete(k, version)),
                    None,
                ):
                    folders.setdefault(kind, []).append(version)
                    before = version - version % spans[kind]
        return folders

    def _versions(self) -> list[int]:
        """List all versions, including uncommitted ones, newest first."""
        names = [
            name for name in children(self.spark, f"{self.path}/changes") if "=" in name
        ]
        return sorted(
            (int(name.removeprefix("version=")) for name in names), reverse=True
        )

    def _is_complete(self, kind: str, version: int) -> bool:
        return exists(self.spark, f"{self.path}/{kind}/version={version}/_SUCCESS")
