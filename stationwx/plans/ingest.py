"""Shared ingestion steps for jobs that read raw files: source loading and column discovery."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stationwx.config import (
    ARCHIVE_START,
    STATION,
    TIME,
    TIME_HEADER,
    TIME_TEXT_HEADERS,
)
from stationwx.functions.quoting import string
from stationwx.operators.columns import derive, summarize, union_sources
from stationwx.operators.timestamps import unify_timestamps, unify_timestamps_local
from stationwx.session import run_concurrently
from stationwx.sources.archive import (
    read_archive_parts,
    filter_in_scope,
    create_empty_fetches,
    read_fetches,
)
from stationwx.sources.archive_store import ArchiveStore
from stationwx.sources.csv_parts import IS_LOADED, OUTCOME, unpack_array
from stationwx.sources.exports import read_export_parts
from stationwx.sources.file_tree import read_file_tree
from stationwx.sources.sinks import should_compress, write_csv, write_csv_lines
from stationwx.sources.sparse_csv import sparse_lines
from stationwx.sources.tables import read_table
from stationwx.sources.workspace import materialize

log = logging.getLogger(__name__)

# Columns that identify a line and break ties between rows with the same timestamp.
LINE_ID = ("source", "line_no")

# Source sort order: exports before archive months, then by name.
SOURCE_ORDER = ("is_archive", "source")

# The leading headers of a published table, mapped to their columns.
KEYS = {TIME_HEADER: TIME, STATION: STATION}

# SQL expressions that select each of a part's time column names.
TIME_NAMES = [f"time_names[{i}]" for i in range(len(TIME_TEXT_HEADERS))]

# Up to this many columns, evaluating every cell is faster than the sparse write path.
_FEW_COLUMNS = 64

_PART_COLUMNS = (
    "source",
    STATION,
    "header_line",
    "column_count",
    "outcome",
    "part_no",
    "lines",
)


@dataclass(frozen=True)
class Inputs:
    """The input DataFrames for a job.

    Attributes:
        files: A file table of logger exports.
        fetches: A fetch table of archive downloads.
        stations: The station registry, which provides names for the archive's stations.
    """

    files: DataFrame
    fetches: DataFrame
    stations: DataFrame

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        exports_dir: str,
        archive_dir: str | None,
        stations_df: DataFrame,
    ) -> Inputs:
        """Build inputs from directory trees of exports and, optionally, monthly downloads."""
        files_df, fetches_df = run_concurrently(
            spark,
            lambda: read_file_tree(spark, exports_dir),
            lambda: (
                create_empty_fetches(spark)
                if archive_dir is None
                else read_fetches(spark, archive_dir)
            ),
        )
        return cls(files_df, fetches_df, stations_df)

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Inputs:
        """Build inputs from files stored in the network's Parquet tables."""
        table_names = ("logger_files", "archive_fetches", "stations")
        return cls(*(read_table(spark, folder, name) for name in table_names))


@dataclass(frozen=True)
class SparseTable:
    """A table whose reading columns are discovered from the data.

    Rows store only the cells that are present, and are expanded to the full schema on write.

    Attributes:
        cells: Ordered mapping from each header to the SQL expression for its value.
        entries: SQL expressions for arrays of (header, value) pairs, which together cover all
            values that have no dedicated column.
        blanks: Default text to write for a missing cell, keyed by header.
    """

    rows: DataFrame
    cells: Mapping[str, str]
    entries: Sequence[str] = ()
    blanks: Mapping[str, str] = field(default_factory=dict)

    def publish(self, output: str, name: str, keys: Mapping[str, str] = KEYS) -> None:
        """Write ``<output>/<name>`` as CSV with ``keys`` first, overwriting any existing output.

        A header that collides with a key header gets a suffix, as it would on read. Large tables
        are compressed. Rows are counted before writing, so materialize them first if they are
        expensive to compute.
        """
        headers = list(keys)
        for header in self.cells:
            unique_header = header
            while unique_header in keys or (
                unique_header != header and unique_header in self.cells
            ):
                unique_header += ".1"
            headers.append(unique_header)
        path = f"{output}/{name}"
        row_count = self.rows.count()
        compress = should_compress(self.rows.sparkSession, row_count * len(headers))
        if row_count and self.entries and len(headers) > _FEW_COLUMNS:
            write_csv_lines(
                self._lines(keys), path, headers, replace=True, compress=compress
            )
            return
        column_exprs = [*keys.values(), *self.cells.values()]
        wide_df = self.rows.selectExpr(
            *(f"{sql} AS _{i}" for i, sql in enumerate(column_exprs))
        )
        write_csv(
            wide_df,
            path,
            dict(zip(wide_df.columns, headers)),
            replace=True,
            compress=compress,
        )

    def _lines(self, keys: Mapping[str, str]) -> DataFrame:
        columns = set(self.rows.columns)
        column_entries = (
            f"({string(h)}, string({sql}))"
            for h, sql in self.cells.items()
            if sql in columns
        )
        entries = [f"array({', '.join(column_entries)})", *self.entries]
        defaults = {header: self.blanks.get(header, "") for header in self.cells}
        return sparse_lines(self.rows, keys.values(), entries, defaults)


def publish(df: DataFrame, output: str, name: str) -> None:
    """Write a DataFrame to ``<output>/<name>`` as CSV, overwriting any existing output."""
    write_csv(df, f"{output}/{name}", replace=True)


def union_source_parts(
    exports_df: DataFrame, archive_df: DataFrame | None = None
) -> DataFrame:
    """Union export and archive parts, identifying each file or month in the ``source`` column."""
    exports_df = exports_df.withColumnRenamed("file_path", "source")
    source_dfs = [exports_df.selectExpr("false AS is_archive", *_PART_COLUMNS)]
    if archive_df is not None:
        source_dfs.append(archive_df.selectExpr("true AS is_archive", *_PART_COLUMNS))
    return union_sources(*source_dfs)


def load_sources(
    inputs: Inputs,
    output: str | None = None,
    store_dir: str | None = None,
    archive_start: tuple[int, int] = ARCHIVE_START,
) -> DataFrame:
    """Read each source once and return the parts of those that contain data.

    Args:
        output: Output directory for the report of skipped files and months.
        store_dir: An :class:`ArchiveStore` directory, to reuse months loaded by earlier runs.
        archive_start: The first year and month to load from the archive.
    """
    spark = inputs.files.sparkSession

    def load_archive_parts() -> DataFrame:
        fetches_df = filter_in_scope(inputs.fetches, inputs.stations, archive_start)
        if store_dir is None:
            return materialize(read_archive_parts(fetches_df))
        store = ArchiveStore(spark, store_dir)
        skipped_df = store.load(fetches_df).where(f"NOT {IS_LOADED}")
        stored_df = filter_in_scope(store.parts(), inputs.stations, archive_start)
        return union_sources(materialize(stored_df), skipped_df)

    parts_df = union_source_parts(
        *run_concurrently(
            spark,
            lambda: materialize(read_export_parts(inputs.files)),
            load_archive_parts,
        )
    )
    if output is not None:
        report_skipped(parts_df, output)
    return parts_df.where(IS_LOADED)


def get_skipped_sources(parts_df: DataFrame, source_col: str = "source") -> DataFrame:
    """Return the files and archive months that produced no rows, marked 'empty' or 'failed'."""
    return summarize(parts_df, [source_col, STATION], {"outcome": OUTCOME}).where(
        f"NOT {IS_LOADED}"
    )


def report_skipped(parts_df: DataFrame, output: str) -> None:
    """Write the result of :func:`get_skipped_sources` to ``<output>/skipped``."""
    metrics = Observation()
    publish(
        get_skipped_sources(parts_df).observe(metrics, count("*").alias("sources")),
        output,
        "skipped",
    )
    if metrics.get["sources"]:
        log.warning(
            "Skipped %d files or months; see %s/skipped", metrics.get["sources"], output
        )


def collect_first_headers(parts_df: DataFrame, names_sql: str) -> dict[str, str]:
    """Map each name in the ``names_sql`` array to its first header, in first-seen order."""
    fields_df = parts_df.selectExpr(
        *SOURCE_ORDER, "headers", f"posexplode({names_sql}) AS (field_no, name)"
    )
    fields_df = derive(
        fields_df.where("name IS NOT NULL"), {"header": "headers[field_no]"}
    )
    first_seen_sql = f"min(struct({', '.join(SOURCE_ORDER)}, field_no, header))"
    header_rows = summarize(fields_df, ["name"], {"first": first_seen_sql}).collect()
    return {
        row.name: row.first.header
        for row in sorted(header_rows, key=lambda row: row.first)
    }


def resolve_timestamps(
    lines_df: DataFrame,
    stations_df: DataFrame | None = None,
    discovered: bool = False,
    source_as: str | None = None,
) -> DataFrame:
    """Parse the ``times`` array, read from the ``time_names`` columns, into one UTC timestamp.

    Args:
        stations_df: The station registry. If given, timestamps without an offset are interpreted
            in each station's local time zone.
        discovered: Whether the time columns were discovered by name, in which case more formats
            are accepted. Requires ``lines_df`` to still have its ``time_names`` column.
    """
    unpacked_df = unpack_array(lines_df, "times", TIME_TEXT_HEADERS)
    if discovered:
        unpacked_df = derive(
            unpacked_df, {"is_one_cell": "time_names[2] = time_names[3]"}
        )
    if stations_df is None:
        return unify_timestamps(unpacked_df, source_as, discovered).drop("is_one_cell")
    return unify_timestamps_local(unpacked_df, stations_df, discovered).drop(
        "is_one_cell"
    )
