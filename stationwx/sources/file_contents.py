"""Read the contents of listed CSV files of any size, distributing the work by byte count.

Files larger than ``spark.stationwx.rangeBytes`` are split into byte *ranges* read in parallel. Each
line belongs to the range it starts in, so line endings and characters are never split. The first
pass counts each range's lines and validates its encoding. The second prepends the file's header to
each range so that it can be parsed as a standalone file.
"""

from __future__ import annotations

import io
import re
import sys
import time
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stationwx.operators.blocks import FRAME_BEFORE_CURRENT_ROW, FRAME_UNBOUNDED
from stationwx.operators.columns import derive
from stationwx.sources.file_tree import Batches, bind_task

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_RANGE_BYTES = 16 << 20

# Metadata columns that relate a range to its file, with the defaults for an unsplit file.
WHOLE_FILE_RANGE_COLUMNS = {
    "range_no": "0L",
    "lines_skipped": "0L",
    "is_utf8": "CAST(NULL AS BOOLEAN)",
}

_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 32 << 10
_RETRY_SECONDS = (0.2, 1.0)
_OUTAGE_ERROR_PATTERN = re.compile(
    "time[d ]*out|connection|unreachable|unavailable|slow.?down", re.IGNORECASE
)


def with_file_contents(files: DataFrame) -> DataFrame:
    """Add ``file_bytes`` and ``WHOLE_FILE_RANGE_COLUMNS`` to a file table, with one row per range.

    ``lines_skipped`` counts the lines omitted before the range, and ``is_utf8`` indicates whether
    a split file is valid UTF-8 throughout. An unreadable file yields one row with null bytes.
    """
    whole_files = derive(files, WHOLE_FILE_RANGE_COLUMNS)
    if "file_bytes" in files.columns:
        return whole_files
    spark = files.sparkSession
    limit = int(spark.conf.get("spark.stationwx.rangeBytes", str(DEFAULT_RANGE_BYTES)))
    cost_expr = f"sum(file_size + {_FILE_OPEN_COST_BYTES})"
    total_cost, max_file_size = files.selectExpr(cost_expr, "max(file_size)").first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_cost or 0) // _BYTES_PER_TASK
    )

    ranges = whole_files.where(f"file_size <= {limit}")
    if (max_file_size or 0) > limit:
        ranges = ranges.unionByName(
            _split_into_ranges(
                files.where(f"file_size > {limit}"), limit, num_partitions
            )
        )
    schema = StructType(
        [*ranges.schema, *StructType.fromDDL("file_bytes binary, _skipped long")]
    )
    repartitioned = ranges.repartition(num_partitions, "file_path", "range_no")
    contents = repartitioned.mapInArrow(bind_task(_read_files, limit), schema)
    return derive(contents, {"lines_skipped": "_skipped"}).drop("_skipped")


def _split_into_ranges(files: DataFrame, limit: int, num_partitions: int) -> DataFrame:
    """Split large files into byte ranges.

    If any range is unreadable, only the file's first range is returned, with a null ``is_utf8``.
    """
    ranges = derive(
        files, {"range_no": f"explode(sequence(0L, (file_size - 1) DIV {limit}))"}
    )
    schema = StructType(
        [*ranges.schema, *StructType.fromDDL("_lines long, _is_utf8 boolean")]
    )
    repartitioned = ranges.repartition(num_partitions, "file_path", "range_no")
    file_window = "PARTITION BY root, file_path ORDER BY range_no"
    is_readable = f"bool_and(_lines IS NOT NULL) OVER ({file_window} {FRAME_UNBOUNDED})"
    metadata_exprs = {
        "lines_skipped": f"coalesce(sum(_lines) OVER ({file_window} {FRAME_BEFORE_CURRENT_ROW}), 0)",
        "is_utf8": f"if({is_readable}, bool_and(_is_utf8) OVER ({file_window} {FRAME_UNBOUNDED}), NULL)",
    }
    ranges = derive(
        repartitioned.mapInArrow(bind_task(_measure_ranges, limit), schema),
        metadata_exprs,
    )
    return ranges.where("is_utf8 IS NOT NULL OR range_no = 0").drop(
        "_lines", "_is_utf8"
    )


def read_with_retry[T](read_fn: Callable[[], T]) -> T | None:
    """Call ``read_fn`` with retries, returning None if the file is unreadable.

    A persistent outage does not mean the file is bad, so it fails the task for Spark to reschedule.
    """
    for delay in (0, *_RETRY_SECONDS):
        time.sleep(delay)
        try:
            return read_fn()
        except (FileNotFoundError, PermissionError):
            return None
        except OSError as error:
            last_error = error
    if _OUTAGE_ERROR_PATTERN.search(
        type(last_error).__name__ + re.sub("'.*'", "", str(last_error))
    ):
        raise last_error
    return None


class _FileRange:
    """Reader for the lines that start within the ``limit`` bytes at offset ``range_no * limit``."""

    def __init__(self, file_system: FileSystem, base_path: str, row: dict, limit: int):
        self._file_system = file_system
        self._path = f"{base_path}/{row['file_path']}"
        self._row = row
        self._is_whole = row["file_size"] <= limit
        self._start = row["range_no"] * limit
        self._end = min(self._start + limit, row["file_size"])

    def measure(self) -> tuple[int, bool]:
        """Return the range's newline count and whether it is valid UTF-8."""
        with self._open() as stream:
            lines = self._lines(stream, self._start)
        try:
            return lines.decode().count("\n"), True
        except UnicodeDecodeError:
            return lines.count(b"\n"), False

    def fetch(self) -> tuple[bytes | None, int]:
        """Return the bytes to parse and the number of lines omitted before the data."""
        if self._is_whole:
            return read_with_retry(self._everything), 0
        if self._row["is_utf8"] is None:
            return None, 0
        if (content := read_with_retry(self._under_header)) is None:
            raise OSError(f"Part of {self._path} could be read once but not again")
        return content

    def _open(self) -> BinaryIO:
        return io.BufferedReader(self._file_system.open_input_file(self._path))

    def _everything(self) -> bytes:
        with self._file_system.open_input_stream(
            self._path, compression=None
        ) as stream:
            return stream.read()

    def _lines(self, stream: BinaryIO, start: int) -> bytes:
        stream.seek(max(start - 1, 0))
        if start:
            stream.readline()
        lines = stream.read(max(self._end - stream.tell(), 0))
        return (
            lines + stream.readline() if lines and not lines.endswith(b"\n") else lines
        )

    def _under_header(self) -> tuple[bytes, int]:
        with self._open() as stream:
            header_no, header = 1, stream.readline()
            line = header.removeprefix(BOM_UTF8) if self._row["is_utf8"] else header
            while re.fullmatch(rb" *\r?\n", line):
                line = stream.readline()
                header_no, header = header_no + 1, b"\n" + line
            lines = self._lines(stream, max(self._start, stream.tell()))
        return header + lines, max(self._row["lines_skipped"], header_no) - min(
            header_no, 2
        )


def _iter_ranges(batch: pa.RecordBatch, limit: int) -> Iterator[_FileRange]:
    resolved_roots = {
        root: FileSystem.from_uri(root) for root in batch["root"].unique().to_pylist()
    }
    columns = {
        "root",
        "file_path",
        "file_size",
        *WHOLE_FILE_RANGE_COLUMNS,
    }.intersection(batch.schema.names)
    for row in batch.select(list(columns)).to_pylist():
        yield _FileRange(*resolved_roots[row["root"]], row, limit)


def _measure_ranges(limit: int, batches: Batches) -> Batches:
    for batch in batches:
        range_stats = [
            read_with_retry(file_range.measure) or (None, None)
            for file_range in _iter_ranges(batch, limit)
        ]
        line_counts, utf8_flags = zip(*range_stats)
        with_counts = batch.append_column("_lines", pa.array(line_counts, pa.int64()))
        yield with_counts.append_column("_is_utf8", pa.array(utf8_flags, pa.bool_()))


def _read_files(limit: int, batches: Batches) -> Batches:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for rows_read, file_range in enumerate(_iter_ranges(batch, limit), 1):
            buffer.append(file_range.fetch())
            buffered_bytes += len(buffer[-1][0] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == batch.num_rows:
                contents, lines_skipped = zip(*buffer)
                output = batch[rows_read - len(buffer) : rows_read]
                output = output.append_column(
                    "file_bytes", pa.array(contents, pa.binary())
                )
                yield output.append_column(
                    "_skipped", pa.array(lines_skipped, pa.int64())
                )
                buffer, buffered_bytes = [], 0
