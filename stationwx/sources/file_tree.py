"""Convert between directory trees and file tables.

A *file table* has one row per file, with ``file_path`` (relative to the root) and ``modified_at``.
Tables of small files packed into Parquet also have ``file_bytes``, which is null for unreadable
files. Directory listings have ``root`` and ``file_size`` instead, and only the files that remain
after all filters and joins are opened; see :mod:`stationwx.sources.file_contents`.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial, reduce, update_wrapper
from itertools import batched, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stationwx.functions.quoting import string
from stationwx.sources.workspace import (
    to_arrow_uri,
    exists,
    make_folder,
    materialize_with_counts,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = "file_path string, modified_at timestamp, file_size bigint"
_IS_FOLDER = "file_size IS NULL"
_ENTRIES_PER_BATCH = 10_000
_PIECE_BYTES = 1024

LISTING_SCHEMA = f"{_ENTRY_SCHEMA}, root string"
WATCHED_TREE = "watched_tree"

Batches = Iterator[pa.RecordBatch]


def read_file_tree(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Recursively list the files under ``root`` that end in ``suffix`` as a file table.

    Each task lists up to ``spark.stationwx.foldersPerTask`` folders breadth-first and returns the
    rest to be repartitioned. A small tree needs only one task, while a large tree or subtree uses
    the whole cluster. Spark's file index is avoided because it holds every path in one process and
    skips empty files and names that start with '_' or '.'.
    """
    if not exists(spark, root):
        raise FileNotFoundError(root)
    uri = to_arrow_uri(spark, root)
    folders_per_task = max(
        1, int(spark.conf.get("spark.stationwx.foldersPerTask", "1000"))
    )
    list_folders = bind_task(_expand_folders, uri, suffix, folders_per_task)
    # The optimizer must treat the listing's size as unknown. If seeded with spark.range, it would
    # estimate one row and could broadcast anything derived from the files.
    folders = spark.createDataFrame([("", None, None)], _ENTRY_SCHEMA)
    listings = []
    while True:
        entries, pending_counts = materialize_with_counts(
            folders.mapInArrow(list_folders, _ENTRY_SCHEMA),
            {"folders": f"count_if({_IS_FOLDER})"},
        )
        listings.append(entries.where(f"NOT {_IS_FOLDER}"))
        if not pending_counts["folders"]:
            return reduce(DataFrame.union, listings).selectExpr(
                "*", f"{string(uri)} AS root"
            )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            2 * pending_counts["folders"] // folders_per_task,
        )
        folders = entries.where(_IS_FOLDER).repartition(num_partitions, "file_path")


def watch_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return a stream that emits ``root`` once per trigger, so a job can poll it for new files.

    Spark's file source would skip empty files and names that start with '_' or '.'.
    """
    triggers = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return triggers.selectExpr(f"{string(root)} AS {WATCHED_TREE}")


def unpack_file_tree(files: DataFrame, root: str) -> str:
    """Write packed files to a directory tree and return its root. Null bytes yield empty files."""
    make_folder(files.sparkSession, root)
    write_partition = bind_task(_write_files, to_arrow_uri(files.sparkSession, root))
    write_df = _split_into_chunks(files).mapInArrow(write_partition, "file_path string")
    write_df.write.format("noop").mode("append").save()
    return root


def bind_task(func: Callable[..., Batches], *args) -> Callable[[Batches], Batches]:
    """Bind a task function's leading arguments, preserving its name for query plans."""
    return update_wrapper(partial(func, *args), func)


def _expand_folders(uri: str, suffix: str, share: int, batches: Batches) -> Batches:
    """List up to ``share`` folders per batch, yielding matching files and any unvisited folders."""
    file_system, base_path = FileSystem.from_uri(uri)

    def walk(queue: deque[str]) -> Iterator[dict]:
        for _ in range(share):
            if not queue:
                return
            selector = FileSelector(
                posixpath.join(base_path, queue.popleft()), allow_not_found=True
            )
            for info in file_system.get_file_info(selector):
                path, size = info.path[len(base_path) :].lstrip("/"), info.size or 0
                if info.type == FileType.Directory:
                    queue.append(path)
                elif path.endswith(suffix):
                    yield {
                        "file_path": path,
                        "modified_at": info.mtime,
                        "file_size": size,
                    }
        yield from ({"file_path": path} for path in queue)

    for batch in batches:
        for entries in batched(
            walk(deque(batch["file_path"].to_pylist())), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split files into consecutive rows of a byte chunk (``piece``) and chunks remaining (``left``).

    Spark sends thousands of rows to Python per Arrow batch, so rows must be small to bound its size.
    """
    last_index = f"int(greatest(length(bytes) - 1, 0) DIV {_PIECE_BYTES})"
    chunk = f"substr(bytes, i * {_PIECE_BYTES} + 1, {_PIECE_BYTES})"
    chunk_struct = f"struct(if(i = 0, file_path, NULL) AS file_path, {chunk} AS piece, {last_index} - i AS left)"
    # Bind the bytes to a lambda argument so they are read from the row once, not once per chunk.
    wrapped_bytes = "array(coalesce(file_bytes, X''))"
    chunks = f"transform({wrapped_bytes}, bytes -> transform(sequence(0, {last_index}), i -> {chunk_struct}))[0]"
    return files.selectExpr(f"inline({chunks})")


def _write_files(uri: str, batches: Batches) -> Batches:
    """Write to hidden temp files and rename, so failed or retried tasks leave no partial output."""
    file_system, base_path = FileSystem.from_uri(uri)
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file_path, first_chunk, remaining_chunks in chunks:
        if ".." in file_path.split("/"):
            raise ValueError(f"The path {file_path!r} leads out of its root")
        folder = posixpath.dirname(f"{base_path}/{file_path}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as out:
            out.write(first_chunk)
            for _, chunk, _ in islice(chunks, remaining_chunks):
                out.write(chunk)
        file_system.move(temp_path, f"{base_path}/{file_path}")
    yield from ()
