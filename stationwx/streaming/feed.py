"""File stream sources and the base class for all streaming jobs."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationwx.sources.stored_table import StoredTable
from stationwx.sources.workspace import children, set_modification_time


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(input_dir)


def replay_as_stream(
    history_df: DataFrame, order_cols: list[str], staging_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream in arrival order to backfill a job's tables.

    Args:
        order_cols: The arrival time column, then a unique column so a large upload can be split.
        staging_dir: A new directory for the staged Parquet files.
    """
    spark = history_df.sparkSession
    files_per_batch = spark.sparkContext.defaultParallelism
    history_df.repartitionByRange(
        num_batches * files_per_batch, *order_cols
    ).write.parquet(staging_dir)
    part_files = sorted(
        name for name in children(spark, staging_dir) if name.startswith("part-")
    )
    base_mtime = int(time.time()) - len(part_files)
    for index, name in enumerate(part_files):
        set_modification_time(
            spark, f"{staging_dir}/{name}", (base_mtime + index) * 1000
        )
    return read_parquet_stream(
        spark,
        staging_dir,
        history_df.schema,
        max(1, -(-len(part_files) // num_batches)),
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    Restarting a job on the same folder resumes from its checkpoint.

    Attributes:
        table: The job's main stored table.
    """

    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given batch ID."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self._take_batch)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact each of the job's tables into a snapshot."""
        for table in self._tables():
            table.compact()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        for table in self._tables():
            table.merge_recent(batch_id)

    def _tables(self) -> list[StoredTable]:
        return [
            table for table in vars(self).values() if isinstance(table, StoredTable)
        ]
