"""Scratch storage shared by all executors, under ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(tempfile.mkdtemp(prefix="stationwx-")).as_uri()
        file_system, hadoop_path = _resolve_hadoop_path(spark, root)
        file_system.deleteOnExit(hadoop_path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_counts(
    df: DataFrame, count_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`materialize` and evaluate table-level SQL count expressions in the same pass."""
    if not count_exprs:
        return materialize(df), {}
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            *(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()),
        )
    )
    metrics = observation.get
    return materialized_df, {name: metrics[name] or 0 for name in count_exprs}


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/stationwx-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute, with its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that PyArrow file systems accept."""
    return re.sub(r"^s3a:", "s3:", quote(qualify_path(spark, path), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names directly inside a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within its file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.setTimes(hadoop_path, millis, -1)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
