"""Recommended Spark session settings for these jobs. They do not affect results."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
    # Whole-stage codegen would otherwise fuse stages over dozens of measures into a single method.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Compressed CSV is CPU-intensive per byte, so even small batches benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def session_builder(app_name: str = "stationwx") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and sizing are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=TUNING_CONFIG)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks overlap with other jobs."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
