"""Running batch functions over a table, and keeping what they need or produce."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationwx.functions.quoting import ident
from stationwx.llm.ragged import split_by_size
from stationwx.operators.lookup import can_broadcast

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def text_or_empty(name: str) -> Column:
    """A column as text, with null read as empty."""
    return coalesce(col(ident(name)).cast("string"), lit(""))


def decode_strings(texts: pa.Array) -> list[str]:
    """Python strings, in which bytes that are not UTF-8 have become U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Divide a batch by bytes, so that working memory does not depend on the texts' lengths."""
    return split_by_size(pc.binary_length(texts).to_numpy(), limit)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """A batch from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def add_computed_columns(
    df: DataFrame,
    text: Column,
    work: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``work`` computes from slices of a text that is never null.

    Only the text travels to Python, and nothing is shuffled. Columns whose names are in ``schema``
    are replaced.
    """
    fields = arrow_schema(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts, slice_bytes):
                yield record_batch(work(texts[rows]), fields).to_struct_array()

    apply.__name__ = work.__name__
    # Behind a generator, the call is not copied into each later filter on its results.
    once = explode(array(arrow_udf(apply, schema)(text)))
    results = unused_column_name(df, "results")
    annotated = df.select("*", once.alias(results)).drop(*fields.names)
    return annotated.select("*", f"{results}.*").drop(results)


def unused_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that the table does not use."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """Broadcast arguments of bounded size, and build an object from them once per Python worker.

    The object lasts from task to task, until the worker is given a job that does not use it.
    """
    shared = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(partial(build, *arguments))}
    )

    def get() -> T:
        slot = shared.value
        if "built" not in slot:
            slot["built"] = cloudpickle.loads(slot["build"])()
        return slot["built"]

    return get


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a finished object of bounded size."""
    return cache_per_worker(spark, lambda: value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows, or else for a shuffle join."""
    return broadcast(df) if can_broadcast(df) else df.hint("merge")
