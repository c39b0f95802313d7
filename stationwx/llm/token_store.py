"""Store a tokenized corpus in files sorted by key, with random access to any token.

A store is a folder of files in the :mod:`stationwx.llm.dac` format, plus a Parquet ``manifest``
table that lists each file with the corpus position of its first token. Each task attempt writes to
unique file names and readers use only the files in the manifest, so losing an executor causes
neither missing nor duplicate data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from stationwx.functions.quoting import ident
from stationwx.llm.dac import TokenFile, serialize_token_file
from stationwx.llm.ragged import RaggedArray, split_by_size
from stationwx.llm.tasks import (
    Batches,
    arrow_schema,
    broadcast_if_small,
    cache_per_worker,
    record_batch,
    slice_by_bytes,
    text_or_empty,
)
from stationwx.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    ID_DTYPE,
    Encoder,
    read_tokenizer_json,
)
from stationwx.operators.blocks import running_total
from stationwx.session import get_shuffle_partitions
from stationwx.sources.sinks import materialize_as_parquet, write_parquet
from stationwx.sources.workspace import to_arrow_uri, exists, make_folder

_WRITTEN_FILES_SCHEMA = (
    "task int, number int, file string, first_key long, last_key long, n_tokens long"
)
_MANIFEST_SCHEMA = (
    "file string, first_key long, last_key long, n_tokens long, start long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_SCHEMA = "position long, token_id long"

_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_RANGE = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 22,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, write them in ascending key order, and return the manifest.

    ``end_id`` is appended to every document, so a null or empty text produces only that token.
    Null keys sort first. Rows with duplicate keys are all written, ordered by a hash of their text.
    Other columns are ignored. Empty input produces a store with no token files, and an existing
    store is never overwritten.

    Args:
        folder: Output folder, which must be accessible from all executors.
        file_tokens: Start a new file after reaching this many tokens. Documents never span files.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store")
    make_folder(spark, folder)
    uri = to_arrow_uri(spark, folder)
    schema = arrow_schema(_WRITTEN_FILES_SCHEMA)
    get_encoder = cache_per_worker(spark, Encoder, read_tokenizer_json(tokenizer_path))

    def write_token_files(batches: Batches) -> Batches:
        file_system, base_path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        for file_index, (keys, ids) in enumerate(
            _split_into_files(batches, get_encoder(), end_id, file_tokens)
        ):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
            )
            with file_system.open_output_stream(f"{base_path}/{file_name}") as stream:
                stream.writelines(serialize_token_file(keys, ids))
            entry = [
                [partition_id],
                [file_index],
                [file_name],
                keys[:1],
                keys[-1:],
                [len(ids.values)],
            ]
            yield record_batch(entry, schema)

    texts = docs.select(
        col(ident(key)).cast("long").alias("key"), text_or_empty(text).alias("text")
    )
    sort_keys = [col("key"), xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = materialize_as_parquet(
        sorted_df.mapInArrow(write_token_files, _WRITTEN_FILES_SCHEMA), "token-files"
    )
    files = files.withColumn("store", lit(0))
    manifest = running_total(
        files, ["store"], ["task", "number"], "n_tokens"
    ).selectExpr(
        "file", "first_key", "last_key", "n_tokens", "running_total - n_tokens AS start"
    )
    return write_parquet(manifest, f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` position in the corpus, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers.
    """
    uri = to_arrow_uri(spark, folder)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_token_files(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_token_file(f"{uri}/{entry['file']}") as file:
                ids, keys = file.documents(), file.keys
            columns = [
                keys,
                entry["start"] + ids.offsets[:-1],
                ids.lengths,
                ids.to_binary(),
            ]
            documents = record_batch(columns, schema)
            yield from (
                documents[row_slice]
                for row_slice in split_by_size(ids.lengths, _TOKENS_PER_BATCH)
            )

    files = (
        _read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return files.mapInArrow(read_token_files, _DOCUMENTS_SCHEMA)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each corpus ``position``, or null if it is out of range."""
    spark = positions.sparkSession
    uri = to_arrow_uri(spark, folder)
    schema = arrow_schema(_TOKENS_SCHEMA)

    def look_up_tokens(batches: Batches) -> Batches:
        for batch in batches:
            by_file = (
                pa.table(batch)
                .group_by(["file", "start"])
                .aggregate([("position", "list")])
            )
            for file_name, start, position_list in zip(
                *by_file.select(["file", "start", "position_list"])
            ):
                ids = pa.nulls(len(position_list))
                if file_name.is_valid:
                    with open_token_file(f"{uri}/{file_name.as_py()}") as file:
                        ids = file.ids_at(
                            position_list.values.to_numpy() - start.as_py()
                        )
                yield record_batch([position_list.values, ids], schema)

    # Use fixed-size bins to turn the position-to-file range lookup into an equi-join.
    bin_size = _TOKENS_PER_RANGE
    bins_expr = f"explode(sequence(start DIV {bin_size}, (start + n_tokens - 1) DIV {bin_size})) AS stretch"
    files = _read_manifest(spark, folder).selectExpr(
        "file", "start", "n_tokens", bins_expr
    )
    join_condition = f"position DIV {bin_size} = stretch AND position BETWEEN start AND start + n_tokens - 1"
    requested_df = positions.selectExpr("CAST(position AS LONG) AS position")
    joined_df = requested_df.join(
        broadcast_if_small(files), expr(join_condition), "left"
    )
    sorted_df = joined_df.select("position", "file", "start").sortWithinPartitions(
        "position"
    )
    return sorted_df.mapInArrow(look_up_tokens, _TOKENS_SCHEMA)


@contextmanager
def open_token_file(uri: str) -> Iterator[TokenFile]:
    """Open a token file on any PyArrow file system, reading only its section headers."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as source:
        yield TokenFile(source)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _split_into_files(
    batches: Batches, encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Tokenize a partition and yield the keys and token ids for each output file."""
    key_chunks, id_chunks, buffered_tokens = [], [], 0

    def flush() -> tuple[pa.Array, RaggedArray]:
        file_data = pa.concat_arrays(key_chunks), RaggedArray.from_binary(
            pa.concat_arrays(id_chunks), ID_DTYPE
        )
        key_chunks.clear()
        id_chunks.clear()
        return file_data

    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], min(ENCODING_SLICE_BYTES, file_tokens)
        ):
            ids = encoder.encode(batch["text"][row_slice], end_id)
            # Copy the keys, since a slice would keep the whole batch of texts in memory.
            key_chunks.append(
                batch["key"].take(np.arange(row_slice.start, row_slice.stop))
            )
            id_chunks.append(ids.to_binary())
            buffered_tokens += len(ids.values)
            if buffered_tokens >= file_tokens:
                buffered_tokens = 0
                yield flush()
    if key_chunks:
        yield flush()
