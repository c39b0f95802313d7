"""Bin-pack documents into fixed-length training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing.
Dual-feasible functions give a lower bound on the number of sequences a partition needs. A partition
that meets its bound is provably optimal and is finalized. The others release their underfilled
sequences to a shared pool, which is repartitioned and packed again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from stationwx.functions.quoting import ident
from stationwx.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from stationwx.llm.tasks import (
    Batches,
    arrow_schema,
    cache_per_worker,
    record_batch,
    slice_by_bytes,
    unused_column_name,
    text_or_empty,
)
from stationwx.llm.tokenizing import ENCODING_SLICE_BYTES, Encoder, read_tokenizer_json
from stationwx.sources.sinks import materialize_as_parquet

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "row long, length long, sequence_id long, offset long, "
    "part long, sequences long, lower_bound long, released boolean"
)
_ROUNDING_ORDERS = range(1, 21)
_THRESHOLDS = 512


@dataclass(frozen=True)
class Packing:
    """The result of :func:`pack_pieces`.

    Attributes:
        pieces: The input rows with ``sequence_id`` and ``offset``, laid out contiguously from 0.
        certificates: For each ``exchange`` (zero-based) and ``part``, the number of ``sequences``
            used and its ``lower_bound``. Full-length pieces do not belong to any partition.
    """

    pieces: DataFrame
    certificates: DataFrame


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be short. Null or empty text yields just the EOS token. Each
    row is a separate document, even if its key is null or duplicated. Other columns are dropped.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (offset within the document), ``length``, and
        ``ids`` (token IDs as little-endian unsigned 32-bit integers).
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, Encoder, read_tokenizer_json(tokenizer_path)
    )
    schema = arrow_schema(_PIECES_SCHEMA)

    def encode_and_chunk(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], ENCODING_SLICE_BYTES):
                token_ids = get_encoder().encode(batch["text"][row_slice], eos_id)
                num_pieces = -(-token_ids.lengths // capacity)
                doc_idx = np.repeat(np.arange(len(token_ids)), num_pieces)
                piece_idx = concat_ranges(0, num_pieces)
                ends = (
                    token_ids.lengths[doc_idx]
                    - (num_pieces[doc_idx] - 1 - piece_idx) * capacity
                )
                lengths = np.minimum(ends, capacity)
                piece_tokens = RaggedArray(
                    token_ids.values, lengths_to_offsets(lengths)
                ).to_binary()
                doc_ids = batch["doc_id"][row_slice].take(doc_idx)
                yield record_batch(
                    [doc_ids, piece_idx, ends - lengths, lengths, piece_tokens], schema
                )

    texts = docs.select(
        col(ident(key)).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    return texts.mapInArrow(encode_and_chunk, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_size: int = 50_000,
    max_exchanges: int = 3,
) -> Packing:
    """Bin-pack rows by ``length`` into sequences of ``capacity``, aiming for the fewest sequences.

    Duplicate rows are placed separately, and equal lengths are placed in read order. Rows whose
    length is null, negative or above the capacity get a null ``sequence_id`` and ``offset``.
    Existing columns with those names are replaced, and empty input produces empty output. Packing
    operates on lengths only, and full-length pieces are never shuffled.

    Args:
        partition_size: Approximate number of pieces per partition.
        max_exchanges: Maximum number of rounds in which partitions above their bound exchange
            pieces. A round never adds sequences, and iteration stops once a round saves none.
    """
    row_col = unused_column_name(pieces, "row")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_col, monotonically_increasing_id()
    )
    materialized = materialize_as_parquet(indexed, "pieces")
    is_short = coalesce(col("length").between(0, capacity - 1), lit(False))
    short_pieces = materialized.where(is_short)

    # A sequence's ID is the row ID of its first piece. Each piece starts in its own sequence.
    pool = short_pieces.selectExpr(
        f"{row_col} AS row",
        "CAST(length AS LONG) AS length",
        f"{row_col} AS sequence_id",
        "0L AS offset",
    )
    num_pending = num_underfilled = pool.count()
    finalized, certificates = [], []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, -(-num_pending // partition_size))
        repacked = materialize_as_parquet(
            _repack(pool, num_partitions, exchange, capacity), "places"
        )
        certificate = repacked.selectExpr(
            f"{exchange} AS exchange", "part", "sequences", "lower_bound"
        )
        certificates.append(certificate.distinct())
        finalized.append(repacked.where("NOT released"))
        pool = repacked.where("released")
        prev_num_sequences = num_underfilled
        num_sequences, num_underfilled, num_pending = repacked.selectExpr(
            "count_if(row = sequence_id)",
            "count_if(row = sequence_id AND released)",
            "count_if(released)",
        ).first()
        if (
            num_partitions == 1
            or not num_pending
            or num_sequences == prev_num_sequences
        ):
            break

    placements = reduce(DataFrame.union, finalized, pool)
    packed = short_pieces.join(
        placements.selectExpr(f"row AS {row_col}", "sequence_id", "offset"), row_col
    )
    is_full = col("length") == capacity
    passthrough = materialized.where(~is_short).withColumns(
        {
            "sequence_id": when(is_full, col(row_col)),
            "offset": when(is_full, lit(0).cast("long")),
        }
    )
    return Packing(
        passthrough.unionByName(packed).drop(row_col),
        reduce(DataFrame.union, certificates),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _repack(
    pool: DataFrame, num_partitions: int, seed: int, capacity: int
) -> DataFrame:
    """Hash-partition by sequence ID and repack each partition, unless that adds sequences."""
    schema = arrow_schema(_PLACEMENTS_SCHEMA)

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        row_ids = table["row"].to_numpy()
        lengths = table["length"].to_numpy()
        first_pieces, offsets = best_fit(lengths, capacity)
        sequence_ids = row_ids[first_pieces]
        prev_sequence_ids = table["sequence_id"].to_numpy()
        if (sequence_ids == row_ids).sum() > (prev_sequence_ids == row_ids).sum():
            sequence_ids = prev_sequence_ids
            offsets = table["offset"].to_numpy()
        sequence_idx = np.unique(sequence_ids, return_inverse=True)[1]
        loads = np.bincount(sequence_idx, lengths)
        bound = lower_bound(lengths, capacity)
        released = (loads[sequence_idx] < capacity) & (len(loads) > bound)
        certificate = [
            np.full(len(row_ids), n)
            for n in (table["part"][0].as_py(), len(loads), bound)
        ]
        columns = [row_ids, lengths, sequence_ids, offsets, *certificate, released]
        return pa.table(record_batch(columns, schema))

    partition_expr = f"pmod(xxhash64(sequence_id, {seed}), {num_partitions}) AS part"
    bucketed = pool.selectExpr("row", "length", "sequence_id", "offset", partition_expr)
    return bucketed.groupBy("part").applyInArrow(pack_partition, _PLACEMENTS_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[list[int], list[int]]:
    """Assign each piece, in input order, to the fullest sequence with enough free space.

    Returns:
        For each piece, the index of its sequence's first piece, and its offset in that sequence.
    """
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some sequence has exactly r tokens of free space.
    free_space_mask = 0
    first_pieces, offsets = [], []
    for piece_idx, length in enumerate(lengths.tolist()):
        first_piece, free_space = piece_idx, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            first_piece = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        first_pieces.append(first_piece)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - length, []).append(first_piece)
        free_space_mask |= 1 << (free_space - length)
    return first_pieces, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack the given lengths.

    A dual-feasible function transforms lengths so that pieces that fit together still do, so the
    transformed total also gives a bound. This uses the functions of Fekete and Schepers (2001):
    lengths below a threshold map to 0 and those above ``capacity - threshold`` map to ``capacity``.
    They are then rounded down to multiples of 1/(k + 1) of the capacity, each counted as 1/k.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.unique(
        np.linspace(0, (capacity + 1) // 2, _THRESHOLDS + 1, dtype=int)
    )[:, None]
    transformed = np.where(
        sizes > capacity - thresholds, capacity, sizes * (sizes >= thresholds)
    )
    bound = max(1, -(-(transformed @ counts).max() // capacity))
    for k in _ROUNDING_ORDERS:
        quotient, remainder = np.divmod((k + 1) * transformed, capacity)
        rounded = np.where(remainder == 0, k * transformed, quotient * capacity)
        bound = max(bound, -(-(rounded @ counts).max() // (k * capacity)))
    return int(bound)
