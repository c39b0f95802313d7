"""Hamming distance self-join of signatures using multi-index hashing (Norouzi, 2012).

A signature is a vector of symbols, and the distance between two is the number of positions where
they differ. If it is below ``chunks * (errors + 1)``, then by the pigeonhole principle some chunk
has at most ``errors`` mismatches. Masking each combination of ``errors`` positions in each chunk
therefore guarantees that any two signatures within the radius share at least one join key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    struct,
    xxhash64,
)

from stationwx.llm.linking import link_members
from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import Batches, slice_by_bytes
from stationwx.llm.words import mix64, generate_seeds
from stationwx.operators.lookup import join_salted
from stationwx.sources.workspace import materialize, materialize_with_counts

SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme that splits signatures of 16-bit symbols into chunks."""

    chunks: int = 20
    chunk_size: int = 5
    errors: int = 1

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.errors < self.chunk_size:
            raise ValueError("Every key needs at least one symbol")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """Maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's hash keys, one per chunk and combination of masked positions."""
        unmasked = np.array(
            list(combinations(range(self.chunk_size), self.chunk_size - self.errors))
        )
        positions = (
            self.chunk_size * np.arange(self.chunks)[:, None, None] + unmasked
        ).reshape(-1, unmasked.shape[1])
        keys = generate_seeds(len(positions))
        for column in positions.T:
            keys = mix64(keys + signatures[:, column])
        return keys.view(np.int64)

    def matcher(self, items: RaggedArray) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = items.values.view(SYMBOL_DTYPE).reshape(-1, self.length)

        def filter_within_radius(row: int, candidates: np.ndarray) -> np.ndarray:
            return candidates[
                (signatures[candidates] != signatures[row]).sum(axis=1) <= self.radius
            ]

        return filter_within_radius


@dataclass(frozen=True)
class HammingLinks:
    """Result of :func:`hamming_join`.

    Attributes:
        links: Edges (``id``, ``root``) with the same connected components as the graph of all
            pairs within the radius.
        centrality: Sum of bucket sizes for each ``id`` that shares a key with another row.
    """

    links: DataFrame
    centrality: DataFrame


def hamming_join(
    signatures: DataFrame,
    index: MultiIndex,
    block_bytes: int,
    whole_crowds: bool = False,
) -> HammingLinks:
    """Link rows whose signatures are within the index's Hamming radius.

    ``signatures`` must be a materialized DataFrame with ``id`` and ``signature`` columns. No other
    rows are linked unless ``whole_crowds`` is set; see :func:`link_members`.
    """

    def enumerate_keys(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["signature"]):
                symbols = RaggedArray.from_binary(
                    batch["signature"][rows], SYMBOL_DTYPE
                ).values
                keys = index.keys(symbols.reshape(-1, index.length))
                offsets = np.arange(len(keys) + 1) * keys.shape[1]
                key_lists = RaggedArray(keys.ravel(), offsets).to_lists()
                yield pa.record_batch([batch["id"][rows], key_lists], ["id", "keys"])

    signatures = signatures.select("id", "signature")
    keyed = signatures.mapInArrow(enumerate_keys, "id long, keys array<long>")
    keyed = keyed.selectExpr("id", "explode(keys) AS key")

    # Similar rows share most keys. Hash the member IDs so duplicate buckets are processed once.
    bucket_id = xxhash64(bit_xor(xxhash64("id")), count("*")).alias("group")
    buckets = (
        keyed.groupBy("key").agg(bucket_id, count("*").alias("size")).where("size > 1")
    )
    buckets, counts = materialize_with_counts(buckets, {"members": "sum(size)"})
    sizes = buckets.selectExpr("key", "size AS _size")
    memberships = join_salted(
        keyed, buckets.hint("shuffle_hash"), sizes, counts["members"], "inner"
    )
    buckets_by_id = memberships.groupBy("id").agg(
        collect_set(struct("group", "size")).alias("buckets"),
        F.sum("size").alias("centrality"),
    )
    buckets_by_id = materialize(buckets_by_id.join(signatures, "id"))

    members = buckets_by_id.selectExpr(
        "id", "signature AS item", "centrality", "inline(buckets)"
    )
    n_blocks = ceil(col("size") * index.length * SYMBOL_DTYPE.itemsize / block_bytes)
    members = members.withColumn("blocks", n_blocks)
    links = link_members(members, index.matcher, block_bytes, whole_crowds)
    return HammingLinks(links, buckets_by_id.select("id", "centrality"))
