"""Link similar members within groups of any size, without enumerating all pairs.

Instead of every similar pair, a task emits one edge per member, to the root of its connected
component. This preserves connectivity and skips comparisons between already connected members.

A group too large for one task is hash-partitioned into blocks, and its most central member, the
*pivot*, is replicated to every block. In a dense cluster of duplicates, nearly every member connects
to the pivot within its own block, and is therefore connected across all blocks. Only the remaining
*unmatched* members are then compared with the other blocks, in tiles of bounded size. This is the
only superlinear step: its cost is the group size times the number of unmatched members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, length, lit, max_by, struct

from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import Batches, broadcast_if_small
from stationwx.sources.workspace import materialize, materialize_with_counts

# Given a tile's items, returns a function that filters candidate rows by similarity to a query row.
Matcher = Callable[[RaggedArray], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "block", "turn")
_MEMBER_COLUMNS = ("id", "item", "blocks")
_LINKED_SCHEMA = (
    "group long, block long, id long, item binary, blocks long, root long, role int"
)

# Larger second-pass tiles reduce how many times each member is replicated.
_BLOCKS_PER_TILE = 8

# Roles in a tile: regular member, member connected to the pivot, unmatched probe from any block.
_OPEN, _SETTLED, _VISITOR = 0, 1, 2


def link_members(
    members: DataFrame, matcher: Matcher, block_bytes: int, whole_crowds: bool = False
) -> DataFrame:
    """Return ``(id, root)`` edges with the same connectivity as all similar pairs within groups.

    Args:
        members: Has columns ``group``; ``id``; ``item``, the bytes to compare; ``centrality``,
            higher for members likely to have many matches; and ``blocks``, the group's total item
            size divided by ``block_bytes``, rounded up. This DataFrame is scanned twice.
        whole_crowds: If most of a block connects to the pivot, link the rest to it unconditionally.
            This adds false positives, which are harmless if a stricter check follows.
    """
    bucketed = members.selectExpr(
        "group",
        "pmod(xxhash64(id, item), blocks) AS block",
        *_MEMBER_COLUMNS,
        f"{_OPEN} AS role",
    )
    most_central = max_by(struct(*_MEMBER_COLUMNS), struct("centrality", "id")).alias(
        "pivot"
    )
    pivots = members.where("blocks > 1").groupBy("group").agg(most_central)
    pivots = _replicate_to_blocks(pivots.select("group", "pivot.*"), _SETTLED)
    tiles = bucketed.unionByName(pivots).withColumn("turn", lit(0))
    linked, counts = materialize_with_counts(
        _link_tiles(tiles, matcher, first_pass=True, whole_crowds=whole_crowds),
        {"strays": f"count_if(blocks > 1 AND role = {_OPEN})"},
    )
    edges = linked.select("id", "root")
    if counts["strays"]:
        tiles = _build_unmatched_tiles(
            linked.where("blocks > 1").drop("root"), block_bytes
        )
        edges = edges.union(
            _link_tiles(tiles, matcher, first_pass=False).select("id", "root")
        )
    return edges.where("id != root")


def _replicate_to_blocks(members: DataFrame, role: int) -> DataFrame:
    block_ids = expr("explode(sequence(0L, blocks - 1))")
    return members.withColumn("block", block_ids).withColumn("role", lit(role))


def _build_unmatched_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing size-bounded chunks of unmatched members with their whole group."""
    num_chunks = ceil(F.sum(length("item")) / (_BLOCKS_PER_TILE * block_bytes)).alias(
        "turns"
    )
    chunk_counts = materialize(
        members.where(f"role = {_OPEN}").groupBy("group").agg(num_chunks)
    )
    members = members.join(broadcast_if_small(chunk_counts), "group")
    members = members.withColumn("blocks", ceil(col("blocks") / _BLOCKS_PER_TILE))
    members = members.withColumn("block", expr("pmod(xxhash64(id, item), blocks)"))
    candidates = members.withColumn("turn", expr("explode(sequence(0L, turns - 1))"))
    unmatched = members.where(f"role = {_OPEN}")
    unmatched = unmatched.withColumn("turn", expr("pmod(xxhash64(item, id), turns)"))
    return candidates.unionByName(_replicate_to_blocks(unmatched, _VISITOR)).drop(
        "turns"
    )


def _link_tiles(
    tiles: DataFrame, matcher: Matcher, first_pass: bool, whole_crowds: bool = False
) -> DataFrame:
    """Return the linked members, plus all members of multi-block groups on the first pass."""

    def link_similar(batches: Batches) -> Batches:
        for batch, bounds in _rebatch_by_tile(batches):
            ids = batch["id"].to_numpy()
            roles = batch["role"].to_numpy()
            items = RaggedArray.from_binary(batch["item"])
            roots = np.arange(len(ids))
            for start, end in pairwise(bounds):
                find_similar = matcher(items.slice(start, end))
                tile_roles = roles[start:end]
                is_seed = tile_roles == _SETTLED
                is_probe = tile_roles == (_OPEN if first_pass else _VISITOR)
                tile_roots = _find_component_roots(find_similar, is_seed, is_probe)
                if (
                    whole_crowds
                    and is_seed.any()
                    and np.mean(tile_roots == tile_roots[is_seed][0]) > 0.5
                ):
                    tile_roots[:] = tile_roots[is_seed][0]
                roots[start:end] = start + tile_roots
            has_pivot = np.isin(roots, roots[roles == _SETTLED])
            carry_forward = (batch["blocks"].to_numpy() > 1) & first_pass
            columns = {
                **{name: batch[name] for name in ("group", "block", "id")},
                "item": batch["item"].take(
                    pa.array(np.arange(len(ids)), mask=~carry_forward)
                ),
                "blocks": batch["blocks"],
                "root": ids[roots],
                "role": np.where(has_pivot, _SETTLED, _OPEN).astype(np.int32),
            }
            yield pa.record_batch(columns).filter(carry_forward | (ids != ids[roots]))

    tiles = tiles.repartition(*_TILE_KEYS)
    if not first_pass:
        # Deduplicate: a probe that is also a candidate would appear to share all of its content.
        tiles = tiles.groupBy(*_TILE_KEYS, *_MEMBER_COLUMNS).agg(
            F.max("role").alias("role")
        )
    sorted_tiles = tiles.sortWithinPartitions(*_TILE_KEYS, "id")
    return sorted_tiles.mapInArrow(link_similar, _LINKED_SCHEMA)


def _rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, each with its tile offsets."""
    buffered = []
    for incoming in batches:
        batch = pa.concat_batches([*buffered, incoming])
        keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        buffered = [batch[starts[-1] :]]
        if starts[-1]:
            yield batch[: starts[-1]], starts
    for batch in buffered:
        yield batch, np.array([0, batch.num_rows])


def _find_component_roots(
    find_similar: Callable[[int, np.ndarray], np.ndarray],
    is_seed: np.ndarray,
    is_probe: np.ndarray,
) -> np.ndarray:
    """Return the root index of each row's connected component within a tile.

    Seed rows start out in the same component. Two rows are compared only if at least one is a probe.
    """
    roots = np.arange(len(is_seed))
    seeds, unvisited = roots[is_seed], roots[~is_seed]
    roots[seeds], frontier = seeds[:1], seeds.tolist()
    if len(seeds) > 1:
        # Query from the unmatched row so the matcher can prune by that row's rare features.
        frontier = [
            row
            for row in unvisited[is_probe[unvisited]]
            if len(find_similar(row, seeds))
        ]
        roots[frontier] = seeds[0]
        unvisited = unvisited[roots[unvisited] == unvisited]
    while len(unvisited):
        if not frontier:
            frontier, unvisited = [unvisited[0]], unvisited[1:]
        row = frontier.pop()
        candidates = unvisited if is_probe[row] else unvisited[is_probe[unvisited]]
        if len(candidates) and len(matches := find_similar(row, candidates)):
            roots[matches] = roots[row]
            frontier += matches.tolist()
            unvisited = unvisited[roots[unvisited] == unvisited]
    return roots
