"""Exact top-k inner-product search over a table of any size.

Rows are hash-partitioned into shards of bounded size, each indexed by a ball tree. Query blocks
search the shards in waves that grow fourfold. After each wave, a query's k-th score becomes its
threshold for the next wave, whose shards prune from the root and return only rows that meet it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, transform, when, xxhash64

from stationwx.functions.quoting import ident
from stationwx.llm.ball_tree import NO_SCORE, BallTree
from stationwx.llm.tasks import arrow_schema, record_batch
from stationwx.sources.sinks import materialize_as_parquet

_TREES_SCHEMA = "shard long, tree binary"
_RESULTS_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 4

# The inner product of two vectors fits in a long if their squared norms are below this.
_MAX_SQUARED_NORM = 9.2e18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if non-finite or out of long range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    shard_size: int = 16_384,
    block_size: int = 1024,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product, excluding rows with the query's key.

    Both tables need an integer key and an integer vector; other columns are ignored. Ties go to the
    smaller key, and a query has fewer than ``k`` results only if there are fewer eligible rows.
    Shorter vectors, including empty ones, are zero-padded. A row is skipped if its key, its vector
    or a component is null, or if a score could overflow a long. Duplicate rows are separate results,
    while queries are deduplicated by key, keeping the minimum vector. Either table may be empty.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = _filter_valid_vectors(rows, key, vector)
    queries = (
        _filter_valid_vectors(queries, key, vector)
        .groupBy("key")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize_as_parquet(queries, "queries")
    num_shards = max(1, -(-rows.count() // shard_size))
    num_blocks = max(1, -(-queries.count() // block_size))
    trees = materialize_as_parquet(_build_trees(rows, num_shards, leaf_size), "trees")
    queries = queries.withColumn("block", pmod(xxhash64("key"), lit(num_blocks)))

    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    top_k = None
    wave_queries = queries.withColumn("floor", lit(NO_SCORE))
    next_shard = 0
    while next_shard < num_shards:
        wave = range(next_shard, min(num_shards, _WAVE_GROWTH * next_shard + 1))
        candidates = _search_wave(trees, wave, wave_queries, num_blocks, k)
        if top_k is not None:
            candidates = candidates.unionByName(top_k.drop("rank"))
        ranked = candidates.selectExpr("query_id", rank, "vec_id", "score")
        top_k = materialize_as_parquet(ranked.where(f"rank <= {k}"), "best")
        next_shard = wave.stop
        thresholds = top_k.where(f"rank = {k}").selectExpr(
            "query_id AS key", "score AS floor"
        )
        wave_queries = queries.join(thresholds, "key", "left")
    return top_k


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected = df.selectExpr(
        f"CAST({ident(key)} AS LONG) AS key",
        f"CAST({ident(vector)} AS ARRAY<LONG>) AS vector",
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    return projected.where(f"key IS NOT NULL AND {squared_norm} < {_MAX_SQUARED_NORM}")


def _build_trees(rows: DataFrame, num_shards: int, leaf_size: int) -> DataFrame:
    schema = arrow_schema(_TREES_SCHEMA)

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = BallTree.build(
            shard["key"].to_numpy(), _to_padded_matrix(shard["vector"]), leaf_size
        )
        return pa.table(record_batch([[shard["shard"][0]], [tree.to_bytes()]], schema))

    sharded = rows.withColumn("shard", pmod(xxhash64("key", "vector"), lit(num_shards)))
    return sharded.groupBy("shard").applyInArrow(build_tree, _TREES_SCHEMA)


def _search_wave(
    trees: DataFrame, wave: range, queries: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Run every query block against the tree of every shard in ``wave``."""
    schema = arrow_schema(_RESULTS_SCHEMA)

    def search_tree(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        tree = BallTree.from_bytes(shard["tree"][0].as_py())
        keys = block["key"].to_numpy()
        thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
        top_k = tree.search(
            keys,
            _to_padded_matrix(block["vector"], tree.vectors.shape[1]),
            thresholds,
            k,
        )
        hits = np.nonzero(top_k.scores != NO_SCORE)
        return pa.table(
            record_batch([keys[hits[0]], top_k.keys[hits], top_k.scores[hits]], schema)
        )

    wave_trees = trees.where(col("shard").between(wave[0], wave[-1]))
    wave_trees = wave_trees.selectExpr(
        "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
    )
    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence({wave[0]}L, {wave[-1]}L)) AS shard"
    )
    cogrouped = wave_trees.groupBy("shard", "block").cogroup(
        replicated_queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search_tree, _RESULTS_SCHEMA)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Components beyond ``width`` are truncated, since they would only be multiplied by zeros.
    """
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
