"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. The first scan computes each document's b-bit MinHash signature (Li and König, 2010) and a
   fingerprint of its shingle set. Documents with identical sets are collapsed into one.
2. :mod:`stationwx.llm.hamming` joins the signatures into *candidate groups*.
3. A second scan fetches the full sets of the few documents that have candidates, and only edges
   verified against those sets are kept.

There are no false positives. A false negative occurs only if a pair's signatures fall outside the
Hamming radius by chance. With the default index, that affects four pairs in a million at similarity
0.8, and fewer above it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, min_by, struct

from stationwx.functions.quoting import ident
from stationwx.llm.hamming import SYMBOL_DTYPE, MultiIndex, hamming_join
from stationwx.llm.linking import link_members
from stationwx.llm.ragged import RaggedArray
from stationwx.llm.tasks import (
    add_computed_columns,
    broadcast_if_small,
    unused_column_name,
    text_or_empty,
)
from stationwx.llm.words import (
    SPLIT_ON_WHITESPACE,
    Words,
    mix64,
    generate_seeds,
    shingles,
)
from stationwx.operators.components import connected_components
from stationwx.operators.lookup import join_lookup
from stationwx.sources.workspace import materialize, materialize_with_counts

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

# Up to this many candidates, direct comparison is faster than an inverted index lookup.
_INDEX_THRESHOLD = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    index: MultiIndex = MultiIndex(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms
    a single shingle. Null or blank texts have no shingles and never match. Texts are read in full
    regardless of length. Rows with the same key are one document, which combines the matches of all
    its texts. Rows with a null key never match, have a null component and are kept. Other columns
    are ignored, and empty input produces empty output.

    Args:
        index: Hamming index. A lower ``percent`` needs a larger radius relative to the signature.
        block_bytes: How many bytes of one candidate group a task compares at a time.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum key in
        the connected component) and ``kept`` (true if that is the row's own key).
    """

    def build_shingle_sets(texts: pa.Array) -> RaggedArray:
        return shingles(
            Words.of(texts, SPLIT_ON_WHITESPACE).hashes(), shingle_words
        ).distinct()

    def sketch_texts(texts: pa.Array) -> list:
        sets = build_shingle_sets(texts)
        return [
            sets.lengths,
            *map(
                _to_binary_array,
                (_compute_fingerprints(sets), minhash(sets, index.length)),
            ),
        ]

    def list_shingles(texts: pa.Array) -> list:
        return [build_shingle_sets(texts).to_binary()]

    texts = docs.select(
        col(ident(key)).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    sketches = materialize(
        add_computed_columns(texts, col("text"), sketch_texts, _SKETCH_SCHEMA).drop(
            "text"
        )
    )
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    unique_sketches = valid_sketches.groupBy("fingerprint", "n_shingles", "signature")
    unique_sketches = materialize(
        unique_sketches.agg(F.min("id").alias("id"), F.max("id").alias("last"))
    )

    candidates = hamming_join(unique_sketches, index, block_bytes, whole_crowds=True)
    groups = _assign_candidate_groups(
        candidates.links, candidates.centrality, unique_sketches, block_bytes
    )
    members = texts.join(broadcast_if_small(groups), "id").distinct()
    members = add_computed_columns(
        members, col("text"), list_shingles, "item binary"
    ).drop("text")
    members = materialize(members.where("length(item) > 0"))
    verified_edges = link_members(
        members, partial(_jaccard_matcher, percent), block_bytes
    )

    canonical_ids = unique_sketches.where("last > id").selectExpr(
        "fingerprint", "id AS root"
    )
    exact_matches = join_lookup(
        valid_sketches.drop("signature"), canonical_ids, ["fingerprint"], "inner"
    )
    roots = connected_components(
        verified_edges.union(exact_matches.select("id", "root"))
    ).toDF("id", "root")
    return sketches.join(roots, "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Deduplicate to one row per :func:`find_near_duplicates` cluster, preserving all columns.

    The row with the minimum key is kept, with ties broken by minimum text. Rows with a null key and
    documents without words are all retained.
    """
    clusters = find_near_duplicates(docs, key=key, **options).where(
        "doc_id IS NOT NULL"
    )
    temp_col = unused_column_name(docs, "other")
    key_counts = clusters.groupBy(col("doc_id").alias(temp_col), "kept").count()
    duplicate_keys, counts = materialize_with_counts(
        key_counts.where("NOT kept OR count > 1"), {"repeated": "count_if(kept)"}
    )
    join_condition = col(ident(key)).cast("long") == col(temp_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(temp_col)), join_condition, "left_anti"
    )
    if not counts["repeated"]:
        return unique_docs
    repeated_keys = broadcast_if_small(duplicate_keys.where("kept").select(temp_col))
    repeated_docs = docs.join(repeated_keys, join_condition, "left_semi")
    canonical_row = min_by(
        struct("*"), text_or_empty(options.get("text", "text"))
    ).alias(temp_col)
    return unique_docs.union(
        repeated_docs.groupBy(ident(key)).agg(canonical_row).select(f"{temp_col}.*")
    )


def minhash(sets: RaggedArray, num_perm: int) -> np.ndarray:
    """Compute each set's MinHash signature, with one 16-bit value per permutation."""
    hashes = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(sets.lengths)
    min_hashes = np.zeros((num_perm, len(sets)), np.uint64)
    for i, multiplier in enumerate(
        generate_seeds(num_perm).astype(np.uint32) | np.uint32(1)
    ):
        min_hashes[i, non_empty] = np.minimum.reduceat(
            hashes * multiplier, sets.offsets[non_empty]
        )
    return mix64(min_hashes.T).astype(SYMBOL_DTYPE)


def _compute_fingerprints(sets: RaggedArray) -> np.ndarray:
    return np.stack([sets.sums(sets.values), sets.sums(mix64(sets.values))], axis=1)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def _assign_candidate_groups(
    edges: DataFrame,
    centrality: DataFrame,
    unique_sketches: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Return each linked ``id`` with its ``group`` and the number of ``blocks`` the group needs."""
    roots = connected_components(edges)
    groups = roots.selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    ).distinct()
    sizes = unique_sketches.groupBy("id").agg(
        F.sum(8 * col("n_shingles")).alias("bytes")
    )
    members = materialize(groups.join(centrality.distinct(), "id").join(sizes, "id"))
    block_counts = members.groupBy("group").agg(
        ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    return materialize(join_lookup(members, block_counts, ["group"]).drop("bytes"))


def _jaccard_matcher(
    percent: int, items: RaggedArray
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard matcher that first prunes candidates using cheap overlap bounds."""
    sets = RaggedArray(items.values.view(np.uint64), items.offsets // 8)
    _, codes, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = RaggedArray(codes, sets.offsets).where(doc_freqs[codes] > 1)
    sizes = sets.lengths
    max_overlap = shared.lengths
    in_query = np.zeros(len(doc_freqs), bool)

    def required_overlap(row: int, candidates: np.ndarray) -> np.ndarray:
        return -(-percent * (sizes[row] + sizes[candidates]) // (100 + percent))

    @cache
    def get_inverted_index() -> RaggedArray:
        order = np.argsort(shared.values)
        return RaggedArray.from_owners(
            shared.owners()[order], shared.values[order], len(doc_freqs)
        )

    def find_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        query = shared[row]
        candidates = candidates[
            np.minimum(len(query), max_overlap[candidates])
            >= required_overlap(row, candidates)
        ]
        if len(candidates) > _INDEX_THRESHOLD:
            # Bound the overlap: count rare shingles exactly and assume all frequent ones match.
            rare = query[doc_freqs[query] <= len(candidates) // 4]
            rare_overlap = np.bincount(
                get_inverted_index().take(rare).values, minlength=len(sizes)
            )[candidates]
            candidates = candidates[
                rare_overlap + len(query) - len(rare)
                >= required_overlap(row, candidates)
            ]
        if not len(candidates):
            return candidates
        candidate_sets = shared.take(candidates)
        in_query[query] = True
        overlap = candidate_sets.sums(in_query[candidate_sets.values], np.int64)
        in_query[query] = False
        return candidates[overlap >= required_overlap(row, candidates)]

    return find_similar
