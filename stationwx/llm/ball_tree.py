"""Exact maximum inner product search within one shard, using a ball tree (Ram and Gray, 2012).

For a query ``q``, the score of any vector within radius ``r`` of centre ``c`` is at most
``q·c + r|q|``. Nodes are visited best-first by this upper bound, and a node is pruned for a query
once the query's k-th best score exceeds it.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max

# Every partial sum of a dot product is exact in float64 while the product of the norms is below this.
_EXACT_DOUBLE_LIMIT = 2.0**52
# Bounds are computed in floating point, so pad them by far more than the possible rounding error.
_SAFETY_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree.

    Node ``n`` covers the row range ``spans[n]``. Its children are ``children[n]`` and
    ``children[n] + 1``.
    """

    keys: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree by repeated median splits along the axis between two distant pivots."""
        points = vectors.astype(float)
        order = np.arange(len(keys))
        spans = [(0, len(keys))]
        children = []
        centres = []
        radii = []
        for start, end in spans:
            node_points = points[order[start:end]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _SAFETY_MARGIN)
                + _SAFETY_MARGIN * np.linalg.norm(centres[-1])
            )
            children.append(len(spans) if end - start > leaf_size else 0)
            if children[-1]:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ (pivot_a - pivot_b))
                ]
                spans += (start, (start + end) // 2), ((start + end) // 2, end)
        return cls(
            keys[order],
            vectors[order],
            *map(np.array, (spans, children, centres, radii)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-1 - int(np.abs(self.vectors).max(initial=0)))
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self) | {"vectors": self.vectors.astype(min_dtype)})
        return buffer.getvalue()

    def search(
        self,
        query_keys: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> TopKResults:
        """Return each query's top-k rows that meet its minimum score, excluding self-matches.

        Queries traverse the tree as a batch, so each leaf is scored with one matrix multiplication.
        """
        top_k = TopKResults(min_scores, k)
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        norm_bound = np.linalg.norm(self.centres[0]) + self.radii[0]
        exact_queries = (
            points if norms.max() * norm_bound < _EXACT_DOUBLE_LIMIT else queries
        )

        def make_heap_entry(node: int, active: np.ndarray) -> tuple:
            bounds = (
                points[active] @ self.centres[node] + norms[active] * self.radii[node]
            )
            return -bounds.max(), node, active, bounds

        heap = [make_heap_entry(0, np.arange(len(queries)))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.floors[active]]
            if not len(active):
                continue
            if child := self.children[node]:
                heapq.heappush(heap, make_heap_entry(child, active))
                heapq.heappush(heap, make_heap_entry(child + 1, active))
                continue
            rows = slice(*self.spans[node])
            scores = (
                exact_queries[active] @ self.vectors[rows].astype(exact_queries.dtype).T
            ).astype(np.int64)
            scores[query_keys[active, None] == self.keys[rows]] = NO_SCORE
            top_k.offer(active, self.keys[rows], scores)
        return top_k


class TopKResults:
    """Running top-k keys and scores per query, best first. Empty slots hold ``NO_SCORE``.

    Attributes:
        floors: Minimum score a candidate needs to enter each query's top k.
        scored: Number of inner products computed.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = np.maximum(min_scores, NO_SCORE + 1)
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.keys = np.zeros((len(min_scores), k), np.int64)
        self.scored = 0

    def offer(
        self, query_idx: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> None:
        self.scored += scores.size
        is_candidate = scores >= self.floors[query_idx, None]
        has_candidate = is_candidate.any(axis=1)
        query_idx = query_idx[has_candidate]
        new_scores = np.where(is_candidate, scores, NO_SCORE)[has_candidate]
        all_scores = np.hstack([self.scores[query_idx], new_scores])
        all_keys = np.hstack(
            [self.keys[query_idx], np.broadcast_to(keys, new_scores.shape)]
        )
        top_idx = np.lexsort((all_keys, -all_scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(all_scores, top_idx, axis=1)
        self.keys[query_idx] = np.take_along_axis(all_keys, top_idx, axis=1)
        self.floors[query_idx] = np.maximum(
            self.floors[query_idx], self.scores[query_idx, -1]
        )
