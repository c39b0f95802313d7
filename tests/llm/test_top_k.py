from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stationwx.llm.ball_tree import NO_SCORE, BallTree
from stationwx.llm.top_k import quantize, search_top_k
from tests.compare import assert_same_rows
from tests.llm.made_up import table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list, queries: list, k: int) -> list[dict]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += (
            {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -neg_score}
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return results


@pytest.mark.parametrize("shard_size", [30, 10_000])
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, shard_size):
    vectors = (
        np.random.default_rng(0).integers(-3, 4, (400, 4)).tolist()
        + [[2, 2, 2, 2]] * 200
    )
    rows = list(enumerate(vectors, -100))
    queries = [*rows[::17], (9999, [0, 0, 0, 0])]
    tables = (table(spark, records, VECTOR_SCHEMA) for records in (rows, queries))
    result = search_top_k(*tables, 7, shard_size=shard_size, block_size=10, leaf_size=4)
    assert_same_rows(result, brute_force_top_k(rows, queries, 7))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [-5]),
        (4, [3_000_000_001, 1, 1]),
        (5, [3_000_000_003, 2]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None]), (8, [2**62, 1])]
    df = table(spark, [*valid_rows, valid_rows[0], *invalid_rows], VECTOR_SCHEMA)
    df = df.withColumns({name: lit("other") for name in ("key", "score", "shard")})
    result = search_top_k(df, df, 20, shard_size=2)
    assert_same_rows(
        result, brute_force_top_k([*valid_rows, valid_rows[0]], valid_rows, 20)
    )


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    vector = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = table(spark, [(vector,)], "embedding array<float>")
    assert df.select(quantize(col("embedding"), 64)).first()[0] == [32, -1, *[None] * 4]


def test_bounds_and_shared_thresholds_prune_most_dot_products():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-500, 500, (40, 8)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4000, 8)
    )
    tree = BallTree.from_bytes(BallTree.build(np.arange(4000), vectors, 16).to_bytes())
    queries = np.arange(3), vectors[:3]
    baseline = tree.search(*queries, np.full(3, NO_SCORE), 5)
    with_threshold = tree.search(*queries, 2 * baseline.scores[:, 0], 5)
    assert with_threshold.scored < baseline.scored < 0.2 * 3 * 4000
