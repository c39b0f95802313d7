"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationwx.operators.columns import unpivot, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.sinks import write_parquet
from stationwx.sources.workspace import materialize, create_temp_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots get no row.

    Each iteration links neighbours to the minimum node in their neighbourhood. Even long chains
    converge quickly, the edge count never grows, and no component is collected into one task.

    Args:
        input_edges: Two columns of the same type, holding the endpoints of each edge.
    """
    endpoints = input_edges.toDF("a", "b").where("a != b")
    edges = materialize(
        endpoints.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while not _is_star_forest(edges):
        # Parquet resets Spark's size estimate, which every join squares. A checkpoint would not.
        temp_dir = create_temp_folder(input_edges.sparkSession, "components")
        edges = write_parquet(_small_star(_large_star(edges)), f"{temp_dir}/edges")
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return unpivot(
        edges,
        [],
        [{"node": "node", "other": "other"}, {"node": "other", "other": "node"}],
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = summarize(edges, ["node"], {"least": "least(node, min(other))"})
    return join_lookup(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return materialize(
        larger_neighbours.selectExpr("other AS node", "least AS other").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    relinked_edges = _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
    return relinked_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    aggregates = {"unsettled": "count(1) > 1 AND bool_or(other < node)"}
    return (
        summarize(_symmetrize_edges(edges), ["node"], aggregates)
        .where("unsettled")
        .isEmpty()
    )
