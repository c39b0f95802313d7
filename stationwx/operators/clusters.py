"""Deterministic k-means for a small number of clusters."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.functions.quoting import double, ident, idents
from stationwx.operators.columns import derive, summarize
from stationwx.operators.ordering import number_rows
from stationwx.sources.workspace import materialize

Centers = list[tuple[float, ...]]

# Once no center moves further than this, a point's distance to its assigned center exceeds the
# distance to its nearest center by at most twice this value.
_CONVERGENCE_TOLERANCE = 4e-7


def kmeans(
    df: DataFrame, center_columns: Mapping[str, str], k: int, tiebreak: str
) -> DataFrame:
    """Add ``cluster_no`` and the cluster's center to each row.

    For reproducibility, centers are initialized from equal-sized buckets along the first feature
    rather than at random. Lloyd's algorithm then runs to convergence. Each iteration is one
    aggregation that returns ``k`` rows. Clusters are never empty and are numbered in center order.

    Args:
        center_columns: Maps each feature column, which must not be null, to the output column for
            its center coordinate.
        tiebreak: A unique column used to break ties.
    """
    features = list(center_columns)
    points = materialize(df)
    centers = sorted(
        map(tuple, points.select(*features).distinct().limit(k + 1).collect())
    )
    means = centers = centers or [(0.0,) * len(features)]
    if len(centers) > k:
        centers, means = _run_lloyd_iterations(
            points, features, _init_centers(points, features, k, tiebreak)
        )
    coordinates = {
        name: f"array({', '.join(double(center[i]) for center in means)})[cluster_no]"
        for i, name in enumerate(center_columns.values())
    }
    return derive(
        derive(points, {"cluster_no": _nearest_center(features, centers)}), coordinates
    )


def _init_centers(
    points: DataFrame, features: list[str], k: int, tiebreak: str
) -> Centers:
    """Return the means of ``k`` near-equal buckets, with larger buckets first as in ``ntile``."""
    bucket_size, remainder = divmod(points.count(), k)
    bucket_expr = f"greatest((_rank - 1) DIV {bucket_size + 1}, (_rank - 1 - {remainder}) DIV {bucket_size})"
    ranked = number_rows(points, [ident(features[0]), ident(tiebreak)], "_rank")
    return _compute_cluster_means(ranked, features, bucket_expr)


def _run_lloyd_iterations(
    points: DataFrame, features: list[str], centers: Centers
) -> tuple[Centers, Centers]:
    """Return the centers used for the final assignment, and the resulting cluster means.

    Every iteration lowers the sum of squared distances, so no assignment repeats and the loop ends.
    """
    while True:
        means = _compute_cluster_means(
            points, features, _nearest_center(features, centers)
        )
        # Floating-point error in very large sums can by itself exceed the convergence tolerance.
        epsilon = 1e-12 * max(
            abs(coordinate) for center in centers for coordinate in center
        )
        if (
            len(means) == len(centers)
            and max(map(math.dist, means, centers)) <= _CONVERGENCE_TOLERANCE + epsilon
        ):
            return centers, means
        while len(means) < len(centers):
            farthest = f"max(struct(array_min({_squared_distances(features, means)}), {idents(features)}))"
            means.append(tuple(points.selectExpr(farthest).first()[0][1:]))
        centers = sorted(means)
        if not all(
            math.isfinite(coordinate) for center in centers for coordinate in center
        ):
            raise ValueError("Only finite points can be clustered")


def _compute_cluster_means(
    points: DataFrame, features: Sequence[str], cluster_expr: str
) -> Centers:
    averages = {feature: f"avg({ident(feature)})" for feature in features}
    means = summarize(
        derive(points, {"_cluster": cluster_expr}), ["_cluster"], averages
    )
    return sorted(map(tuple, means.drop("_cluster").collect()))


def _squared_distances(features: Sequence[str], centers: Centers) -> str:
    distances = (
        " + ".join(
            f"pow({ident(f)} - {double(c)}, 2)" for f, c in zip(features, center)
        )
        for center in centers
    )
    return f"array({', '.join(distances)})"


def _nearest_center(features: Sequence[str], centers: Centers) -> str:
    distances = _squared_distances(features, centers)
    return f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"
