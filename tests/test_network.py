"""Tests for cross-station analyses that cannot be validated with a single SQL query."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stationwx.operators import network
from stationwx.operators.components import connected_components
from stationwx.queries import network as queries
from tests.compare import assert_same_rows, collect_records, run_sql


def generate_area_tables(spark, stations, hours):
    """Generate observations and stations with a shared temperature signal and per-station offsets."""
    observations = spark.range(stations * hours).selectExpr(
        "id AS obs_id",
        f"string(id % {stations}) AS station",
        f"timestamp_seconds(id DIV {stations} * 3600) AS datetime_utc",
        f"9 * sin(id DIV {stations} / 4) + id % {stations} / 10 + sin(id * id) / 5 AS temperature",
        *(f"double(NULL) AS {measure}" for measure in ("rh", "dew", "wind_speed")),
    )
    stations_df = spark.range(stations).selectExpr(
        "id AS station_id", "string(id) AS station", "1L AS area_id"
    )
    return observations, stations_df


def principal_components(observations, stations):
    valid = observations[observations.temperature.between(-40, 40)].merge(
        stations, on="station"
    )
    valid = valid.assign(hour=valid.datetime_utc.dt.floor("h"))
    for area_id, area_pdf in valid.groupby("area_id"):
        pivoted = (
            area_pdf.pivot_table("temperature", "hour", "station")
            .dropna(axis=1, thresh=24)
            .dropna()
        )
        if pivoted.shape[0] >= 24 and pivoted.shape[1] >= 2:
            eigenvalues = np.linalg.eigvalsh(pivoted.cov())[::-1]
            for component, eigenvalue in enumerate(eigenvalues, 1):
                yield {
                    "area_id": int(area_id),
                    "component": component,
                    "station_count": pivoted.shape[1],
                    "complete_hours": pivoted.shape[0],
                    "explained_variance": eigenvalue,
                    "variance_share": eigenvalue / eigenvalues.sum(),
                }


def assert_good_clusters(clustered_df):
    pdf = clustered_df.toArrow().to_pandas().sort_values(["mean_anomaly", "station"])
    points = pdf[["mean_anomaly", "anomaly_stddev"]].to_numpy()
    centroids = pdf.groupby("cluster_no")[["mean_anomaly", "anomaly_stddev"]].mean()
    assert list(centroids.index) == list(range(min(3, len(np.unique(points, axis=0)))))
    assert centroids.to_numpy().tolist() == sorted(centroids.to_numpy().tolist())
    assigned_centroids = centroids.to_numpy()[pdf.cluster_no]
    assert pdf[["center_mean", "center_stddev"]].to_numpy() == pytest.approx(
        assigned_centroids
    )
    min_distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2).min(
        axis=1
    )
    assert np.linalg.norm(points - assigned_centroids, axis=1) == pytest.approx(
        min_distances, abs=1e-6
    )
    initial_clusters = [chunk for chunk in np.array_split(points, 3) if len(chunk)]
    assert (min_distances**2).sum() <= sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum() for chunk in initial_clusters
    ) + 1e-6


@pytest.fixture(params=["larger sample", "awkward"])
def tables(request, awkward_tables):
    larger_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return awkward_tables if request.param == "awkward" else larger_sample_dir


def test_principal_components_match_numpy(spark, tables):
    input_pdfs = (
        pd.read_parquet(f"{tables}/{name}.parquet")
        for name in ("observations", "stations")
    )
    expected = list(principal_components(*input_pdfs))
    assert expected
    assert_same_rows(queries.area_principal_components(spark, tables), expected)


def test_pca_and_similarity_with_more_stations_than_hours(spark):
    area_tables = generate_area_tables(spark, stations=80, hours=40)
    observations, stations = (df.toArrow() for df in area_tables)
    expected = principal_components(observations.to_pandas(), stations.to_pandas())
    assert_same_rows(network.area_principal_components(*area_tables), expected)
    expected_pairs = run_sql(
        queries.STATION_SIMILARITY_SQL, observations=observations, stations=stations
    )
    assert expected_pairs.num_rows == 80 * 79 / 2
    assert_same_rows(network.station_similarity(*area_tables), expected_pairs)


def test_climate_clusters_are_valid_and_scores_match_sql(spark, tables):
    clustered_df = queries.station_climate_clusters(spark, tables)
    scores = run_sql(queries.MICROCLIMATE_SCORES_SQL, tables).select(
        clustered_df.columns[:3]
    )
    assert_same_rows(clustered_df.select(*scores.column_names), scores)
    assert_good_clusters(clustered_df)


@pytest.mark.parametrize(
    "anomalies",
    [
        [1.0],
        [1.0, 1.0, 2.0, 2.0],
        [0.0] * 20 + [1.0, 2.0, 50.0],
        [x**3 / 900 for x in range(40)],
    ],
    ids=["one point", "two distinct", "runs that coincide", "slow to settle"],
)
def test_clusters_are_non_empty_and_deterministic(spark, anomalies):
    names = [f"s{i}" for i in range(len(anomalies))]
    scores = pa.table(
        {
            "station": names,
            "mean_anomaly": anomalies,
            "anomaly_stddev": [1.0] * len(names),
        }
    )
    clustered_df = network.climate_clusters(spark.createDataFrame(scores))
    assert_good_clusters(clustered_df)
    assert_same_rows(
        clustered_df, network.climate_clusters(spark.createDataFrame(scores[::-1]))
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    expected_roots = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys(range(501, 901), 500),
    }
    assert_same_rows(
        components_df,
        [{"node": node, "root": root} for node, root in expected_roots.items()],
    )


def test_neighbour_regression_imputes_held_out_temperatures(spark):
    observations, stations = generate_area_tables(spark, stations=4, hours=200)
    is_held_out = "station = '3' AND obs_id >= 600"
    masked_df = observations.selectExpr(
        "station",
        "datetime_utc",
        f"if({is_held_out}, NULL, temperature) AS temperature",
    )
    expected = {
        row["datetime_utc"]: row["temperature"]
        for row in collect_records(observations.where(is_held_out))
    }
    imputed = collect_records(network.neighbour_regression_fill(masked_df, stations))
    assert {
        row["datetime_utc"]: row["temperature"] for row in imputed
    } == pytest.approx(expected, abs=0.5)
