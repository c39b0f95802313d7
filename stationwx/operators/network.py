"""Similarity, anomaly detection and regression imputation across neighbouring stations.

Every comparison starts from :func:`compute_hourly_means`, which reduces each station to one row
per hour regardless of its reporting frequency.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stationwx.config import SLOW_VARYING_MEASURES, STATION, TIME
from stationwx.functions.quoting import double, ident, string
from stationwx.functions.times import HOUR, epoch_hour
from stationwx.operators.blocks import FRAME_UNBOUNDED
from stationwx.operators.bounds import apply_bounds
from stationwx.operators.clusters import kmeans
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.components import connected_components
from stationwx.operators.lookup import join_lookup
from stationwx.operators.pairs import pair_statistics
from stationwx.sources.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_HOURS = 24

_PEARSON = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
_PAIR_STATISTICS = {
    "shared_hours": "count(1)",
    "correlation": f"if(least(max(a) - min(a), max(b) - min(b)) < 1e-9D, NULL, {_PEARSON})",
    "mean_diff": "avg(a - b)",
    "mean_abs_diff": "avg(abs(a - b))",
}


def compute_hourly_means(
    df: DataFrame, stations: DataFrame, measures: Sequence[str] = ("temperature",)
) -> DataFrame:
    """Average in-bounds values per station and epoch ``hour``, for stations with an area."""
    readings = derive(
        apply_bounds(df).where(f"{TIME} IS NOT NULL"), {"hour": epoch_hour(TIME)}
    )
    hourly = summarize(
        readings, [STATION, "hour"], {m: f"avg({ident(m)})" for m in measures}
    )
    station_areas = stations.select(STATION, "station_id", "area_id").where(
        "area_id IS NOT NULL"
    )
    return hourly.join(station_areas, STATION)


def station_similarity(
    df: DataFrame, stations: DataFrame, measures: Sequence[str] = SLOW_VARYING_MEASURES
) -> DataFrame:
    """Compute hourly correlation and differences for neighbours with at least 24 shared hours."""
    return _compare_station_pairs(
        compute_hourly_means(df, stations, measures), measures, _PAIR_STATISTICS
    )


def redundant_station_groups(
    df: DataFrame,
    stations: DataFrame,
    min_correlation: float = 0.95,
    max_difference: float = 0.75,
) -> DataFrame:
    """Group stations into connected components linked by near-identical temperature series."""
    similar_pairs = station_similarity(df, stations, ["temperature"]).where(
        f"round(correlation, 6) >= {double(min_correlation)} "
        f"AND round(mean_abs_diff, 6) <= {double(max_difference)}"
    )
    edges = materialize(similar_pairs.select("station_a", "station_b"))
    components = connected_components(edges).toDF(STATION, "group_name")
    endpoints = edges.selectExpr(f"explode(array(station_a, station_b)) AS {STATION}")
    members = (
        df.select(STATION)
        .distinct()
        .join(summarize(endpoints, [STATION], {"links": "count(1)"}), STATION, "left")
        .join(components, STATION, "left")
    )
    members = derive(members, {"group_name": f"coalesce(group_name, {STATION})"})
    group_sizes = summarize(components, ["group_name"], {"group_size": "count(1) + 1"})
    return join_lookup(members, group_sizes, ["group_name"]).selectExpr(
        STATION,
        "group_name",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(links, 0) AS links",
    )


def microclimate_scores(
    df: DataFrame, stations: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Compute the mean and standard deviation of each station's temperature anomaly.

    The anomaly is relative to the leave-one-out median for the area and hour. That median depends
    only on the three middle values, so one ranking per area and hour covers all its stations and
    avoids a self-join.
    """
    window_spec = "PARTITION BY area_id, hour ORDER BY temperature"
    hourly = derive(
        compute_hourly_means(df, stations).where("temperature IS NOT NULL"),
        {
            "place": f"row_number() OVER ({window_spec})",
            "peers": f"count(1) OVER ({window_spec} {FRAME_UNBOUNDED}) - 1",
        },
    )
    lower_rank = "(peers + 1) DIV 2"
    upper_rank = "peers DIV 2 + 1"
    middle_values = ", ".join(
        f"max(if(place = {lower_rank} + {i}, temperature, NULL)) OVER ({window_spec} {FRAME_UNBOUNDED})"
        for i in range(3)
    )
    hourly = derive(hourly.where("peers >= 2"), {"middle": f"array({middle_values})"})

    def peer_value_at(rank: str) -> str:
        return f"middle[int({rank} - {lower_rank}) + if(place <= {rank}, 1, 0)]"

    anomaly = (
        f"temperature - ({peer_value_at(lower_rank)} + {peer_value_at(upper_rank)}) / 2"
    )
    scores = summarize(
        derive(hourly, {"anomaly": anomaly}),
        [STATION, "area_id"],
        {
            "compared_hours": "count(1)",
            "mean_anomaly": "avg(anomaly)",
            "anomaly_stddev": "stddev_samp(anomaly)",
            "is_microclimate": f"round(abs(avg(anomaly)), 6) >= {double(threshold)}",
        },
    )
    return scores.where(f"compared_hours >= {MIN_HOURS}")


def climate_clusters(scores: DataFrame, k: int = 3) -> DataFrame:
    """Run k-means on :func:`microclimate_scores` output, numbering clusters from cold to warm."""
    centers = {"mean_anomaly": "center_mean", "anomaly_stddev": "center_stddev"}
    return kmeans(scores.select(STATION, *centers), centers, k, tiebreak=STATION)


def area_principal_components(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the eigenvalues of each area's temperature covariance matrix.

    Only hours shared by all included stations are used. Spark aggregates the products, and only
    the final matrix is sent to a single task, as one array per row. The station-by-station and
    hour-by-hour Gram matrices have the same non-zero eigenvalues, so the smaller is used. Its
    dimension never exceeds the number of hours, regardless of the area's station count.
    """
    hourly = compute_hourly_means(df, stations).where("temperature IS NOT NULL")
    with_hour_counts = derive(
        hourly, {"hours": "count(1) OVER (PARTITION BY station_id)"}
    )
    eligible = materialize(
        with_hour_counts.where(f"hours >= {MIN_HOURS}").select(
            "area_id", "station_id", "hour", "temperature"
        )
    )
    area_sizes = summarize(
        eligible, ["area_id"], {"station_count": "count(DISTINCT station_id)"}
    )
    complete = derive(
        join_lookup(
            eligible, area_sizes.where("station_count >= 2"), ["area_id"], "inner"
        ),
        {"present": "count(1) OVER (PARTITION BY area_id, hour)"},
    ).where("present = station_count")
    centered = derive(
        complete,
        {
            "value": "temperature - avg(temperature) OVER (PARTITION BY station_id)",
            "complete_hours": "count(1) OVER (PARTITION BY station_id)",
        },
    ).where(f"complete_hours >= {MIN_HOURS}")
    axes = {
        "member": "if(station_count <= complete_hours, station_id, hour)",
        "position": "if(station_count <= complete_hours, hour, station_id)",
    }
    keys = ["area_id", "station_count", "complete_hours"]
    matrix = pair_statistics(
        derive(centered, axes),
        keys,
        {"entry": "sum(a * b) / (complete_hours - 1)"},
        with_self=True,
    )
    upper_triangle_row = {
        "entries": "sort_array(collect_list(struct(member_b, entry))).entry"
    }
    rows = summarize(matrix, [*keys, "member_a"], upper_triangle_row)
    eigenvalues = rows.groupBy(*keys).applyInArrow(
        _compute_eigenvalues,
        f"{' bigint, '.join(keys)} bigint, eigenvalues array<double>, total double",
    )
    components = derive(
        eigenvalues, {"component": "explode(sequence(1, int(station_count)))"}
    )
    variance = "coalesce(get(eigenvalues, component - 1), 0D)"
    return components.selectExpr(
        "area_id",
        "component",
        "station_count",
        "complete_hours",
        f"{variance} AS explained_variance",
        f"if(total < 1e-9D, NULL, {variance} / total) AS variance_share",
    )


def neighbour_regression_fill(
    df: DataFrame, stations: DataFrame, min_correlation: float = 0.9
) -> DataFrame:
    """Impute null hourly temperatures by linear regression on the most correlated neighbour."""
    hourly = materialize(compute_hourly_means(df, stations))
    aggregates = {
        "shared_hours": "count(1)",
        "correlation": _PAIR_STATISTICS["correlation"],
    }
    for target, donor in ("ab", "ba"):
        aggregates[f"slope_{target}"] = f"regr_slope({target}, {donor})"
        aggregates[f"intercept_{target}"] = f"regr_intercept({target}, {donor})"
    pairs = derive(
        _compare_station_pairs(hourly, ["temperature"], aggregates),
        {"closeness": "round(correlation, 6)"},
    )
    candidates = unpivot(
        pairs.where(f"closeness >= {double(min_correlation)}"),
        ["closeness"],
        [
            {
                STATION: f"station_{target}",
                "donor": f"station_{donor}",
                "slope": f"slope_{target}",
                "intercept": f"intercept_{target}",
            }
            for target, donor in ("ab", "ba")
        ],
    )
    best_fits = summarize(
        candidates,
        [STATION],
        {"best": "min(struct(-closeness, donor, slope, intercept))"},
    )
    models = best_fits.select(STATION, "best.donor", "best.slope", "best.intercept")
    missing_hours = hourly.where("temperature IS NULL").select(STATION, "hour")
    donor_values = hourly.where("temperature IS NOT NULL").selectExpr(
        f"{STATION} AS donor", "hour", "temperature"
    )
    return (
        missing_hours.join(models, STATION)
        .join(donor_values, ["donor", "hour"])
        .selectExpr(
            STATION,
            f"timestamp_micros(hour * {HOUR}L) AS {TIME}",
            "donor",
            "slope",
            "intercept",
            "intercept + slope * temperature AS temperature",
        )
    )


def _compare_station_pairs(
    hourly: DataFrame, measures: Sequence[str], statistics: dict[str, str]
) -> DataFrame:
    projections = [
        {"measure": string(m), "member": STATION, "position": "hour", "value": ident(m)}
        for m in measures
    ]
    long_df = unpivot(hourly, ["area_id"], projections).where("value IS NOT NULL")
    pairs = pair_statistics(long_df, ["area_id", "measure"], statistics)
    return pairs.where(f"shared_hours >= {MIN_HOURS}").selectExpr(
        "area_id",
        "member_a AS station_a",
        "member_b AS station_b",
        "measure",
        *statistics,
    )


def _compute_eigenvalues(rows: pa.Table) -> pa.Table:
    """Return one row of descending eigenvalues, given a symmetric matrix's upper triangle."""
    matrix = np.zeros((rows.num_rows, rows.num_rows))
    for i, entries in enumerate(rows.sort_by("member_a")["entries"]):
        matrix[i, i:] = entries.values.to_numpy()
    eigenvalues = np.linalg.eigvalsh(matrix, UPLO="U")[::-1].clip(min=0)
    key_row = rows.drop_columns(["member_a", "entries"]).take([0])
    return key_row.append_column("eigenvalues", pa.array([eigenvalues])).append_column(
        "total", pa.array([eigenvalues.sum()])
    )
