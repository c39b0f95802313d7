"""Queries that compare stations within each area, using ``observations`` and ``stations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import SLOW_VARYING_MEASURES
from stationwx.operators import network
from stationwx.queries.plain_sql import UTC_HOUR, expand_union, apply_bounds_sql
from stationwx.sources.tables import read_table


def station_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise similarity between neighbouring stations for each measure."""
    return network.station_similarity(*_tables(spark, folder))


def redundant_station_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations that are similar enough to be considered redundant."""
    return network.redundant_station_groups(*_tables(spark, folder))


def microclimate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each station by its mean temperature anomaly relative to its neighbours."""
    return network.microclimate_scores(*_tables(spark, folder))


def station_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stations into three local climate types, such as cold, typical and warm."""
    return network.climate_clusters(microclimate_scores(spark, folder))


def area_principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Run PCA on station temperatures to count the independent patterns in each area."""
    return network.area_principal_components(*_tables(spark, folder))


def neighbour_regression_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute null hourly temperatures by regression on the most correlated neighbour."""
    return network.neighbour_regression_fill(*_tables(spark, folder))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "observations"), read_table(
        spark, folder, "stations"
    )


_HOURLY_MEANS = expand_union(
    f"""SELECT area_id, station, {UTC_HOUR} AS hour_start, '@' AS measure, avg(@) AS v
    FROM {apply_bounds_sql("observations")} JOIN stations USING (station)
    WHERE datetime_utc IS NOT NULL GROUP BY ALL""",
    SLOW_VARYING_MEASURES,
)

_HOURLY_TEMPERATURES = f"SELECT * FROM ({_HOURLY_MEANS}) WHERE measure = 'temperature'"
_CORRELATION = (
    "if(least(max(a.v) - min(a.v), max(b.v) - min(b.v)) < 1e-9, NULL, corr(a.v, b.v))"
)

STATION_SIMILARITY_SQL = f"""
WITH hours AS ({_HOURLY_MEANS})
SELECT area_id, a.station AS station_a, b.station AS station_b, measure, count(*) AS shared_hours,
    {_CORRELATION} AS correlation, avg(a.v - b.v) AS mean_diff, avg(abs(a.v - b.v)) AS mean_abs_diff
FROM hours a JOIN hours b USING (area_id, hour_start, measure)
WHERE a.station < b.station AND a.v + b.v IS NOT NULL
GROUP BY ALL HAVING shared_hours >= 24
"""

REDUNDANT_STATION_GROUPS_SQL = f"""
WITH RECURSIVE alike AS MATERIALIZED (
    SELECT station_a, station_b FROM ({STATION_SIMILARITY_SQL}) WHERE measure = 'temperature'
        AND round(correlation, 6) >= 0.95 AND round(mean_abs_diff, 6) <= 0.75
), linked(near, far) AS (
    SELECT station_a, station_b FROM alike UNION ALL SELECT station_b, station_a FROM alike
), reaches(station, other) AS (
    SELECT DISTINCT station, station FROM observations
    UNION SELECT station, far FROM reaches JOIN linked ON other = near
)
SELECT station, min(other) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE near = station) AS links
FROM reaches GROUP BY station
"""

MICROCLIMATE_SCORES_SQL = f"""
WITH hours AS ({_HOURLY_TEMPERATURES} AND v IS NOT NULL)
SELECT station, area_id, count(*) AS compared_hours, avg(anomaly) AS mean_anomaly,
    stddev_samp(anomaly) AS anomaly_stddev, round(abs(avg(anomaly)), 6) >= 2 AS is_microclimate
FROM (
    SELECT a.station, area_id, hour_start, any_value(a.v) - median(b.v) AS anomaly
    FROM hours a JOIN hours b USING (area_id, hour_start)
    WHERE a.station != b.station GROUP BY ALL HAVING count(*) >= 2
)
GROUP BY ALL HAVING compared_hours >= 24
"""

NEIGHBOUR_REGRESSION_FILL_SQL = f"""
WITH hours AS ({_HOURLY_TEMPERATURES}), fits AS (
    SELECT a.station, b.station AS donor, round({_CORRELATION}, 6) AS closeness,
        regr_slope(a.v, b.v) AS slope, regr_intercept(a.v, b.v) AS intercept
    FROM hours a JOIN hours b USING (area_id, hour_start)
    WHERE a.station != b.station AND a.v + b.v IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 24 AND closeness >= 0.9
), models AS (
    SELECT * FROM fits
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY closeness DESC, donor) = 1
)
SELECT lost.station, lost.hour_start AS datetime_utc, donor, slope, intercept,
    intercept + slope * given.v AS temperature
FROM hours lost JOIN models USING (station)
    JOIN hours given ON given.station = donor AND given.hour_start = lost.hour_start
WHERE lost.v IS NULL AND given.v IS NOT NULL
"""
