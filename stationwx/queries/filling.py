"""Queries that impute and report on missing values in ``observations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.config import (
    BOUNDS,
    MEASURES,
    SLOW_VARYING_MEASURES,
    STATION,
    TIME,
    flag_of,
)
from stationwx.operators import bounds, fills, gaps, impute
from stationwx.operators.fills import RULE_MEASURES
from stationwx.plans.ingest import publish
from stationwx.queries.plain_sql import (
    CLIPPED_RH,
    MAGNUS_RH,
    SERIES_WINDOW,
    MEASURE_COLUMNS_SQL,
    expand_template,
    round_half_even_sql,
    expand_union,
    apply_bounds_sql,
)
from stationwx.sources.tables import read_table
from stationwx.sources.workspace import create_temp_folder

ROW_KEYS = ("obs_id", STATION, TIME)


def readings(spark: SparkSession, folder: str, measures=MEASURES) -> DataFrame:
    """Read the ID, station, timestamp and given measures of each observation."""
    return read_table(spark, folder, "observations").select(*ROW_KEYS, *measures)


def impute_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in three tiers, apply bounds and add imputation flags."""
    return impute.impute_tiered(readings(spark, folder))


def imputation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the missing rate is low enough for imputation, per station and measure."""
    return fills.imputation_eligibility(readings(spark, folder))


def interpolate_time(spark: SparkSession, folder: str) -> DataFrame:
    """Fill short gaps using time-weighted linear interpolation."""
    return fills.interpolate_time(readings(spark, folder))


def carry_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill slowly varying measures up to six rows, then backward-fill up to three."""
    return fills.carry_fill(readings(spark, folder, SLOW_VARYING_MEASURES))


def fill_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Impute humidity, rain and gust speed using row-level rules."""
    filled_df = fills.fill_by_rules(readings(spark, folder), RULE_MEASURES)
    return filled_df.select(*ROW_KEYS, *RULE_MEASURES, *map(flag_of, RULE_MEASURES))


def apply_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Apply bounds to temperature, humidity and dew point, and write the out-of-bounds counts."""
    df = readings(spark, folder, BOUNDS)
    publish(
        bounds.out_of_bounds_counts(df),
        create_temp_folder(spark, "bounds"),
        "out_of_bounds",
    )
    return bounds.apply_bounds(df, count_as="violations")


def imputation_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values actually imputed by each tier and those still missing, per measure."""
    return impute.imputation_stats(readings(spark, folder))


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the imputation statistics for all measures into a single row."""
    return impute.imputation_summary(imputation_stats(spark, folder))


def impute_screened(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate observations and remove outliers before imputing missing values."""
    return impute.impute_screened(readings(spark, folder))


def impute_by_elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Impute slowly varying measures, choosing the method by gap duration in hours."""
    return fills.fill_by_elapsed_time(readings(spark, folder, SLOW_VARYING_MEASURES))


def interpolate_wind_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Fill short gaps in wind direction using circular interpolation along the shorter arc."""
    return fills.interpolate_direction(readings(spark, folder, ["wind_direction"]))


def gap_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every run of consecutive missing values with its length and position in the series."""
    return gaps.gap_inventory(readings(spark, folder))


def interpolation_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MAE of interpolation and forward fill against each station's known readings."""
    return gaps.interpolation_error(readings(spark, folder))


_PRECEDING_WINDOW = (
    f"({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_FOLLOWING_WINDOW = (
    f"({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
)


def _with_neighbours(relation: str, measures=MEASURES) -> str:
    neighbours_template = f"""
        last_value(@ IGNORE NULLS) OVER {_PRECEDING_WINDOW} AS @_v0,
        first_value(@ IGNORE NULLS) OVER {_FOLLOWING_WINDOW} AS @_v1,
        last_value(if(@ IS NULL, NULL, t) IGNORE NULLS) OVER {_PRECEDING_WINDOW} AS @_t0,
        first_value(if(@ IS NULL, NULL, t) IGNORE NULLS) OVER {_FOLLOWING_WINDOW} AS @_t1,
        t IS NOT NULL
            AND count(@) OVER ({SERIES_WINDOW} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) > 0 AS @_near,
        t IS NOT NULL AND 4 * count(@) OVER (PARTITION BY station)
            > 3 * count(*) OVER (PARTITION BY station) AS @_ok"""
    return f"""(SELECT *, {expand_template(neighbours_template, measures)}
        FROM (SELECT *, epoch_us(datetime_utc) AS t FROM {relation}))"""


_LINEAR_INTERPOLATION = """CASE WHEN @_v0 IS NULL OR t = @_t1 THEN @_v1 WHEN @_v1 IS NULL THEN @_v0
    ELSE @_v0 + (@_v1 - @_v0) * ((t - @_t0) / (@_t1 - @_t0)) END"""


def forward_backward_fill_sql(column: str, forward: int = 6, backward: int = 3) -> str:
    """Build DuckDB SQL to forward-fill, then backward-fill, a column within each station."""
    return f"""if(datetime_utc IS NULL, {column}, coalesce(
        last_value({column} IGNORE NULLS) OVER ({SERIES_WINDOW} ROWS {forward} PRECEDING),
        first_value({column} IGNORE NULLS)
            OVER ({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND {backward} FOLLOWING)))"""


def _tiers(relation: str) -> str:
    """Build the DuckDB subquery for tiered imputation.

    For each measure, ``@_0`` is the original value, ``@_1`` and ``@_2`` are the values after tiers
    1 and 2, ``@_3`` is the tier 3 estimate, and ``@`` is the final value.
    """
    other_measures = [m for m in MEASURES if m not in SLOW_VARYING_MEASURES]
    return f"""(
    WITH tier1 AS (
        SELECT *,
            {expand_template(f"@ AS @_0, coalesce(@, if(@_ok AND @_near, {_LINEAR_INTERPOLATION}, NULL)) AS @_1")},
            {expand_template("count(@) OVER () = count(*) OVER () AS @_complete", BOUNDS)}
        FROM {_with_neighbours(relation)}
    ), tier2 AS (
        SELECT * EXCLUDE ({MEASURE_COLUMNS_SQL}), {expand_template("@_1 AS @_2", other_measures)},
            {expand_template(f"if(@_ok, {forward_backward_fill_sql('@_1')}, @_1) AS @_2", SLOW_VARYING_MEASURES)}
        FROM tier1
    ), bounded AS (
        SELECT *,
            if(temperature_complete OR abs(temperature_2) <= 40, temperature_2, NULL)
                AS temperature,
            if(dew_complete OR abs(dew_2) <= 100, dew_2, NULL) AS dew,
            wind_direction_2 AS wind_direction, wind_speed_2 AS wind_speed
        FROM tier2
    ), tier3 AS (
        SELECT *,
            {expand_template("NULL AS @_3", [m for m in MEASURES if m not in RULE_MEASURES])},
            if(rh_ok AND rh_2 IS NULL, {MAGNUS_RH}, NULL) AS rh_3,
            if(rain_ok AND rain_2 IS NULL, 0, NULL) AS rain_3,
            if(wind_gust_speed_ok AND wind_gust_speed_2 IS NULL, wind_speed, NULL)
                AS wind_gust_speed_3
        FROM bounded
    )
    SELECT * REPLACE (if(rh_complete, rh, {CLIPPED_RH}) AS rh)
    FROM (SELECT *, {expand_template("coalesce(@_2, @_3) AS @", RULE_MEASURES)} FROM tier3)
    )"""


_ATTEMPTED_TIER_FLAG = f"""CASE WHEN '@' = 'dew' AND @_2 IS NOT NULL AND @ IS NULL THEN 0
    WHEN @_3 IS NOT NULL THEN 3 WHEN @_1 IS NULL AND '@' IN {SLOW_VARYING_MEASURES} THEN 2
    WHEN @_0 IS NULL THEN 1 ELSE 0 END AS @_imputed"""

_FILLED_TIER_FLAG = """CASE WHEN @_0 IS NOT NULL THEN 0 WHEN @_1 IS NOT NULL THEN 1
    WHEN @_2 IS NOT NULL THEN 2 WHEN @_3 IS NOT NULL THEN 3 END AS @_imputed"""

IMPUTE_TIERED_SQL = f"""
SELECT obs_id, station, datetime_utc, {MEASURE_COLUMNS_SQL}, {expand_template(_ATTEMPTED_TIER_FLAG)} FROM {_tiers("observations")}
"""

_DISTINCT_OBSERVATIONS = f"""(
    SELECT min(obs_id) AS obs_id, station, datetime_utc, {MEASURE_COLUMNS_SQL} FROM observations GROUP BY ALL
)"""

IMPUTE_SCREENED_SQL = f"""
SELECT obs_id, station, datetime_utc, {MEASURE_COLUMNS_SQL}, {expand_template(_FILLED_TIER_FLAG)}
FROM {_tiers(apply_bounds_sql(_DISTINCT_OBSERVATIONS))}
"""

IMPUTATION_GATE_SQL = expand_union(
    """SELECT station, '@' AS measure, count(*) AS total_rows, count(*) - count(@) AS missing_count,
        100 * missing_count / total_rows AS missing_percent, missing_percent < 25 AS eligible
    FROM observations GROUP BY station"""
)

INTERPOLATE_TIME_SQL = f"""
SELECT obs_id, station, datetime_utc, {expand_template(f"coalesce(@, if(@_near, {_LINEAR_INTERPOLATION}, NULL)) AS @")}
FROM {_with_neighbours("observations")}
"""

CARRY_FILL_SQL = f"""
SELECT obs_id, station, datetime_utc, {expand_template(forward_backward_fill_sql("@") + " AS @", SLOW_VARYING_MEASURES)}
FROM observations
"""

_RULE_FLAG = (
    "CASE WHEN @ IS NOT NULL THEN 0 WHEN @_fill IS NULL THEN 1 ELSE 3 END AS @_imputed"
)

FILL_BY_RULES_SQL = f"""
SELECT obs_id, station, datetime_utc, {expand_template("coalesce(@, @_fill) AS @", RULE_MEASURES)},
    {expand_template(_RULE_FLAG, RULE_MEASURES)}
FROM (
    SELECT *, if(rh_ok, {MAGNUS_RH}, NULL) AS rh_fill, if(rain_ok, 0, NULL) AS rain_fill,
        if(wind_gust_speed_ok, wind_speed, NULL) AS wind_gust_speed_fill
    FROM {_with_neighbours("observations", RULE_MEASURES)}
)
"""

APPLY_BOUNDS_SQL = f"""
SELECT obs_id, b.station, b.datetime_utc, {expand_template("b.@", BOUNDS)},
    {expand_template("(b.@ IS DISTINCT FROM o.@)::INT", BOUNDS, " + ")} AS violations
FROM {apply_bounds_sql("observations")} b JOIN observations o USING (obs_id)
"""

_MEASURE_STATS = """SELECT '@' AS measure, count(*) - count(@_0) AS original_missing,
    100 * original_missing / count(*) AS original_pct,
    count(@_1) - count(@_0) AS tier1_imputed, count(@_2) - count(@_1) AS tier2_imputed,
    count(@_3) AS tier3_imputed, count(@) - count(@_0) AS total_imputed,
    count(*) - count(@) AS final_missing, 100 * final_missing / count(*) AS final_pct,
    100 * total_imputed / original_missing AS imputation_rate,
    (SELECT count(*) FROM gate WHERE gate.measure = '@' AND NOT eligible) AS stations_skipped
FROM filled"""

IMPUTATION_STATS_SQL = f"""
WITH filled AS MATERIALIZED {_tiers("observations")}, gate AS ({IMPUTATION_GATE_SQL})
SELECT * FROM ({expand_union(_MEASURE_STATS)}) WHERE original_missing > 0
"""

IMPUTATION_SUMMARY_SQL = f"""
SELECT coalesce(sum(original_missing), 0)::BIGINT AS total_original,
    coalesce(sum(total_imputed), 0)::BIGINT AS total_imputed,
    coalesce(sum(final_missing), 0)::BIGINT AS total_remaining,
    {expand_template("coalesce(sum(tier@_imputed), 0)::BIGINT AS tier@_total", "123")},
    100 * sum(total_imputed) / sum(original_missing) AS imputation_pct
FROM ({IMPUTATION_STATS_SQL})
"""

_DURATION_FLAG = """CASE WHEN @ IS NOT NULL THEN 0 WHEN @_ok AND @_t1 - @_t0 < 3 * 3600e6 THEN 1
    WHEN @_ok AND @_t1 - @_t0 < 6 * 3600e6 THEN 2 END AS @_imputed"""
_FILL_BY_DURATION = f"CASE @_imputed WHEN 0 THEN @ WHEN 1 THEN {_LINEAR_INTERPOLATION} WHEN 2 THEN @_v0 END AS @"

IMPUTE_BY_ELAPSED_TIME_SQL = f"""
SELECT obs_id, station, datetime_utc, {expand_template(_FILL_BY_DURATION, SLOW_VARYING_MEASURES)},
    {expand_template("@_imputed", SLOW_VARYING_MEASURES)}
FROM (
    SELECT *, {expand_template(_DURATION_FLAG, SLOW_VARYING_MEASURES)}
    FROM {_with_neighbours("observations", SLOW_VARYING_MEASURES)}
)
"""

INTERPOLATE_WIND_DIRECTION_SQL = f"""
SELECT obs_id, station, datetime_utc,
    coalesce(@, {round_half_even_sql("(angle % 360 + 360) % 360")} % 360) AS @, angle IS NOT NULL AS filled
FROM (
    SELECT *, ((@_v1 - @_v0) % 360 + 360) % 360 AS clockwise,
        CASE WHEN @ IS NOT NULL OR NOT @_near THEN NULL
            WHEN @_v0 IS NULL OR t = @_t1 THEN @_v1 WHEN @_v1 IS NULL THEN @_v0
            ELSE @_v0 + (clockwise - if(clockwise > 180, 360, 0)) * (t - @_t0) / (@_t1 - @_t0)
        END AS angle
    FROM {_with_neighbours("observations", ["wind_direction"])}
)
""".replace("@", "wind_direction")

GAP_INVENTORY_SQL = expand_union(
    f"""SELECT station, '@' AS measure, arg_min(obs_id, place) AS first_obs_id,
        min(datetime_utc) AS first_time, max(datetime_utc) AS last_time, count(*) AS gap_rows,
        CASE WHEN count(*) = max(size) THEN 'whole' WHEN min(place) = 1 THEN 'leading'
            WHEN max(place) = max(size) THEN 'trailing' ELSE 'inner' END AS placement
    FROM (
        SELECT *, row_number() OVER ({SERIES_WINDOW}) AS place, count(@) OVER ({SERIES_WINDOW}) AS run,
            count(*) OVER (PARTITION BY station) AS size
        FROM observations WHERE datetime_utc IS NOT NULL
    )
    WHERE @ IS NULL GROUP BY station, run"""
)

FIRST_PER_TIME_SQL = """(
    SELECT * FROM observations WHERE datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, datetime_utc ORDER BY obs_id) = 1
)"""
_ERRORS = f"""SELECT station, '@' AS measure, count(*) AS tested,
    avg(abs(@ - {_LINEAR_INTERPOLATION})) AS interpolation_mae, avg(abs(@ - @_v0)) AS carry_mae
FROM series WHERE @ + @_v0 + @_v1 IS NOT NULL GROUP BY station"""

INTERPOLATION_ERROR_SQL = f"""
WITH series AS {_with_neighbours(apply_bounds_sql(FIRST_PER_TIME_SQL), SLOW_VARYING_MEASURES)}
{expand_union(_ERRORS, SLOW_VARYING_MEASURES)}
"""
