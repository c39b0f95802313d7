"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from __future__ import annotations

from collections.abc import Iterable

from stationwx.config import MEASURES

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)
SERIES_WINDOW = (
    "PARTITION BY station, datetime_utc IS NULL ORDER BY datetime_utc, obs_id"
)
UTC_CLOCK = "timezone('UTC', datetime_utc)"
UTC_DATE = f"CAST({UTC_CLOCK} AS DATE)"
UTC_MONTH = f"CAST(date_trunc('month', {UTC_CLOCK}) AS DATE)"
UTC_HOUR = f"timezone('UTC', date_trunc('hour', {UTC_CLOCK}))"
IN_FIRST_HALF_HOUR = f"datetime_utc <= {UTC_HOUR} + INTERVAL 30 MINUTE"
CLIPPED_RH = "CASE WHEN rh < 0 THEN 0 WHEN rh > 100 THEN 100 ELSE rh END"
MAGNUS_RH = """CASE WHEN temperature != -243.04 AND dew != -243.04 THEN 100 * exp(least(0,
    17.625 * dew / (243.04 + dew) - 17.625 * temperature / (243.04 + temperature))) END"""


def expand_template(
    template: str, columns: Iterable[str] = MEASURES, joiner: str = ",\n"
) -> str:
    """Substitute each column name for '@' in the template and join the results with ``joiner``."""
    return joiner.join(template.replace("@", column) for column in columns)


def expand_union(template: str, columns: Iterable[str] = MEASURES) -> str:
    """Substitute each column name for '@' in the query and combine the results with UNION ALL."""
    return expand_template(template, columns, "\nUNION ALL\n")


def round_half_even_sql(expr: str) -> str:
    """Build SQL that rounds half to even at two decimal places, treating near ties as ties."""
    scaled = f"(({expr}) * 100)"
    return f"""(CASE WHEN abs({scaled} - floor({scaled}) - 0.5) <= 1e-7
        THEN 2 * ceil(floor({scaled}) / 2) ELSE round({scaled}) END / 100 + 0.0)"""


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if it is invalid."""
    return f"""CASE WHEN isfinite(TRY_CAST({expr} AS DOUBLE)) AND regexp_full_match({expr},
        ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN CAST({expr} AS DOUBLE) END"""


def apply_bounds_sql(relation: str) -> str:
    """Build a subquery that nulls out-of-range temperatures and dew points and clips humidity."""
    return f"""(SELECT * REPLACE (
        CASE WHEN temperature BETWEEN -40 AND 40 THEN temperature END AS temperature,
        CASE WHEN dew BETWEEN -100 AND 100 THEN dew END AS dew,
        {CLIPPED_RH} AS rh) FROM {relation})"""
