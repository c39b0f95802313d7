"""Parse an export's date and time columns into a single UTC timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationwx.config import STATION, TIME, TIME_TEXT_HEADERS
from stationwx.functions.times import (
    concat_date_time,
    has_offset,
    parse_loose_utc,
    parse_padded_utc,
    parse_utc,
    normalize_date_text,
)
from stationwx.operators.columns import derive, derive_once
from stationwx.operators.lookup import join_lookup

# Candidate timestamp sources, in priority order.
_TIMESTAMP_CANDIDATES = {
    "datetime_utc": "trim(datetime_utc_text)",
    "date_time": "trim(date_time_text)",
    "date_and_time": concat_date_time("date_text", "time_text"),
}


def unify_timestamps(
    df: DataFrame, source_as: str | None = None, lenient: bool = False
) -> DataFrame:
    """Replace the raw time columns with ``datetime_utc``, using the first candidate that parses.

    Args:
        df: Rows with any of the columns in ``TIME_TEXT_HEADERS``.
        source_as: Name of an optional output column that records the timestamp's source.
        lenient: Also accept AM/PM, two-digit years, YYYY/MM/DD, fractional seconds and date-only
            values. Where an ``is_one_cell`` column is true, the date field also contains the time.
    """
    missing_cols = {
        c: "CAST(NULL AS STRING)" for c in TIME_TEXT_HEADERS if c not in df.columns
    }
    rows, text_exprs = derive(df, missing_cols), {}
    parsed = {
        f"_from_{source}": parse_utc(text)
        for source, text in _TIMESTAMP_CANDIDATES.items()
    }
    if lenient:
        is_one_cell = "is_one_cell" if "is_one_cell" in df.columns else "false"
        date, time = (
            f"nullif(trim({column}), '')" for column in ("date_text", "time_text")
        )
        date_and_time = f"if({is_one_cell}, {date}, concat({date}, ' ', {time}))"
        candidates = "trim(datetime_utc_text)", "trim(date_time_text)", date_and_time
        text_exprs = {
            f"_text_{i}": normalize_date_text(text) for i, text in enumerate(candidates)
        }
        rows = derive_once(rows, text_exprs)
        parsed = dict(zip(parsed, map(parse_loose_utc, text_exprs)))
    output_exprs = {TIME: f"coalesce({', '.join(parsed)})"}
    if not lenient and not source_as:
        # Fast path: the first non-null candidate is almost always in a common format, which avoids
        # the general parser.
        text_exprs = {
            "_first": f"coalesce({', '.join(_TIMESTAMP_CANDIDATES.values())})"
        }
        rows = derive_once(
            derive_once(rows, text_exprs), {"_padded": parse_padded_utc("_first")}
        )
        output_exprs = {TIME: f"coalesce(_padded, {', '.join(parsed)})"}
    if source_as:
        cases = " ".join(
            f"WHEN _from_{s} IS NOT NULL THEN '{s}'" for s in _TIMESTAMP_CANDIDATES
        )
        output_exprs[source_as] = f"CASE {cases} END"
    rows = derive(derive(rows, parsed), output_exprs)
    return rows.drop("_padded", *parsed, *text_exprs, *TIME_TEXT_HEADERS)


def unify_timestamps_local(
    df: DataFrame, stations: DataFrame, lenient: bool = False
) -> DataFrame:
    """Like :func:`unify_timestamps`, but treat a date/time pair with no offset as station-local.

    Ambiguous local times resolve to the earlier instant, and nonexistent ones use the offset from
    before the transition. Adds ``zone_used``. If the time zone is unknown, the time is read as UTC.
    """
    rows = unify_timestamps(
        derive(df, {"_has_offset": has_offset("time_text")}), "_source", lenient
    )
    zones = stations.select(STATION, "time_zone").where("time_zone IS NOT NULL")
    zone = "if(_source = 'date_and_time' AND NOT _has_offset, time_zone, NULL)"
    rows = derive(join_lookup(rows, zones, [STATION]), {"zone_used": zone})
    rows = derive(
        rows, {TIME: f"coalesce(to_utc_timestamp({TIME}, zone_used), {TIME})"}
    )
    return rows.drop("_has_offset", "_source", "time_zone")
