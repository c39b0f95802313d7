"""Data profiling: row counts, null counts and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationwx.config import MEASURES, STATION, TIME
from stationwx.functions.numeric import percent
from stationwx.functions.quoting import ident, string
from stationwx.operators.columns import derive, summarize
from stationwx.operators.ordering import number_rows

TIME_RANGE = {"first_time": f"min({TIME})", "last_time": f"max({TIME})"}


def count_occurrences(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Count rows per distinct station, timestamp and ``columns``, as ``copies``."""
    return summarize(df, [STATION, TIME, *columns], {"copies": "count(1)"})


def dataset_summary(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row with the time range and row, station, null-timestamp and duplicate counts.

    The duplicate count excludes the first occurrence of each reading.
    """
    per_station = summarize(
        count_occurrences(df, measures),
        [STATION],
        {
            "row_count": "sum(copies)",
            "untimed_rows": f"sum(if({TIME} IS NULL, copies, 0))",
            "duplicate_rows": "sum(copies - 1)",
            **TIME_RANGE,
        },
    )
    return summarize(
        per_station,
        [],
        {
            "row_count": "coalesce(sum(row_count), 0)",
            "station_count": "count(1)",
            "first_time": "min(first_time)",
            "last_time": "max(last_time)",
            "untimed_rows": "coalesce(sum(untimed_rows), 0)",
            "duplicate_rows": "coalesce(sum(duplicate_rows), 0)",
            "duplicate_percent": percent("sum(duplicate_rows)", "sum(row_count)"),
        },
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicates, counting n identical rows as n - 1."""
    return summarize(
        summarize(df, df.columns, {"_copies": "count(1)"}),
        [],
        {
            "row_count": "coalesce(sum(_copies), 0)",
            "duplicate_rows": "coalesce(sum(_copies - 1), 0)",
            "duplicate_percent": percent("sum(_copies - 1)", "sum(_copies)"),
        },
    )


def duplicates_by_station(
    df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Report stations with duplicate readings or conflicting readings for the same timestamp."""
    per_timestamp = summarize(
        count_occurrences(df, measures),
        [STATION, TIME],
        {
            "duplicate_rows": "sum(if(copies > 1, copies, 0))",
            "surplus_rows": "sum(copies - 1)",
            "versions": "count(1)",
        },
    )
    has_conflict = f"versions > 1 AND {TIME} IS NOT NULL"
    return summarize(
        per_timestamp.where(f"duplicate_rows > 0 OR ({has_conflict})"),
        [STATION],
        {
            "duplicate_rows": "sum(duplicate_rows)",
            "surplus_rows": "sum(surplus_rows)",
            "conflicting_times": f"count_if({has_conflict})",
        },
    )


def station_row_counts(df: DataFrame) -> DataFrame:
    """Return each station's row count, time range and rank by row count."""
    counts = summarize(df, [STATION], {"row_count": "count(1)", **TIME_RANGE})
    return number_rows(counts, ["-row_count", STATION], "size_rank")


def null_profile(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Count nulls per column, setting ``top_rank`` for the ``top_n`` highest non-zero counts."""
    null_counts = ", ".join(
        f"{string(c)}, count_if({ident(c)} IS NULL)" for c in df.columns
    )
    return rank_null_counts(
        summarize(df, [], {"row_count": "count(1)", "nulls": f"map({null_counts})"}),
        top_n,
    )


def top_missing_columns(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` columns with the most nulls, in descending order of null count."""
    return (
        null_profile(df, k).where("top_rank IS NOT NULL").orderBy("top_rank").limit(k)
    )


def rank_null_counts(
    counts: DataFrame, top_n: int, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode rows of ``row_count`` and ``nulls`` (a column-to-count map) into a ranked profile."""
    sorted_entries = "sort_array(transform(map_entries(nulls), e -> struct(-e.value AS fewer, e.key AS name)))"
    ranked = counts.selectExpr(
        *id_columns, "row_count", f"posexplode({sorted_entries}) AS (place, entry)"
    )
    ranked = derive(ranked, {"column_name": "entry.name", "null_count": "-entry.fewer"})
    return ranked.selectExpr(
        *id_columns,
        "column_name",
        "null_count",
        f"{percent('null_count', 'row_count')} AS null_percent",
        f"if(null_count > 0 AND place < {top_n}, place + 1, NULL) AS top_rank",
    )
