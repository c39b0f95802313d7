"""Helpers for deriving, selecting and reordering columns, and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from stationwx.config import FLAG_SUFFIX, STATION, TIME
from stationwx.functions.quoting import ident


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as SQL expressions over the existing ones."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def summarize(
    df: DataFrame, keys: Iterable[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as SQL expressions."""
    agg_columns = [expr(f"{sql} AS {ident(name)}") for name, sql in aggregates.items()]
    return df.groupBy(*map(ident, keys)).agg(*agg_columns)


def unpivot(
    df: DataFrame, id_columns: Iterable[str], rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Expand each input row into one row per expression mapping, retaining ``id_columns``."""
    structs = ", ".join(
        "struct("
        + ", ".join(f"{sql} AS {ident(name)}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return df.selectExpr(*map(ident, id_columns), f"inline(array({structs}))")


def derive_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a plain projection into every downstream filter or lambda that uses it.
    It does not inline generator output, so the columns are produced by a single-row generator.
    """
    return unpivot(df, df.columns, [expressions])


def drop_columns_named(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the columns with exactly these names, if present."""
    names_to_drop = set(names)
    return df.select(
        *(ident(column) for column in df.columns if column not in names_to_drop)
    )


def drop_columns_matching(df: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Drop columns whose name contains any keyword, ignoring case and treating '_' as a space."""

    def normalize(name: str) -> str:
        return name.lower().replace("_", " ")

    terms = [normalize(keyword) for keyword in keywords]
    return drop_columns_named(
        df, (c for c in df.columns if any(t in normalize(c) for t in terms))
    )


def move_keys_first(df: DataFrame) -> DataFrame:
    """Move the time and station columns to the front."""
    return df.select(
        TIME, STATION, *(ident(c) for c in df.columns if c not in (TIME, STATION))
    )


def measure_columns(df: DataFrame, ids: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names, excluding flags, the station column and ``ids``."""
    excluded = {STATION, *ids}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in excluded
        and not field.name.endswith(FLAG_SUFFIX)
    ]


def select_measures(df: DataFrame, ids: Iterable[str] = ()) -> DataFrame:
    """Select the time, station and numeric measure columns."""
    return df.select(TIME, STATION, *map(ident, measure_columns(df, ids)))


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
