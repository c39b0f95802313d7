"""Clean raw readings stored as strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.config import STATION
from stationwx.functions.numeric import to_number
from stationwx.functions.quoting import any_of, double, ident, idents, string
from stationwx.operators.columns import derive, drop_columns_named, unpivot, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.workspace import materialize

# Values a logger writes in place of a reading when its sensor fails.
SENTINELS = ("ERROR",)

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# Maximum absolute error allowed when downcasting a value to a 32-bit float.
FLOAT_TOLERANCE = 0.0005


def is_sentinel(column: str, sentinels: Iterable[str] = SENTINELS) -> str:
    """Return a SQL predicate that checks whether a value exactly matches a sentinel."""
    return any_of(f"{ident(column)} = {string(sentinel)}" for sentinel in sentinels)


def null_sentinels(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Replace sentinel values with null, leaving all other values unchanged."""
    return derive(
        df, {c: f"if({is_sentinel(c, sentinels)}, NULL, {ident(c)})" for c in columns}
    )


def sentinel_counts(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Count sentinels, nulls and other non-numeric values per station and measure."""
    is_error = is_sentinel("cell", sentinels)
    return summarize(
        _unpivot_text_cells(df, columns, "measure", [STATION]),
        [STATION, "measure"],
        {
            "total_rows": "count(1)",
            "error_cells": f"count_if({is_error})",
            "null_cells": "count_if(cell IS NULL)",
            "other_text_cells": f"count_if(cell IS NOT NULL AND number IS NULL AND NOT {is_error})",
        },
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double. Anything other than a plain finite number becomes null."""
    return derive(df, {column: to_number(ident(column)) for column in columns})


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all of ``columns`` are null. Any string counts as a value."""
    return df.where(any_of(f"{ident(column)} IS NOT NULL" for column in columns))


def drop_duplicate_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row and a ``copies`` count.

    This uses an aggregate rather than a ranking window, so any number of duplicates is combined
    before the shuffle. Nulls compare equal.
    """
    dedup_keys = [column for column in df.columns if column not in order_by]
    groups = summarize(
        df,
        dedup_keys,
        {"_first": f"min(struct({idents(order_by)}))", "copies": "count(1)"},
    )
    return groups.selectExpr("_first.*", *map(ident, dedup_keys), "copies")


def mask_constant_columns_per_file(
    df: DataFrame, file_col: str, columns: Sequence[str]
) -> DataFrame:
    """Null out a column in each file where it is constant, which suggests a stuck sensor.

    Numbers are compared numerically and other values as exact strings. Nulls are ignored.
    """
    numbers = {
        f"_number_{i}": to_number(ident(column)) for i, column in enumerate(columns)
    }
    varies = {
        f"_varies_{i}": _varies(ident(c), f"_number_{i}") for i, c in enumerate(columns)
    }
    file_flags = materialize(summarize(derive(df, numbers), [file_col], varies))
    masked = {c: f"if({flag}, {ident(c)}, NULL)" for c, flag in zip(columns, varies)}
    return derive(join_lookup(df, file_flags, [file_col]), masked).select(
        *map(ident, df.columns)
    )


def column_variation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count and verdict: 'all_null', 'constant' or 'kept'."""
    numbers = {
        f"_number_{i}": to_number(ident(column)) for i, column in enumerate(columns)
    }
    aggregates = {
        column: {
            "filled_cells": f"count({ident(column)})",
            "verdict": f"""CASE
                WHEN count({ident(column)}) = 0 THEN 'all_null'
                WHEN {_varies(ident(column), number)} THEN 'kept'
                ELSE 'constant'
            END""",
        }
        for column, number in zip(columns, numbers)
    }
    return _aggregate_per_column(derive(df, numbers), aggregates)


def drop_zero_variance(df: DataFrame, variation: DataFrame) -> DataFrame:
    """Drop the columns that :func:`column_variation` classified as all-null or constant."""
    to_drop = variation.where("verdict != 'kept'").collect()
    return drop_columns_named(df, (row.column_name for row in to_drop))


def infer_storage_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's numeric range and the narrowest type that holds its numbers."""

    def build_aggregates(number: str) -> dict[str, str]:
        is_integral = f"bool_and({number} = rint({number}))"
        integer_cases = " ".join(
            f"WHEN {is_integral} AND min({number}) >= {double(-(2 ** (bits - 1)))} "
            f"AND max({number}) < {double(2 ** (bits - 1))} THEN '{name}'"
            for name, bits in INTEGER_BITS.items()
        )
        float_error = f"max(abs(CAST(CAST({number} AS FLOAT) AS DOUBLE) - {number}))"
        return {
            "number_count": f"count({number})",
            "min_value": f"min({number})",
            "max_value": f"max({number})",
            "storage_type": f"""CASE
                WHEN count({number}) = 0 THEN 'string'
                {integer_cases}
                WHEN {float_error} <= {double(FLOAT_TOLERANCE)} THEN 'float'
                ELSE 'double'
            END""",
        }

    return _aggregate_per_column(
        coerce_numeric(df, columns), {c: build_aggregates(ident(c)) for c in columns}
    )


def downcast_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast columns to the types from :func:`infer_storage_types`.

    Non-numeric values in a numeric column become null.
    """
    casts = {}
    for row in types.where("storage_type != 'string'").collect():
        column = ident(row.column_name)
        casts[row.column_name] = f"CAST({to_number(column)} AS {row.storage_type})"
        if row.storage_type == "bigint":
            # Try a direct cast first, since long serial numbers lose precision as doubles.
            exact_cast = (
                f"try_cast(if({to_number(column)} IS NULL, NULL, {column}) AS BIGINT)"
            )
            casts[row.column_name] = f"coalesce({exact_cast}, {casts[row.column_name]})"
    return derive(df, casts)


def _varies(column: str, number: str) -> str:
    """Return a SQL aggregate that checks whether a group has multiple distinct non-null values."""
    non_numeric = f"if({number} IS NULL, {column}, NULL)"
    return f"""CASE count({number})
        WHEN 0 THEN coalesce(min({non_numeric}) != max({non_numeric}), false)
        WHEN count({column}) THEN min({number}) != max({number})
        ELSE true
    END"""


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute aggregates for many columns in one pass, and return a row per column."""
    structs = {
        column: "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in exprs.items())
        + ")"
        for column, exprs in aggregates.items()
    }
    row_exprs = [
        {
            "column_name": string(column),
            **{name: f"{ident(column)}.{name}" for name in exprs},
        }
        for column, exprs in aggregates.items()
    ]
    return unpivot(summarize(df, [], structs), [], row_exprs)


def _unpivot_text_cells(
    df: DataFrame, columns: Sequence[str], name_col: str, id_columns: Sequence[str]
) -> DataFrame:
    cells = unpivot(
        df,
        id_columns,
        [{name_col: string(column), "cell": ident(column)} for column in columns],
    )
    return derive(cells, {"number": to_number("cell")})
