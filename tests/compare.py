"""Helpers for comparing tables, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationwx.sources.tables import SCHEMAS


def run_sql(sql: str, folder: str | None = None, **frames) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``folder`` and any additional ``frames``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS if folder else ():
        if name not in frames:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
    for name, frame in frames.items():
        connection.register(name, frame)
    return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, including duplicates.

    Either may be a DataFrame or an Arrow table; ``expected`` may also be rows given as dicts.
    """
    actual = _as_arrow(actual)
    if isinstance(expected, (list, Iterator)):
        rows = list(expected)
        assert not rows or list(rows[0]) == actual.column_names
        expected = pa.Table.from_pylist(rows, _make_nullable(actual.schema))
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    schema = _make_nullable(actual.schema)
    actual = _sort_rows(actual.cast(schema))
    expected = _sort_rows(expected.cast(schema))
    for field in schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-12,
                tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()}\ninstead of\n"
            f"{expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def column(df: DataFrame, name: str, order_by: str = "obs_id") -> list:
    """Collect a column's values, sorted by the ``order_by`` column."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _as_arrow(table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in schema])


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
