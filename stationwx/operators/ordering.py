"""Global sorting and row numbering without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from stationwx.config import STATION, TIME
from stationwx.functions.quoting import ident
from stationwx.operators.blocks import running_total
from stationwx.operators.columns import derive
from stationwx.sources.workspace import materialize


def sort_by_time(df: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by timestamp, with nulls last."""
    return df.orderBy(asc_nulls_last(TIME), *tiebreak)


def sort_by_station_time(df: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Sort by station, then time. A unique tiebreak lets Spark split ties across partitions."""
    return df.orderBy(STATION, asc_nulls_last(TIME), *tiebreak)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number, ascending by SQL expressions that must order rows uniquely."""
    sort_keys = {f"_order_{i}": sql for i, sql in enumerate(order_by)}
    keyed = materialize(derive(df, {"_table": "0", **sort_keys}))
    numbered = running_total(keyed, ["_table"], list(sort_keys), "1")
    return numbered.selectExpr(
        *map(ident, df.columns), f"running_total AS {ident(output_column)}"
    )
