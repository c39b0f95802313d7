"""Size-aware joins against lookup tables with unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    NumericType,
    TimestampType,
)

from stationwx.functions.quoting import ident, idents
from stationwx.operators.blocks import max_rows_per_task
from stationwx.operators.columns import derive, summarize
from stationwx.sources.workspace import materialize, materialize_with_counts

DEFAULT_BROADCAST_BYTES = 64 << 20

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup with unique keys, such as the station registry or file metadata.

    These tables grow with the data, so the lookup's size is estimated first. It is broadcast if it
    fits within ``spark.stationwx.maxBroadcastBytes``, if necessary after dropping keys absent from
    ``df``. Otherwise a salted shuffle join spreads skewed keys across several tasks.
    Materialize the lookup first if it is expensive to compute.

    Args:
        how: "left", "inner", "left_semi" or "left_anti".
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    key_counts, metrics = materialize_with_counts(
        summarize(df, keys, {"_size": "count(1)"}), {"total": "sum(_size)"}
    )
    lookup = materialize(lookup.join(key_counts, keys, "left_semi"))
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return join_salted(df, lookup, key_counts, metrics["total"], how)


def join_salted(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame, total_rows: int, how: str
) -> DataFrame:
    """Run a shuffle join, salting skewed keys to spread them across several tasks.

    Args:
        key_counts: The join key columns and ``_size``, the row count of each key in ``df``.
    """
    keys = key_counts.drop("_size").columns
    # Only a few keys can exceed the per-task row limit, so they are safe to broadcast.
    row_limit = max_rows_per_task(df.sparkSession, total_rows)
    hot_keys = key_counts.where(f"_size > {row_limit}")
    buckets = broadcast(
        hot_keys.selectExpr(*keys, f"ceil(_size / {row_limit}) AS _pieces")
    )
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    row_salt = f"pmod(xxhash64({idents(atomic_columns)}), coalesce(_pieces, 1))"
    all_salts = "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
    salted = derive(df.join(buckets, keys, "left"), {"_salt": row_salt}).drop("_pieces")
    replicated = derive(lookup.join(buckets, keys, "left"), {"_salt": all_salts}).drop(
        "_pieces"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast limit."""
    setting = lookup.sparkSession.conf.get("spark.stationwx.maxBroadcastBytes", None)
    limit = DEFAULT_BROADCAST_BYTES if setting is None else int(setting)
    row_bytes = [str(16 + 8 * len(lookup.columns))] + [
        f"2 * coalesce(octet_length(CAST({ident(field.name)} AS STRING)), 0)"
        for field in lookup.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return (
        lookup.selectExpr(f"coalesce(sum({' + '.join(row_bytes)}), 0)").first()[0]
        <= limit
    )
