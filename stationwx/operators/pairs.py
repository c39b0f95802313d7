"""Pairwise statistics over the aligned series of a group's members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.functions.times import floor_div
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.workspace import materialize

POSITIONS_PER_SPAN = 168
MEMBERS_PER_TILE = 32


def pair_statistics(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, str],
    with_self: bool = False,
) -> DataFrame:
    """Aggregate over the shared positions of each pair of members in a group.

    A row-level self-join would shuffle one row per pair and position. Instead, each member's values
    are collected into one map per span (a week, if positions are hours). The maps are joined on
    span and partially aggregated in the same task. Spans with many members are salted into tiles to
    distribute large groups across the cluster. Members that never overlap produce no pair.

    Args:
        df: The ``group_keys`` columns, ``member``, an integer ``position`` that is unique per
            member, and a non-null ``value``.
        aggregates: SQL aggregates over ``a`` and ``b``, the values of ``member_a`` and
            ``member_b``, where ``member_a`` sorts first.
        with_self: Also pair each member with itself.
    """
    span_keys = [*group_keys, "_span"]
    entries = f"struct(int(pmod(position, {POSITIONS_PER_SPAN})), value)"
    packed = summarize(
        derive(df, {"_span": floor_div("position", POSITIONS_PER_SPAN)}),
        [*span_keys, "member"],
        {"pack": f"map_from_entries(collect_list({entries}))"},
    )
    packed = materialize(packed)
    tile_counts = summarize(
        packed, span_keys, {"_tiles": f"ceil(count(1) / {MEMBERS_PER_TILE})"}
    )
    packed = join_lookup(packed, tile_counts.where("_tiles > 1"), span_keys).fillna(
        {"_tiles": 1}
    )
    left = packed.selectExpr(
        *span_keys,
        "pmod(xxhash64(member), _tiles) AS _tile",
        "member AS member_a",
        "pack AS pack_a",
    )
    right = packed.selectExpr(
        *span_keys,
        "explode(sequence(0L, _tiles - 1)) AS _tile",
        "member AS member_b",
        "pack AS pack_b",
    )
    joined = left.join(right, [*span_keys, "_tile"]).where(
        f"member_a {'<=' if with_self else '<'} member_b"
    )
    pair_keys = [*group_keys, "member_a", "member_b"]
    exploded = joined.selectExpr(*pair_keys, "pack_b", "explode(pack_a) AS (_slot, a)")
    aligned = derive(exploded, {"b": "pack_b[_slot]"}).where("b IS NOT NULL")
    return summarize(aligned, pair_keys, aggregates)
