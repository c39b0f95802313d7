"""Skew-tolerant ordered windows over groups of any size.

A window partitioned by station sends a whole station through one task. Here a skewed group is split
into *blocks* of consecutive rows, and windows run per block. A block needs little context from the
rest of its group: a few neighbouring *halo* rows (:func:`prepare_ordered_groups`) or one prefix sum
(:func:`running_total`). Results never depend on the block boundaries. A table without skewed groups
gets the plain window plan.

Two session settings control splitting:

``spark.stationwx.maxBlocks``
    A group is split if it holds more than ``1 / maxBlocks`` of all rows. Hence fewer groups than
    this are split, into about as many blocks, which bounds everything that is broadcast here.
    Defaults to four per shuffle partition.
``spark.stationwx.minBlockRows``
    Groups up to this size are never worth splitting. Defaults to 65,536.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, struct, when

from stationwx.functions.quoting import any_of, idents
from stationwx.operators.columns import derive, summarize
from stationwx.session import get_shuffle_partitions
from stationwx.sources.workspace import materialize_with_counts

FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_SAMPLES_PER_BLOCK = 32


def max_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    max_blocks = int(
        spark.conf.get(
            "spark.stationwx.maxBlocks", str(4 * get_shuffle_partitions(spark))
        )
    )
    min_rows = int(spark.conf.get("spark.stationwx.minBlockRows", "65536"))
    return max(min_rows, -(-total_rows // max_blocks))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared for window functions. Call :func:`drop_halo_rows` afterwards.

    Attributes:
        rows: The input plus halo rows copied from other blocks, with ``_position``.
        partition: SQL for the window partition columns.
        window: SQL window specification with that partitioning and the row ordering.
        totals: The table-wide counts requested in ``tallies``.
        sizes: One materialized row per group, with its keys and the requested sums.
    """

    rows: DataFrame
    partition: str
    window: str
    totals: Mapping[str, int]
    sizes: DataFrame


def drop_halo_rows(df: DataFrame) -> DataFrame:
    """Drop the halo rows. Call this once all windows are computed."""
    return df.where("NOT _borrowed")


def prepare_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    reach: int = 0,
    anchors: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    offsets: Mapping[str, str] | None = None,
    tallies: Mapping[str, str] | None = None,
) -> OrderedGroups:
    """Prepare groups for windows that read nearby rows or the nearest rows matching a predicate.

    The input is read more than once, so an expensive one should be materialized first.

    Args:
        keys: Grouping columns; must not be null.
        order: Columns that strictly order the rows of a group, ascending with nulls first.
        reach: Minimum number of rows visible on either side of each row. Differences in
            ``_position`` up to ``reach`` are exact, and larger ones remain above ``reach``.
        anchors: SQL predicates. For each, the nearest matching row on either side of a row is
            visible, regardless of distance.
        sums: Additive aggregates, such as counts, computed per group and added to each row.
        offsets: ``lag`` or ``lead`` expressions to add, which need no extra pass over the rows here.
        tallies: Table-wide counts, computed in the same pass as the group sizes.
    """
    table = _BlockedTable(df, keys, order, sums or {}, tallies or {})
    rows = derive(table.rows, {"_borrowed": "false"})
    if table.large is not None and (reach or anchors):
        rows = rows.unionByName(_build_halo_rows(table, reach, anchors))
    calls = {"_position": "row_number()", **(offsets or {})}
    window_exprs = {
        name: f"{call} OVER ({table.window})" for name, call in calls.items()
    }
    rows = table.with_group_sums(derive(rows, {**window_exprs, **table.block_sums()}))
    return OrderedGroups(rows, table.partition, table.window, table.totals, table.sizes)


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` per group, and ``group_total``.

    ``weight`` must be a non-null integer expression. See :func:`prepare_ordered_groups` for the
    other arguments.
    """
    table = _BlockedTable(df, keys, order, {"group_total": f"sum({weight})"}, {})
    block_cumsum = f"sum({weight}) OVER ({table.window} {FRAME_TO_CURRENT_ROW})"
    rows = table.with_group_sums(
        derive(table.rows, {"running_total": block_cumsum, **table.block_sums()})
    )
    if table.large is None:
        return rows
    block_totals = summarize(
        table.large_rows(), [*keys, "_block"], {"_weight": f"sum({weight})"}
    )
    prefix_sum = f"sum(_weight) OVER (PARTITION BY {idents(keys)} ORDER BY _block {FRAME_BEFORE_CURRENT_ROW})"
    offsets = derive(block_totals, {"_offset": prefix_sum})
    rows = rows.join(broadcast(offsets.drop("_weight")), [*keys, "_block"], "left")
    rows = derive(rows, {"running_total": "running_total + coalesce(_offset, 0)"})
    return rows.drop("_block", "_offset")


class _BlockedTable:
    """A table whose skewed groups, if any, are range-partitioned by a ``_block`` column."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sums: Mapping[str, str],
        tallies: Mapping[str, str],
    ):
        self.df = df
        self.keys = list(keys)
        self.order = list(order)
        self.sums = sums
        sizes, stats = materialize_with_counts(
            summarize(df, keys, {"_size": "count(1)", **sums, **tallies}),
            {
                "total": "sum(_size)",
                "largest": "max(_size)",
                **{n: f"sum({n})" for n in tallies},
            },
        )
        self.sizes = sizes
        self.totals = {name: stats[name] for name in tallies}
        max_rows = max_rows_per_task(df.sparkSession, stats["total"])

        self.whole_group = f"PARTITION BY {idents(keys)} ORDER BY {idents(order)}"
        self.large = None
        self.rows = df
        self.partition = idents(keys)
        if stats["largest"] > max_rows:
            self.large = broadcast(sizes.where(f"_size > {max_rows}"))
            self._cuts, self._cut_count = self._choose_cuts(max_rows)
            self.rows = self._numbered(df)
            self.partition = f"{idents(keys)}, _block"
        self.window = f"PARTITION BY {self.partition} ORDER BY {idents(order)}"

    def large_rows(self) -> DataFrame:
        """Return the rows of the skewed groups, with their ``_block``."""
        return self._numbered(self.df.join(self.large, self.keys, "left_semi"))

    def block_sums(self) -> dict[str, str]:
        """Return window expressions for per-block sums, which are final for single-block groups."""
        return {
            name: f"{sql} OVER ({self.window} {FRAME_UNBOUNDED})"
            for name, sql in self.sums.items()
        }

    def with_group_sums(self, rows: DataFrame) -> DataFrame:
        """Replace the per-block sums of skewed groups with the sums over the whole group."""
        if self.large is None or not self.sums:
            return rows
        group_sums = self.large.select(*self.keys, struct(*self.sums).alias("_whole"))
        rows = rows.join(group_sums, self.keys, "left")
        return derive(rows, {n: f"coalesce(_whole.{n}, {n})" for n in self.sums}).drop(
            "_whole"
        )

    def _choose_cuts(self, max_rows: int) -> tuple[Column, int]:
        """Return a sorted array of block boundaries, and its length.

        As in range partitioning, boundaries are sampled. This affects only how balanced blocks are.
        """
        step = min(_SAMPLES_PER_BLOCK, max_rows)
        sample = self.df.select(*self.keys, *self.order).sample(step / max_rows, seed=0)
        sample = sample.join(self.large, self.keys, "left_semi")
        ranked = derive(sample, {"_rank": f"row_number() OVER ({self.whole_group})"})
        boundaries_expr = (
            f"sort_array(collect_list(struct({idents(self.keys + self.order)})))"
        )
        boundaries, counts = materialize_with_counts(
            summarize(
                ranked.where(f"_rank % {step} = 0"), [], {"cuts": boundaries_expr}
            ),
            {"length": "sum(size(cuts))"},
        )
        return boundaries.scalar(), counts["length"]

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, the number of boundaries before each row, found by binary search.

        The boundaries come from a scalar subquery, so tasks share one array and rows do not carry it.
        """
        key = struct(*self.keys, *self.order)
        block_id = col("_block")
        rows = derive(df, {"_block": "0"})
        for bit in reversed(range(self._cut_count.bit_length())):
            is_past = get(self._cuts, block_id + (2**bit - 1)) < key
            rows = rows.withColumn(
                "_block", when(is_past, block_id + 2**bit).otherwise(block_id)
            )
        return rows


def _build_halo_rows(
    table: _BlockedTable, reach: int, anchors: Sequence[str]
) -> DataFrame:
    """Replicate rows into the other blocks whose windows need them.

    Only a block's first and last ``reach`` rows, and its first and last row per anchor, are visible
    to other blocks. These few edge rows are sorted per group to find the target blocks of each.
    """
    rows = derive(
        table.large_rows(), {"_position": f"row_number() OVER ({table.window})"}
    )
    over_block = f"OVER ({table.window} {FRAME_UNBOUNDED})"
    over_group = f"OVER ({table.whole_group})"
    edge_conditions = [
        f"_position <= {max(reach, 1)}",
        f"_position > count(1) {over_block} - {reach}",
    ]
    edge_conditions += [
        f"_position = {agg_fn}(if({anchor}, _position, NULL)) {over_block}"
        for anchor in anchors
        for agg_fn in ("min", "max")
    ]
    edge_rows = derive(rows, {"_at_edge": any_of(edge_conditions)}).where("_at_edge")

    def block_limits(offset_fn: str, agg_fn: str) -> str:
        """Return SQL for the farthest blocks that need a row, for ``reach`` and for each anchor.

        Each is the block where nearer rows supersede it, or else the group's first or last block.
        """
        end_block = f"{agg_fn}(_block) OVER ({table.whole_group} {FRAME_UNBOUNDED})"
        limits = [
            "_block",
            f"coalesce({offset_fn}(_block, {reach}) {over_group}, {end_block})",
        ]
        for anchor in anchors:
            anchor_block = (
                f"{offset_fn}(if({anchor}, _block, NULL)) IGNORE NULLS {over_group}"
            )
            limits.append(f"if({anchor}, coalesce({anchor_block}, {end_block}), NULL)")
        return ", ".join(limits)

    target_blocks = f"sequence(least({block_limits('lag', 'min')}), greatest({block_limits('lead', 'max')}))"
    edge_rows = derive(
        edge_rows, {"_seen_from": f"array_remove({target_blocks}, _block)"}
    )
    halo_rows = derive(
        edge_rows, {"_block": "explode(_seen_from)", "_borrowed": "true"}
    )
    return halo_rows.drop("_position", "_at_edge", "_seen_from")
