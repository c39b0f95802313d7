"""Tests that skewed groups are split into blocks without changing results."""

from __future__ import annotations

import pytest

from stationwx.operators.blocks import (
    prepare_ordered_groups,
    drop_halo_rows,
    running_total,
)
from stationwx.operators.lookup import can_broadcast, join_lookup
from stationwx.operators.ordering import number_rows
from tests.compare import assert_same_rows
from tests.conftest import settings

ROWS = 30_000
SMALL_BLOCKS_CONF = {
    "spark.stationwx.minBlockRows": "1",
    "spark.stationwx.maxBlocks": "30",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where one station has a third of the rows, all with the same time."""
    with settings(spark, SMALL_BLOCKS_CONF):
        yield spark.range(ROWS).selectExpr(
            "id",
            "if(id % 3 = 0, 'busy', string(id % 300)) AS station",
            "if(id % 3 = 0, 0, id) AS t",
        )


def test_block_sizes_are_bounded_under_skew(skewed):
    groups = prepare_ordered_groups(
        skewed, ["station"], ["t", "id"], reach=2, anchors=["id = 15000"]
    )
    sizes = groups.rows.groupBy("station", "_block").count().toPandas()
    assert sizes["count"].max() < 2 * ROWS / 30
    assert sizes[sizes.station != "busy"].station.is_unique
    assert sizes["count"].sum() - ROWS <= 5 * (sizes.station == "busy").sum()


def test_lead_and_lag_resolve_neighbors_and_anchors_across_blocks(skewed):
    offsets = {
        "second_next": "lead(id, 2)",
        "earlier": "lag(if(id = 15000, id, NULL)) IGNORE NULLS",
        "later": "lead(if(id = 15000, id, NULL)) IGNORE NULLS",
    }
    groups = prepare_ordered_groups(
        skewed,
        ["station"],
        ["t", "id"],
        reach=2,
        anchors=["id = 15000"],
        sums={"size": "count(1)"},
        offsets=offsets,
    )
    expected_df = skewed.selectExpr(
        "id",
        "count(1) OVER (PARTITION BY station) AS size",
        *(
            f"{expr} OVER (PARTITION BY station ORDER BY t, id) AS {name}"
            for name, expr in offsets.items()
        ),
    )
    assert_same_rows(
        drop_halo_rows(groups.rows).select(*expected_df.columns), expected_df
    )


def test_running_total_matches_native_window(skewed):
    expected_df = skewed.selectExpr(
        "id",
        "sum(id % 5) OVER (PARTITION BY station ORDER BY t, id) AS running_total",
        "sum(id % 5) OVER (PARTITION BY station) AS group_total",
    )
    totals_df = running_total(skewed, ["station"], ["t", "id"], "id % 5")
    assert_same_rows(totals_df.select(*expected_df.columns), expected_df)


def test_row_numbers_are_global(skewed):
    assert (
        number_rows(skewed, ["-id"], "place").where(f"place = {ROWS} - id").count()
        == ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, skewed, how):
    lookup_df = skewed.where("station NOT LIKE '1%'").groupBy("station").count()
    assert can_broadcast(lookup_df)
    with settings(spark, {"spark.stationwx.maxBroadcastBytes": "1000"}):
        assert not can_broadcast(lookup_df)
        joined_df = join_lookup(skewed, lookup_df, ["station"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "station", how))


def test_large_lookup_is_broadcast_after_pruning_unused_keys(spark, skewed, capsys):
    lookup_df = spark.range(ROWS).selectExpr("string(id) AS station", "-id AS code")
    conf = {
        "spark.stationwx.maxBroadcastBytes": "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        assert not can_broadcast(lookup_df)
        joined_df = join_lookup(skewed, lookup_df, ["station"])
        joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(joined_df, skewed.join(lookup_df, "station", "left"))
