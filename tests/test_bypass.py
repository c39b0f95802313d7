"""Tests that rows which cannot be imputed bypass the join. All test data is synthetic."""

from __future__ import annotations

import pytest

from stationwx.config import MEASURES
from stationwx.operators.impute import impute_screened, impute_tiered
from stationwx.queries import quality, rollups
from tests.compare import assert_same_rows
from tests.conftest import STRESS_CONF, settings
from tests.test_plans import NO_BROADCAST_CONF

SHUFFLE_JOIN_CONF = NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def tables(series, tmp_path):
    """Write 100 observations for a station with no rain gauge, five of them with null humidity."""
    values = dict.fromkeys(MEASURES, [1.0] * 100)
    values |= {
        "rain": [None] * 100,
        "rh": [None if i % 20 == 1 else 50.0 for i in range(100)],
    }
    series(**values).write.parquet(f"{tmp_path}/observations.parquet")
    return str(tmp_path)


def count_shuffle_join_rows(df) -> int:
    """Execute the DataFrame and return the total output row count of its sort-merge joins."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "SortMergeJoin":
            row_count += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_count


def test_quality_report_joins_only_imputable_rows(spark, tables, monkeypatch):
    monkeypatch.setattr("stationwx.operators.quality.quality_report", lambda df: df)
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert count_shuffle_join_rows(quality.quality_report(spark, tables)) == 5


def test_screened_daily_rollup_joins_only_imputable_rows(spark, tables):
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert (
            count_shuffle_join_rows(rollups.daily_rollup_screened(spark, tables)) == 5
        )


@pytest.fixture
def odd_rows(spark):
    """Return edge cases: null keys, tied timestamps, outliers, a missing sensor, duplicate IDs."""

    def build_measure_expr(index: int) -> str:
        null_condition = f"id % 17 = {index} OR (id % 3 = 1 AND {index} = 2)"
        return f"if({null_condition}, NULL, double(id % 50 * {index + 1})) AS {MEASURES[index]}"

    df = spark.range(240).selectExpr(
        "id AS obs_id",
        "get(array('A', 'B', NULL), id % 3) AS station",
        "if(id % 19 = 0, NULL, timestamp_seconds(id DIV 6 * 600)) AS datetime_utc",
        *map(build_measure_expr, range(len(MEASURES))),
    )
    return df.unionByName(df.dropna().where("obs_id % 10 = 0"))


@pytest.mark.parametrize("limits", [{}, STRESS_CONF])
def test_bypass_preserves_tiered_imputation_results(spark, odd_rows, limits):
    with settings(spark, limits):
        assert_same_rows(impute_tiered(odd_rows, bypass=True), impute_tiered(odd_rows))


def test_bypass_preserves_screened_imputation_results(odd_rows, monkeypatch):
    assert impute_screened(odd_rows.limit(0)).count() == 0
    bypassed_df = impute_screened(odd_rows)
    monkeypatch.setattr(
        "stationwx.operators.impute.impute_tiered",
        lambda *args, bypass: impute_tiered(*args),
    )
    assert_same_rows(bypassed_df, impute_screened(odd_rows))
