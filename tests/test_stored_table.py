"""Tests for failure recovery and idempotent writes in stored tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from stationwx.functions.times import day_bucket
from stationwx.plans.incremental import CurrentReadings, DailyTable
from stationwx.queries import stored
from stationwx.sources.stored_table import StoredTable
from stationwx.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

SCHEMA = "name string, day date, amount int"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCHEMA, ["name"], "day")


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory for name=amount pairs; 'a' is dated January 1, 'b' February 1, etc."""

    def build_df(**amounts):
        values = ", ".join(
            f"('{name}', DATE'{date(2023, ord(name) - 96, 1)}', {amount})"
            for name, amount in amounts.items()
        )
        return spark.sql(f"VALUES {values} AS t(name, day, amount)")

    return build_df


def collect_amounts(df):
    return sorted((row.name, row.amount) for row in df.collect())


def test_commit_upserts_rows_and_ignores_duplicate_version(table, rows):
    assert collect_amounts(table.read()) == []
    table.commit(rows(a=1, b=2), 0)
    table.commit(rows(b=3, c=4), 1)
    table.commit(rows(b=99), 1)
    assert collect_amounts(table.read()) == [("a", 1), ("b", 3), ("c", 4)]
    assert collect_amounts(table.read(before=1)) == [("a", 1), ("b", 2)]
    assert collect_amounts(table.read(dates_of=rows(b=0))) == [("b", 3)]


def test_incomplete_commit_is_ignored_and_overwritten(table, rows, tmp_path):
    table.commit(rows(a=1))
    table.commit(rows(a=2, b=2))
    (tmp_path / "changes/version=1/_SUCCESS").unlink()
    assert collect_amounts(table.read()) == [("a", 1)]
    table.commit(rows(a=3))
    assert collect_amounts(table.read()) == [("a", 3)]


def test_replace_writes_only_changed_rows(table, rows):
    table.commit(rows(a=1, b=2, c=3))
    table.replace(table.read(), rows(a=1, b=5, d=6))
    assert collect_amounts(table.added_in(1)) == [("b", 5), ("d", 6)]
    assert collect_amounts(table.read()) == [("a", 1), ("b", 5), ("d", 6)]


def test_snapshot_supersedes_earlier_commits(table, rows):
    table.commit(rows(a=1, b=2))
    table.replace(table.read(), rows(b=3, c=4))
    table.compact()
    assert all("snapshots" in path for path in table.read().inputFiles())
    table.commit(rows(c=5))
    assert collect_amounts(table.read()) == [("b", 3), ("c", 5)]
    assert collect_amounts(table.read(before=1)) == [("a", 1), ("b", 2)]


def test_merge_recent_compacts_versions_and_preserves_deletes(table, rows):
    for version, name in enumerate("abcdaef"):
        deleted_df = table.read().where(f"name = 'b' AND {version} = 5")
        table.replace(deleted_df, rows(**{name: version}), version)
        table.merge_recent(version, fan_in=2)
    assert collect_amounts(table.read()) == [
        ("a", 4),
        ("c", 2),
        ("d", 3),
        ("e", 5),
        ("f", 6),
    ]
    assert collect_amounts(table.read(before=3)) == [("a", 0), ("b", 1), ("c", 2)]
    scanned_dirs = {
        "/".join(path.split("/")[-4:-2]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "merged-4/version=3",
        "merged-2/version=5",
        "changes/version=6",
    }


def test_read_for_late_row_is_pruned_to_its_station_and_day(
    spark, sample_tables, tmp_path
):
    observations = read_table(spark, sample_tables, "observations").where(
        "obs_id % 2 = 0"
    )
    timestamped_df = observations.where("datetime_utc IS NOT NULL").withColumn(
        "station", lit("Late")
    )
    current = CurrentReadings(spark, str(tmp_path))
    current.merge(timestamped_df.union(observations))
    late_df = timestamped_df.orderBy("obs_id").limit(1)
    station_days_df = current.table.read(dates_of=late_df).selectExpr(
        "station", day_bucket("datetime_utc")
    )
    assert set(station_days_df.collect()) == {
        late_df.selectExpr("station", day_bucket("datetime_utc")).first()
    }


def test_merge_is_order_independent_and_idempotent(spark, awkward_tables, tmp_path):
    observations = read_table(spark, awkward_tables, "observations")
    current = CurrentReadings(spark, str(tmp_path))
    for parity in (1, 0, 1):
        current.merge(observations.where(f"pmod(obs_id, 2) = {parity}"))
    assert_same_rows(
        current.table.read(), run_sql(stored.UPSERT_OBSERVATIONS_SQL, awkward_tables)
    )
    assert_same_rows(
        current.quarantine.read(), observations.where("datetime_utc IS NULL")
    )


def test_refresh_writes_only_affected_days_and_is_idempotent(
    spark, sample_tables, tmp_path
):
    observations = read_table(spark, sample_tables, "observations")
    daily = DailyTable(spark, str(tmp_path))
    daily.build(observations.where(f"NOT {daily.is_late}"))
    for _ in range(2):
        daily.refresh(observations, observations.where(daily.is_late))
    assert_same_rows(
        daily.table.read(), run_sql(stored.DAILY_REFRESH_INCREMENTAL_SQL, sample_tables)
    )
    assert_same_rows(
        daily.table.added_in(1), daily.table.read().where("outcome != 'kept'")
    )
