"""Tests for the execution of the daily fire risk job. All test data is synthetic."""

from __future__ import annotations

import re
from stationwx.operators.impute import impute_tiered
from stationwx.plans.full_run import FullRun
from stationwx.plans.ingest import Inputs
from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.test_jobs import write_text_file
from tests.test_plans import NO_BROADCAST_CONF, explain_plan

STATION_REGISTER_SQL = (
    "SELECT 1L AS station_id, 'Hill' AS station, 0 AS utc_offset_minutes"
)


def make_full_run(spark, base_dir, lines: list[str]) -> FullRun:
    write_text_file(base_dir, "in/Hill/a.csv", "\n".join(lines))
    inputs = Inputs.from_folders(
        spark, f"{base_dir}/in", None, spark.sql(STATION_REGISTER_SQL)
    )
    return FullRun(inputs, f"{base_dir}/out")


def test_fire_risk_is_unchanged_without_materializing_imputed_table(spark, tmp_path):
    lines = [
        f"7/{n}/2023,12:00,{20 + n},{'' if n == 3 else n},{n}" for n in range(1, 7)
    ]
    job = make_full_run(spark, tmp_path, ["Date,Time,Temp,RH,Wind Speed", *lines])
    risk_df = job.write_fire_risk()
    assert "filled" not in vars(job)
    assert [row.local_date.day for row in risk_df.where("noon_filled").collect()] == [3]
    assert job.filled.count() == risk_df.count() == 6
    assert_same_rows(job.write_fire_risk(), risk_df)


def test_imputation_uses_timestamp_as_leading_join_key(spark, series):
    with settings(spark, NO_BROADCAST_CONF):
        plan = explain_plan(
            impute_tiered(series(rh=[1, None, 3, 4, 5]), ["rh"]), "simple"
        )
    assert "SortMergeJoin [datetime_utc#" in plan
