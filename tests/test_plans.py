"""Tests for query plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest

from stationwx.config import MEASURES, RunOptions
from stationwx.operators.impute import impute_tiered
from stationwx.plans.clean import resolve_field_names, parse_lines
from stationwx.plans.full_run import roll_up_days, roll_up_hours
from stationwx.plans.ingest import Inputs, load_sources
from stationwx.queries import filling, network, rollups
from stationwx.sources.archive import read_archive_parts, filter_in_scope
from stationwx.sources.file_tree import read_file_tree
from stationwx.sources.workspace import create_temp_folder, get_shared_root
from tests.conftest import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.M))


@pytest.fixture(scope="module")
def parts(spark, sample_tables):
    return load_sources(Inputs.from_tables(spark, sample_tables))


@pytest.mark.parametrize(
    "query",
    [
        filling.impute_tiered,
        filling.gap_inventory,
        network.station_similarity,
        network.microclimate_scores,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, crowded, sample_tables, query
):
    forbidden = "EvalPython|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(forbidden, explain_plan(query(spark, sample_tables)))


def test_rollup_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_tables
):
    wind_df = rollups.monthly_prevailing_wind(spark, sample_tables)
    assert (
        "struct<station:string,datetime_utc:timestamp,wind_direction:double>"
        in explain_plan(wind_df)
    )
    assert (
        "PushedFilters: [IsNotNull(datetime_utc), IsNotNull(wind_direction)]"
        in explain_plan(wind_df)
    )
    assert (
        count_shuffles(wind_df)
        == count_shuffles(rollups.daily_rollup(spark, sample_tables))
        == 1
    )


def test_shuffle_count_is_independent_of_measure_count(spark, sample_tables):
    df = filling.readings(spark, sample_tables)
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffles(impute_tiered(df, MEASURES)) == count_shuffles(
            impute_tiered(df, ["rh"])
        )


def test_imputing_skewed_station_scans_table_five_times(spark, crowded, sample_tables):
    readings_df = filling.readings(spark, sample_tables)
    scan_counts = []

    def record_scan_count(df):
        scan_counts.append(
            len(re.findall(r"^\(\d+\) Scan parquet", explain_plan(df), re.M))
        )
        return df

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count"):
            action = getattr(type(readings_df), name)
            patch.setattr(
                type(readings_df),
                name,
                lambda df, action=action: action(record_scan_count(df)),
            )
        record_scan_count(impute_tiered(readings_df))
    # One scan for group sizes and gaps, one for block boundaries, and three in the final plan:
    # the input rows, the overlap rows from adjacent blocks and the join back to the input.
    assert scan_counts == [1, 1, 3]


def test_fill_by_rules_does_not_shuffle_when_stations_are_broadcast(
    spark, sample_tables
):
    with settings(spark, NO_BROADCAST_CONF):
        assert count_shuffles(filling.fill_by_rules(spark, sample_tables)) == 0


def test_file_tree_is_not_auto_broadcast(spark, tmp_path):
    files_df = read_file_tree(spark, str(tmp_path))
    assert "Broadcast" not in explain_plan(
        files_df.join(files_df.groupBy("file_path").count(), "file_path")
    )


def test_duplicate_downloads_are_pruned_before_shuffle(spark, sample_tables):
    inputs = Inputs.from_tables(spark, sample_tables)
    assert "WindowGroupLimit" in explain_plan(
        read_archive_parts(filter_in_scope(inputs.fetches, inputs.stations))
    )


def test_core_measures_and_timestamps_are_parsed_without_higher_order_functions(parts):
    parsed_df = parse_lines(
        resolve_field_names(parts, RunOptions()), RunOptions(), None
    )
    _, per_line_plan = explain_plan(parsed_df.select("datetime_utc", *MEASURES)).split(
        "Arguments: inline(lines#"
    )
    assert "lambdafunction" not in per_line_plan


def test_other_measures_add_no_shuffle_to_core_aggregates(spark, sample_tables):
    df = filling.readings(spark, sample_tables).selectExpr(
        "*", "map('Snow', dew) AS others"
    )
    with settings(spark, NO_BROADCAST_CONF):
        for rollup_df in (roll_up_hours(df, RunOptions()), roll_up_days(df)):
            shuffle_inputs = re.findall(
                r"^\(\d+\) Exchange\n(.*)", explain_plan(rollup_df), re.M
            )
            assert (
                sum(not re.search("name#|buf#", columns) for columns in shuffle_inputs)
                == 1
            )
            assert not re.search(r"max\(readings#", explain_plan(rollup_df))


def test_imputation_codegen_stays_under_jit_method_size_limit(spark, sample_tables):
    df = filling.readings(spark, sample_tables).selectExpr(
        "*", "map('Snow', dew) AS others"
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain_plan(impute_tiered(df, traced=True), "codegen")
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
    )


def test_temp_folder_is_created_under_shared_root(spark):
    assert get_shared_root(spark).removeprefix("file:") in create_temp_folder(
        spark, "probe"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
