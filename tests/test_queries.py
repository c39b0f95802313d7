"""Compare every query that has an exact result with reference SQL or a brute-force implementation.

Each query runs on the sample tables, on edge-case tables (with every group split into tiny blocks
and lookup broadcasts disabled), and on empty tables.
"""

from __future__ import annotations

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module

import pytest

import stationwx.queries
from stationwx.queries import streams
from tests.brute_force import ReferenceQueries
from tests.compare import assert_same_rows, run_sql
from tests.conftest import STRESS_CONF

QUERIES = {
    name: function
    for module_info in pkgutil.iter_modules(
        stationwx.queries.__path__, "stationwx.queries."
    )
    for name, function in inspect.getmembers(
        import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name
    and list(inspect.signature(function).parameters) == ["spark", "folder"]
    and not name.startswith("_")
}

SQL_BY_QUERY = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
} | {
    "stream_hourly_rollup": streams.WHOLE_HOUR_ROLLUP_SQL,
    "stream_daily_upsert": streams.DISTINCT_DAILY_ROLLUP_SQL,
    "stream_drop_duplicates": streams.DISTINCT_READINGS_SQL,
    "stream_gap_fill": streams.INTERPOLATE_AND_CARRY_SQL,
    "stream_gate_monitor": streams.GATE_CROSSINGS_SQL,
    "stream_bounds_alerts": streams.BOUNDS_ALERTS_SQL,
    "stream_reporting_periods": streams.REPORTING_PERIODS_SQL,
}

# Checked against query-specific invariants in test_fire, test_network and test_quality.
QUERIES_TESTED_ELSEWHERE = {
    *(
        "fine_fuel_moisture_code",
        "duff_moisture_code",
        "drought_code",
        "fire_weather_index",
    ),
    *("fire_season_severity", "station_climate_clusters", "area_principal_components"),
    *("quality_stats_approx", "station_coverage_approx"),
}

get_reference_queries = cache(ReferenceQueries)


@pytest.fixture(scope="module")
def folders(sample_tables, awkward_tables, empty_tables):
    return {"sample": sample_tables, "awkward": awkward_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as each uses one core on tiny tables."""

    def run_query(name, dataset):
        session = spark.newSession()
        for key, value in STRESS_CONF.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[dataset]).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_query_gives_the_expected_rows"
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_TESTED_ELSEWHERE]
)
def test_query_gives_the_expected_rows(results, folders, name, tables):
    data_dir = folders[tables]
    expected = (
        run_sql(SQL_BY_QUERY[name], data_dir)
        if name in SQL_BY_QUERY
        else getattr(get_reference_queries(data_dir), name)()
    )
    assert_same_rows(results[name, tables].result(), expected)
