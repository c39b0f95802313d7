"""Detect faults that bounds checks miss: stuck sensors, spikes, clock errors and export overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.config import STATION, TIME
from stationwx.functions.numeric import percent
from stationwx.functions.quoting import double, ident, string
from stationwx.functions.times import DAY, HOUR, MINUTE, day_bucket
from stationwx.operators.blocks import prepare_ordered_groups, drop_halo_rows
from stationwx.operators.bounds import apply_bounds
from stationwx.operators.columns import derive, unpivot, summarize
from stationwx.operators.profile import TIME_RANGE
from stationwx.operators.rollup import DATE, label_days
from stationwx.operators.series import deduplicate_by_station_time, with_neighbours

# Maximum plausible change between consecutive readings, in each measure's unit.
MAX_JUMPS = {"temperature": 3.0, "rh": 15.0, "dew": 3.0}


def sensor_persistence(
    df: DataFrame,
    measures: Sequence[str] = (
        "temperature",
        "rh",
        "dew",
        "wind_direction",
        "wind_speed",
    ),
    min_hours: float = 3,
) -> DataFrame:
    """Report the smallest daily range and the number of stuck days per station and measure.

    A UTC date is checked only if the measure's readings span at least ``min_hours`` of it.
    """
    range_exprs = {}
    for measure in measures:
        value = ident(measure)
        read_at = f"nvl2({value}, unix_micros({TIME}), NULL)"
        has_min_span = f"max({read_at}) - min({read_at}) >= {int(min_hours * HOUR)}L"
        range_exprs[measure] = f"if({has_min_span}, max({value}) - min({value}), NULL)"
    daily_ranges = unpivot(
        summarize(label_days(df), [STATION, DATE], range_exprs),
        [STATION, DATE],
        [
            {"measure": string(measure), "spread": ident(measure)}
            for measure in measures
        ],
    )
    return summarize(
        daily_ranges.where("spread IS NOT NULL"),
        [STATION, "measure"],
        {
            "checked_days": "count(1)",
            "smallest_range": "min(spread)",
            "stuck_days": "count_if(spread = 0)",
            "last_stuck_date": f"max(if(spread = 0, {DATE}, NULL))",
        },
    )


def spike_readings(
    df: DataFrame, max_jumps: Mapping[str, float] = MAX_JUMPS, within_hours: float = 1
) -> DataFrame:
    """Find in-bounds values far above or far below both neighbours within ``within_hours``.

    ``jump`` is the signed difference from the neighbour that is closer in value. A weather front
    shifts the series in one direction only, so it is not reported.
    """
    series = with_neighbours(
        apply_bounds(deduplicate_by_station_time(df, list(max_jumps))), list(max_jumps)
    )
    row_exprs = [
        {
            "measure": string(measure),
            "reading": ident(measure),
            "before": f"_before_{i}",
            "after": f"_after_{i}",
            "max_jump": double(max_jump),
        }
        for i, (measure, max_jump) in enumerate(max_jumps.items())
    ]
    time_micros = f"unix_micros({TIME})"
    candidates = unpivot(series, [STATION, TIME], row_exprs).where(
        f"{time_micros} - before.micros <= {int(within_hours * HOUR)}L "
        f"AND after.micros - {time_micros} <= {int(within_hours * HOUR)}L"
    )
    low = "least(before.value, after.value)"
    high = "greatest(before.value, after.value)"
    jumps = derive(
        candidates, {"jump": f"reading - greatest({low}, least(reading, {high}))"}
    )
    return jumps.where("abs(jump) > max_jump").select(
        STATION, TIME, "measure", "reading", "jump"
    )


def clock_fault(ahead_minutes: int = 10, behind_days: int = 365) -> str:
    """Return SQL that classifies a row's timestamp fault, or yields null if there is none.

    The fault is 'missing' for a null timestamp, 'ahead' if a reading was received before it was
    taken, or 'reset' if it is so old that the logger's clock must have been reset.
    """
    delay = f"unix_micros(received_at) - unix_micros({TIME})"
    return f"""CASE
        WHEN {TIME} IS NULL THEN 'missing'
        WHEN {delay} < {-ahead_minutes * MINUTE}L THEN 'ahead'
        WHEN {delay} > {behind_days * DAY}L THEN 'reset'
    END"""


def clock_faults(df: DataFrame, fault_expr: str = clock_fault()) -> DataFrame:
    """Summarize faulty rows by station, received date and :func:`clock_fault` type."""
    rows = derive(df, {"received_date": day_bucket("received_at"), "fault": fault_expr})
    keys = [STATION, "received_date", "fault"]
    return summarize(
        rows.where("fault IS NOT NULL"), keys, {"readings": "count(1)", **TIME_RANGE}
    )


def reporting_cadence(df: DataFrame, fault_expr: str = clock_fault()) -> DataFrame:
    """Report each station's most common interval between readings and how regularly it reports.

    Fill limits are in rows, so the interval converts them to minutes. ``complete_percent`` compares
    the number of distinct timestamps with the number expected over the station's time span.
    Rows from a clock that was ahead or reset would extend that span by years, so they are only
    counted, as ``wrong_clock_rows``.
    """
    rows = derive(df, {"fault": fault_expr})
    valid_times = rows.where("fault IS NULL").selectExpr(
        STATION, "obs_id", f"unix_micros({TIME}) AS now"
    )
    fault_counts = summarize(
        rows.where("fault != 'missing'"), [STATION], {"wrong": "count(1)"}
    )
    series = prepare_ordered_groups(
        valid_times, [STATION], ["now", "obs_id"], reach=1, offsets={"then": "lag(now)"}
    )
    intervals = (
        drop_halo_rows(series.rows)
        .selectExpr(STATION, "now - `then` AS step")
        .where("step > 0")
    )
    station_stats = summarize(
        summarize(intervals, [STATION, "step"], {"times": "count(1)"}),
        [STATION],
        {
            "usual": "min_by(step, struct(-times, step))",
            "kept": "max(times)",
            "intervals": "sum(times)",
            "record": "sum(step * times)",
        },
    )
    return station_stats.join(fault_counts, STATION, "left").selectExpr(
        STATION,
        "intervals",
        f"usual / {MINUTE}L AS usual_minutes",
        f"{percent('kept', 'intervals')} AS regular_percent",
        f"{percent('intervals + 1', 'record DIV usual + 1')} AS complete_percent",
        "coalesce(wrong, 0) AS wrong_clock_rows",
    )


def export_overlap(df: DataFrame, file_column: str) -> DataFrame:
    """Count each export's new rows and the rows that duplicate an earlier row.

    An export without new rows is redundant. Rows are compared on all columns but ``file_column``.
    """
    dedup_keys = [column for column in df.columns if column != file_column]
    first_occurrences = summarize(
        df, dedup_keys, {file_column: f"min({ident(file_column)})"}
    )
    new_counts = summarize(first_occurrences, [file_column], {"new_rows": "count(1)"})
    total_counts = summarize(df, [file_column], {"row_count": "count(1)"})
    counts = total_counts.join(new_counts, file_column, "left").fillna({"new_rows": 0})
    return derive(counts, {"repeated_rows": "row_count - new_rows"})
