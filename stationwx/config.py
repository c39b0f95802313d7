"""Column names and processing rules that can be configured per station network."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

STATION = "station"
TIME = "datetime_utc"
TIME_HEADER = "Datetime_UTC"
FLAG_SUFFIX = "_imputed"
ALL_STATIONS = "ALL_STATIONS"

# Maps each core measure's column name to its CSV header.
MEASURE_HEADERS = {
    "temperature": "Temperature",
    "rh": "Rh",
    "dew": "Dew",
    "rain": "Rain",
    "wind_direction": "Wind Direction",
    "wind_speed": "Wind Speed",
    "wind_gust_speed": "Wind Gust Speed",
}
MEASURES = tuple(MEASURE_HEADERS)

# Measures that vary slowly enough to impute a missing value from a nearby reading.
SLOW_VARYING_MEASURES = ("temperature", "rh", "dew", "wind_speed")

# Deduplication key for typed readings.
READING_COLUMNS = (STATION, TIME, *MEASURES)

# Raw timestamp string columns and their CSV headers, in order of precedence.
TIME_TEXT_HEADERS = {
    "datetime_utc_text": TIME_HEADER,
    "date_time_text": "Date/Time",
    "date_text": "Date",
    "time_text": "Time",
}

# Earliest (year, month) to load from the weather service's archive.
ARCHIVE_START = (2022, 1)

HourWindow = Literal["first_half", "full", "centered"]

# Maps lowercase header aliases to canonical headers.
HEADER_ALIASES = {
    "temp": "Temperature",
    "rel hum": "Rh",
    "accumulated rain": "Rain",
    "precip. amount": "Rain",
    "wind dir": "Wind Direction",
    "avg wind speed": "Wind Speed",
    "average wind speed": "Wind Speed",
    "wind spd": "Wind Speed",
    "windspd": "Wind Speed",
    "wind gust speed": "Wind Gust Speed",
    "wind gust  speed": "Wind Gust Speed",
    "gust speed": "Wind Gust Speed",
}

# Lowercase units recognized in headers, and their aliases.
UNITS = "c,f,km/h,m/s,mph,knots,mm,cm,m,in,ft,deg,10s deg,%,kpa,hpa".split(",")
UNIT_ALIASES = {
    "°c": "c",
    "°f": "f",
    "kmh": "km/h",
    "kph": "km/h",
    "ms": "m/s",
    "°": "deg",
    "mbar": "hpa",
}

# Keywords that identify data logger housekeeping columns.
EXCLUDED_HEADER_KEYWORDS = ("serial", "battery")

# Canonical headers of columns that are not needed for weather analysis.
EXCLUDED_HEADERS = (
    "Hmdx",
    "Wind Chill",
    "Day",
    "Water Pressure",
    "Diff Pressure",
    "Barometric Pressure",
    "Water Temperature",
    "Water Level",
    "Solar Radiation",
)


@dataclass(frozen=True)
class HeaderRules:
    """Rules for normalizing CSV headers and excluding columns."""

    aliases: Mapping[str, str] = field(default_factory=lambda: dict(HEADER_ALIASES))
    junk_words: tuple[str, ...] = EXCLUDED_HEADER_KEYWORDS
    unwanted: tuple[str, ...] = EXCLUDED_HEADERS

    @property
    def unwanted_words(self) -> tuple[str, ...]:
        """Exclusion keywords to match against headers that have not been normalized."""
        return ("solar", *self.junk_words, *self.unwanted)


@dataclass(frozen=True)
class Bound:
    """The physically valid range of a measure, inclusive.

    Attributes:
        clip: Clip out-of-range values to the nearest limit instead of setting them to null.
        resets_flag: Reset the imputation flag to 0 when this bound nulls a value, regardless of
            how it was imputed.
    """

    low: float
    high: float
    clip: bool = False
    resets_flag: bool = False


# Valid ranges, in degrees Celsius and percent.
BOUNDS = {
    "temperature": Bound(-40, 40),
    "rh": Bound(0, 100, clip=True),
    "dew": Bound(-100, 100, resets_flag=True),
}


@dataclass(frozen=True)
class FillRules:
    """Limits for gap filling. Distances are measured in rows, not elapsed time.

    Attributes:
        interpolate_rows: Maximum distance from an observed value for tier 1 interpolation.
        forward_rows: Number of additional rows that tier 2 forward-fills.
        backward_rows: Number of additional rows that tier 2 backward-fills.
        max_missing_percent: A station's measure is filled only if its missing percentage is below
            this threshold. None fills every station.
        carried: Measures eligible for tier 2 forward and backward fill.
        not_interpolated: Measures that skip tier 1.
        bounds: Valid range per measure, applied after tier 2.
        skip_complete: Skip the bounds for a measure that has no nulls in the entire table.
        flags: "attempted" records the last tier attempted for a value, even if it failed.
            "filled" records the tier that actually filled it, and is null where the value is null.
    """

    interpolate_rows: int = 3
    forward_rows: int = 6
    backward_rows: int = 3
    max_missing_percent: float | None = 25.0
    carried: tuple[str, ...] = SLOW_VARYING_MEASURES
    not_interpolated: tuple[str, ...] = ()
    bounds: Mapping[str, Bound] = field(default_factory=lambda: dict(BOUNDS))
    skip_complete: bool = True
    flags: Literal["attempted", "filled"] = "attempted"

    def __post_init__(self) -> None:
        if min(self.interpolate_rows, self.forward_rows, self.backward_rows) < 0:
            raise ValueError("Row limits must not be negative")
        if self.flags not in ("attempted", "filled"):
            raise ValueError(f"Unknown kind of flags: {self.flags!r}")

    @property
    def reach(self) -> int:
        """Maximum distance in rows from an observed value that tiers 1 and 2 can fill."""
        return self.interpolate_rows + max(self.forward_rows, self.backward_rows)


@dataclass(frozen=True)
class RunOptions:
    """Options for the jobs that ingest raw files. The light job uses only the first four.

    Attributes:
        coalesce: Coalesce duplicate columns, using the second as a fallback for the first.
        discover_times: Detect columns with 'date' and 'time' in their names, and also parse AM/PM,
            two-digit years, fractional seconds and date-only values.
        archive_start: Earliest year and month to load from the archive.
        hour_window: Window that selects the readings for each hourly aggregate.
        deduplicate: Drop duplicate rows before gap filling, so that overlapping exports do not
            double-count rainfall.
        local_times: Interpret timestamps without a UTC offset in the station's time zone.
        other_measures: Keep non-core measures.
    """

    header_rules: HeaderRules = HeaderRules()
    coalesce: bool = False
    discover_times: bool = False
    archive_start: tuple[int, int] = ARCHIVE_START
    fill_rules: FillRules = FillRules()
    hour_window: HourWindow = "first_half"
    deduplicate: bool = False
    local_times: bool = False
    other_measures: bool = True


def flag_of(measure: str) -> str:
    """Return the name of a measure's imputation flag column."""
    return measure + FLAG_SUFFIX
