"""Timestamp parsing and bucketing expressions, all independent of the session time zone."""

from __future__ import annotations

from stationwx.functions.quoting import string

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_OFFSET = r"[+-]\d{2}:?\d{2}"
_TIMESTAMP = (
    r"(?s)^(?:"
    r"(?:(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})|(?!0000)(\d{4})-(\d{2})-(\d{2}))"
    r"[ T](\d{1,2}:\d{2})(?::(\d{2}))?"
    rf"(?: ?(?:Z|({_OFFSET})))?"
    r"|.*)\z"
)

# Fixed-width formats, restricted to dates and times that are valid in every year.
_MONTH_DAY = (
    r"(?:(?:0[1-9]|1[0-2]){0}(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2]){0}(?:29|30)|(?:0[13578]|1[02]){0}31)"
)
_PADDED_TIMESTAMP = (
    rf"^(?:{_MONTH_DAY.format('/')}/[1-9]\d\d\d|[1-9]\d\d\d-{_MONTH_DAY.format('-')})"
    r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:Z| [+-](?:0\d|1[0-7])[0-5]\d)?)?\z"
)

# Regex replacements that normalize additional date formats. Two-digit years map to 1969-2068.
_LOOSE_DATES = {
    r"^(\d{4})/(\d{2})/(\d{2})": "$1-$2-$3",
    r"^(\d{1,2}/\d{1,2})/(69|[7-9]\d)(?!\d)": "$1/19$2",
    r"^(\d{1,2}/\d{1,2})/(\d{2})(?!\d)": "$1/20$2",
    r"^[\d/-]+\z": "$0 0:00",
}
_LOOSE_CLOCK = (
    r"^([\d/-]+[ T])(\d{1,2})(:\d{2})(?:(:\d{2})(?:\.(\d{1,9}))?)?(?: ?([AaPp])[Mm])?"
    rf"( ?(?:Z|{_OFFSET}))?\z"
)


def parse_utc(text: str) -> str:
    """Parse a string as a timestamp, returning null on failure.

    Accepts M/D/YYYY or YYYY-MM-DD, then H:MM or H:MM:SS, then an optional Z or offset; no offset
    means UTC. A single regex rewrites every supported format to a castable string and anything
    else to an invalid one, so mixed formats cost only one match per row.
    """
    iso = f"regexp_replace({text}, {string(_TIMESTAMP)}, '$3$4-$1$5-$2$6 $7:$8 UTC$9')"
    return f"try_cast(replace({iso}, ': ', ':00 ') AS TIMESTAMP_LTZ)"


def parse_padded_utc(text: str) -> str:
    """Parse the common zero-padded formats of :func:`parse_utc`, returning null for all others.

    This fast path uses digit arithmetic, which is several times faster than rewriting and casting.
    ``text`` is referenced many times, so it should be a column rather than a computed expression.
    """

    def extract_int(start: int | str, digits: int = 2) -> str:
        return f"int(substr({text}, {start}, {digits}))"

    year, month, day = (
        extract_int(f"if(contains({text}, '/'), {us_start}, {iso_start})", digits)
        for us_start, iso_start, digits in ((7, 1, 4), (1, 6, 2), (4, 9, 2))
    )
    sign = f"if(substr({text}, 21, 1) = '-', -1, 1)"
    offset = f"if(octet_length({text}) > 20, {sign} * (60 * {extract_int(22)} + {extract_int(24)}), 0)"
    minutes = f"60 * {extract_int(12)} + {extract_int(15)} - {offset}"
    seconds = f"60 * ({minutes}) + if(octet_length({text}) > 16, {extract_int(18)}, 0)"
    micros = f"unix_date(make_date({year}, {month}, {day})) * {DAY}L + ({seconds}) * 1000000L"
    return f"if({text} RLIKE {string(_PADDED_TIMESTAMP)}, timestamp_micros({micros}), NULL)"


def normalize_date_text(text: str) -> str:
    """Normalize YYYY/MM/DD and M/D/YY dates, and append midnight to date-only strings."""
    for pattern, replacement in _LOOSE_DATES.items():
        text = f"regexp_replace({text}, {string(pattern)}, {string(replacement)})"
    return text


def parse_loose_utc(text: str) -> str:
    """Parse like :func:`parse_utc`, also accepting AM/PM and fractional seconds.

    Fractional seconds are truncated to microseconds.
    """
    pattern = string(_LOOSE_CLOCK)
    hour, fraction, am_pm = (
        f"regexp_extract({text}, {pattern}, {group})" for group in (2, 5, 6)
    )
    hour = f"try_cast({hour} AS INT)"
    hour_adjustment = f"""CASE
        WHEN {am_pm} = '' THEN 0
        WHEN {hour} BETWEEN 1 AND 12 THEN if(upper({am_pm}) = 'P', 12, 0) - if({hour} = 12, 12, 0)
    END"""
    base_timestamp = parse_utc(f"regexp_replace({text}, {pattern}, '$1$2$3$4$7')")
    micros = f"unix_micros({base_timestamp}) + {hour_adjustment} * {HOUR}L + int(rpad({fraction}, 6, '0'))"
    return f"timestamp_micros({micros})"


def combine_date_time(date: str, time: str) -> str:
    """Parse separate date and time strings as one timestamp, returning null if either is null."""
    return parse_utc(concat_date_time(date, time))


def concat_date_time(date: str, time: str) -> str:
    """Concatenate date and time strings, returning null if either is null."""
    return f"concat(trim({date}), ' ', trim({time}))"


def has_offset(text: str) -> str:
    """Check whether a timestamp string has an explicit UTC offset or Z suffix."""
    pattern = rf"(?:Z|{_OFFSET}) *\z"
    return f"({text} RLIKE {string(pattern)})"


def floor_div(dividend: str, divisor: int) -> str:
    """Apply floor division, so that pre-epoch timestamps are bucketed consistently."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) DIV {divisor}L)"


def epoch_hour(timestamp: str) -> str:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(f"unix_micros({timestamp})", HOUR)


def micros_into_hour(timestamp: str) -> str:
    """Return the microseconds elapsed since the start of the UTC hour."""
    return f"pmod(unix_micros({timestamp}), {HOUR}L)"


def hour_bucket(timestamp: str, offset_micros: int = 0) -> str:
    """Add ``offset_micros`` to a timestamp and truncate it to the UTC hour."""
    return f"timestamp_micros({floor_div(f'unix_micros({timestamp}) + {offset_micros}L', HOUR)} * {HOUR}L)"


def micros_to_date(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a date."""
    return f"date_from_unix_date(CAST({floor_div(micros, DAY)} AS INT))"


def day_bucket(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return micros_to_date(f"unix_micros({timestamp})")


def month_bucket(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({day_bucket(timestamp)}, 'MONTH')"
