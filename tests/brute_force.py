"""Naive pure-Python reference implementations of the queries that SQL cannot express.

Only lookup constants are shared with the library, so these are an independent check of its logic.
"""

from __future__ import annotations

import csv
import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from stationwx.config import HEADER_ALIASES, UNIT_ALIASES, UNITS, EXCLUDED_HEADERS

MEASURE_HEADERS = [
    "Temperature",
    "Rh",
    "Dew",
    "Rain",
    "Wind Direction",
    "Wind Speed",
    "Wind Gust Speed",
]
TIME_HEADERS = ["Datetime_UTC", "Date/Time", "Date", "Time"]
NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None"}


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def snake(name):
    return name.lower().replace(" ", "_")


def number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def normalize_cell(text):
    return text if number(text) is None else number(text)


def round2(value):
    if value is None:
        return None
    floor = math.floor(value * 100)
    return (
        floor + floor % 2
        if abs(value * 100 - floor - 0.5) <= 1e-7
        else round(value * 100)
    ) / 100


def parse_time(text):
    match = re.fullmatch(
        r"(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)[ T](\d\d?:\d\d(?::\d\d)?)"
        r"(?: ?(?:Z|([+-])(\d\d):?([0-5]\d)))?",
        text or "",
        re.A,
    )
    if not match:
        return None
    date, time, sign, hours, minutes = match.groups()
    offset = timedelta(hours=int(hours or 0), minutes=int(minutes or 0))
    a, b, c = map(int, re.split("[/-]", date))
    try:
        ymd = (c, a, b) if "/" in date else (a, b, c)
        local_time = datetime(*ymd, *map(int, time.split(":")), tzinfo=UTC)
    except ValueError:
        return None
    return (
        None
        if offset > timedelta(hours=18)
        else local_time + (offset if sign == "-" else -offset)
    )


def parse_time_lenient(text):
    match = re.fullmatch(
        r"([\d/-]+)(?:[ T](\d\d?)(:\d\d)(?:(:\d\d)(?:\.(\d{1,9}))?)?(?: ?([ap])m)?(|[ Z+-].*))?",
        text or "",
        re.A | re.I,
    )
    if not match:
        return None
    date, hour, minutes, seconds, fraction, am_pm, zone = match.groups("")
    if re.fullmatch(r"\d{4}/\d\d/\d\d", date):
        date = date.replace("/", "-")
    elif re.fullmatch(r"\d+/\d+/\d\d", date):
        date = f"{date[:-2]}{1969 + (int(date[-2:]) - 69) % 100}"
    if am_pm and not 1 <= int(hour) <= 12:
        return None
    hour = int(hour) % 12 + 12 * (am_pm in "pP") if am_pm else hour or 0
    timestamp = parse_time(f"{date} {hour}{minutes or ':00'}{seconds}{zone}")
    return timestamp and timestamp + timedelta(
        microseconds=int(fraction[:6].ljust(6, "0"))
    )


def parse_row_time(cells):
    utc, date_time, date, time = (
        cells.get(name) and cells[name].strip(" ") for name in TIME_HEADERS
    )
    return (
        parse_time(utc)
        or parse_time(date_time)
        or parse_time(date and time and f"{date} {time}")
    )


def shorten_header(header):
    return (
        header
        if header == "Datetime_UTC"
        else re.match(r"[^(_]*", header)[0].strip(" ")
    )


def canonicalize_header(header):
    if header in ("Datetime_UTC", "station"):
        return header
    short_name = shorten_header(header)
    return (
        "Dew"
        if "dew" in short_name.lower()
        else HEADER_ALIASES.get(short_name.lower(), short_name.title())
    )


@dataclass
class Sheet:
    source: str
    station: str
    encoding: str | None = None
    headers: list = field(default_factory=list)
    lines: list = field(default_factory=list)
    fetch_id: int | None = None
    written: list = field(default_factory=list)

    @classmethod
    def read(cls, source, station, content, fetch_id=None):
        try:
            text, encoding = (content or b"").decode("utf-8-sig"), "utf-8"
        except UnicodeDecodeError:
            text, encoding = content.decode("latin-1"), "latin-1"
        lines = [
            (line_no, line, next(csv.reader([line])))
            for line_no, line in enumerate(re.split("\r?\n", text), 1)
            if line.strip(" ")
        ]
        if not lines:
            return cls(source, station)
        names = [name or f"Unnamed: {i}" for i, name in enumerate(lines[0][2])]
        duplicate_counts = [names[:i].count(name) for i, name in enumerate(names)]
        headers = [
            f"{name}.{k}" if k else name for name, k in zip(names, duplicate_counts)
        ]
        return cls(source, station, encoding, headers, lines[1:], fetch_id, names)

    @cached_property
    def rows(self):
        num_columns = len(self.headers)
        return [
            (
                line_no,
                [None if f in NULL_TOKENS else f for f in fields]
                + [None] * (num_columns - len(fields)),
            )
            for line_no, _, fields in self.lines
            if len(fields) <= num_columns
        ]

    @cached_property
    def fates(self):
        seen, statuses = set(), []
        for header in self.headers:
            if re.search("serial|battery", shorten_header(header).lower()):
                statuses.append("junk")
            else:
                statuses.append(
                    "duplicate" if canonicalize_header(header) in seen else "kept"
                )
                seen.add(canonicalize_header(header))
        return statuses

    @cached_property
    def kept(self):
        fields = enumerate(zip(self.headers, self.fates))
        return {
            canonicalize_header(h): i
            for i, (h, status) in fields
            if status == "kept" and h != "station"
        }

    def line(self, line_no, cells, values):
        ids = {"source": self.source, "line_no": line_no, "station": self.station}
        return {**ids, "datetime_utc": parse_row_time(cells), "values": values}


def fill_series(rows, name):
    """Apply imputation tiers 1 and 2 in place to one measure of a station's timestamped rows."""
    values = [row["values"].get(name) for row in rows]
    non_null_indices = [i for i, value in enumerate(values) if value is not None]
    tier1 = list(values)
    for i in (i for i, value in enumerate(values) if value is None):
        position = bisect(non_null_indices, i)
        prev_idx = non_null_indices[position - 1] if position else None
        next_idx = (
            non_null_indices[position] if position < len(non_null_indices) else None
        )
        if not any(k is not None and abs(k - i) <= 3 for k in (prev_idx, next_idx)):
            continue
        if prev_idx is None or next_idx is None:
            tier1[i] = values[next_idx if prev_idx is None else prev_idx]
            continue
        start, current, end = (rows[k]["datetime_utc"] for k in (prev_idx, i, next_idx))
        delta = values[next_idx] - values[prev_idx]
        tier1[i] = values[next_idx]
        if current != end:
            tier1[i] = values[prev_idx] + delta * ((current - start) / (end - start))
    result = tier1
    if name in ("Temperature", "Rh", "Dew", "Wind Speed"):
        result = _forward_fill(_forward_fill(tier1, 6)[::-1], 3)[::-1]
    for row, original, tier1_value, value in zip(rows, values, tier1, result):
        row["values"][name] = value
        if original is None and value is not None:
            row["notes"].append((name, "tier2" if tier1_value is None else "tier1"))
        if original is None and tier1_value is not None:
            row["flags"][name] = 1


def _forward_fill(values, limit):
    windows = (reversed(values[max(0, i - limit) : i + 1]) for i in range(len(values)))
    return [
        next((value for value in window if value is not None), None)
        for window in windows
    ]


def humidity_from_dew_point(temperature, dew_point):
    if temperature is None or dew_point is None:
        return None
    exponent = 17.625 * dew_point / (243.04 + dew_point) - 17.625 * temperature / (
        243.04 + temperature
    )
    return 100 * math.exp(min(exponent, 0))


def impute(cleaned_rows, measures):
    measures_with_nulls = {
        n for n in measures if any(row["values"].get(n) is None for row in cleaned_rows)
    }
    rows = [
        {**row, "values": {n: row["values"].get(n) for n in measures}}
        for row in cleaned_rows
    ]
    missing_flags = {
        n: 2 if n in ("Temperature", "Rh", "Dew", "Wind Speed") else 1 for n in measures
    }
    for station_rows in group(rows, lambda row: row["station"]).values():
        imputable = [
            n
            for n in measures
            if 4 * sum(r["values"][n] is None for r in station_rows) < len(station_rows)
        ]
        for row in station_rows:
            row["flags"] = {
                n: missing_flags[n] * (row["values"][n] is None) for n in measures
            }
            row["notes"] = [
                (n, "missing") for n in measures if row["values"][n] is None
            ]
        series = [row for row in station_rows if row["datetime_utc"]]
        series.sort(
            key=lambda row: (row["datetime_utc"], row["source"], row["line_no"])
        )
        for name in imputable:
            fill_series(series, name)
        for row in station_rows:
            _finish_row(
                row, imputable if row["datetime_utc"] else [], measures_with_nulls
            )
    return rows


def _finish_row(row, imputable, measures_with_nulls):
    values, flags = row["values"], row["flags"]
    for name, midpoint, max_deviation in (
        ("Temperature", 0, 40),
        ("Dew", 0, 100),
        ("Rh", 50, 50),
    ):
        if (
            name in measures_with_nulls
            and abs((values[name] or 0) - midpoint) > max_deviation + 1e-9
        ):
            row["notes"].append((name, "impossible"))
    if "Temperature" in measures_with_nulls and abs(values["Temperature"] or 0) > 40:
        values["Temperature"] = None
    if "Dew" in measures_with_nulls and abs(values["Dew"] or 0) > 100:
        values["Dew"], flags["Dew"] = None, 0
    estimates = {
        "Rain": 0.0,
        "Wind Gust Speed": values["Wind Speed"],
        "Rh": humidity_from_dew_point(values["Temperature"], values["Dew"]),
    }
    for name, estimate in estimates.items():
        if name in imputable and values[name] is None and estimate is not None:
            values[name], flags[name] = estimate, 3
            row["notes"].append((name, "tier3"))
    if "Rh" in measures_with_nulls and values["Rh"] is not None:
        values["Rh"] = min(max(values["Rh"], 0.0), 100.0)


def statistics(name, rows):
    """Return a measure's aggregates keyed by column suffix. Its name determines which apply."""
    values = [row["values"][name] for row in rows if row["values"][name] is not None]
    if "gust speed" in name.lower():
        return {"": round2(max(values, default=None))}
    if re.search("rain|precipitation", name.lower()):
        return {"": round2(math.fsum(values))}
    if "wind direction" in name.lower():
        mean = np.exp(1j * np.radians(values)).mean() if values else 0
        return {
            "": (
                round2(np.angle(mean, deg=True) % 360) % 360
                if abs(mean) >= 1e-9
                else None
            )
        }
    aggregations = {"_min": min, "_max": max, "_mean": np.mean}
    return {
        suffix: round2(agg(values)) if values else None
        for suffix, agg in aggregations.items()
    }


def quality(name, rows):
    values = [row["values"][name] for row in rows if row["values"][name] is not None]
    flag_counts = Counter(row["flags"][name] for row in rows)
    minimum, q1, median, q3, maximum = np.percentile(
        values or [0], [0, 25, 50, 75, 100]
    )
    stats = dict(
        mean=np.mean(values or [0]),
        median=median,
        min=minimum,
        max=maximum,
        q1=q1,
        q3=q3,
    )
    return {
        "column": name,
        "total_rows": len(rows),
        "missing_count": len(rows) - len(values),
        "missing_percent": round2(100 * (len(rows) - len(values)) / len(rows)),
        "original_data_count": flag_counts[0],
        "interpolated_count": flag_counts[1],
        "forward_backward_filled_count": flag_counts[2],
        "calculated_count": flag_counts[3],
        "total_imputed_count": len(rows) - flag_counts[0],
        "imputation_percent": round2(100 * (len(rows) - flag_counts[0]) / len(rows)),
        **{
            key: round2(x) if values else None
            for key, x in {**stats, "iqr": q3 - q1}.items()
        },
    }


def add_fire_indices(days):
    """Add Fire Weather Index codes and indices to one station's date-ordered daily inputs."""
    exp, ln, sqrt = math.exp, math.log, math.sqrt
    ffmc, dmc, dc = 85, 6, 15
    for day in days:
        temp, rh, wind, rain = (
            day[key] for key in ("temperature", "rh", "wind_speed", "rain_24h")
        )
        month = day["local_date"].month - 1
        moisture = 147.2 * (101 - ffmc) / (59.5 + ffmc)
        if (net_rain := rain - 0.5) > 0:
            gain = (
                42.5
                * net_rain
                * exp(-100 / (251 - moisture))
                * (1 - exp(-6.93 / net_rain))
            )
            moisture = min(
                250,
                moisture + gain + 0.0015 * max(moisture - 150, 0) ** 2 * sqrt(net_rain),
            )
        temp_correction = 0.18 * (21.1 - temp) * (1 - exp(-0.115 * rh))
        drying_emc = 0.942 * rh**0.679 + 11 * exp((rh - 100) / 10) + temp_correction
        wetting_emc = 0.618 * rh**0.753 + 10 * exp((rh - 100) / 10) + temp_correction
        if moisture > drying_emc or moisture < wetting_emc:
            emc, x = (
                (drying_emc, rh / 100)
                if moisture > drying_emc
                else (wetting_emc, 1 - rh / 100)
            )
            k = (
                0.581
                * exp(0.0365 * temp)
                * (0.424 * (1 - x**1.7) + 0.0694 * sqrt(wind) * (1 - x**8))
            )
            moisture = emc + (moisture - emc) / 10**k
        ffmc = min(101, max(0, 59.5 * (250 - moisture) / (147.2 + moisture)))

        if rain > 1.5:
            net_rain = 0.92 * rain - 1.27
            b = 100 / (0.5 + 0.3 * dmc)
            if dmc > 33:
                b = 14 - 1.3 * ln(dmc) if dmc <= 65 else 6.2 * ln(dmc) - 17.2
            dmc = max(
                0,
                244.72
                - 43.43
                * ln(
                    exp(5.6348 - dmc / 43.43) + 1000 * net_rain / (48.77 + b * net_rain)
                ),
            )
        day_length = [6.5, 7.5, 9, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8, 7, 6][month]
        dmc += 0.0001894 * max(temp + 1.1, 0) * (100 - rh) * day_length

        if rain > 2.8:
            dc = max(
                0, 400 * ln(800 / (800 * exp(-dc / 400) + 3.937 * (0.83 * rain - 1.27)))
            )
        day_length = [-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5, 2.4, 0.4, -1.6, -1.6][
            month
        ]
        dc += 0.5 * max(0, 0.36 * max(temp + 2.8, 0) + day_length)

        moisture = 147.2 * (101 - ffmc) / (59.5 + ffmc)
        isi = (
            0.208
            * exp(0.05039 * wind)
            * 91.9
            * exp(-0.1386 * moisture)
            * (1 + moisture**5.31 / 49300000)
        )
        bui = 0.0
        if dmc > 0.4 * dc:
            bui = max(
                0,
                dmc
                - (1 - 0.8 * dc / (dmc + 0.4 * dc)) * (0.92 + (0.0114 * dmc) ** 1.7),
            )
        elif dmc > 0:
            bui = 0.8 * dmc * dc / (dmc + 0.4 * dc)
        fuel_factor = (
            0.626 * bui**0.809 + 2
            if bui <= 80
            else 1000 / (25 + 108.64 * exp(-0.023 * bui))
        )
        b = 0.1 * isi * fuel_factor
        fwi = exp(2.72 * (0.434 * ln(b)) ** 0.647) if b > 1 else b
        yield {
            **day,
            "ffmc": ffmc,
            "dmc": dmc,
            "dc": dc,
            "isi": isi,
            "bui": bui,
            "fwi": fwi,
        }


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(previous[j] + 1, costs[-1] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


def _get_row_ids(row):
    return {key: row[key] for key in ("source", "line_no", "station", "datetime_utc")}


def _values_differ(old, new):
    are_floats = isinstance(old, float) and isinstance(new, float)
    return abs(old - new) > 1e-6 if are_floats else old != new


def _time_range(rows):
    times = [row["datetime_utc"] for row in rows if row["datetime_utc"]]
    return {
        "first_time": min(times, default=None),
        "last_time": max(times, default=None),
    }


class ReferenceQueries:
    """Expected rows for a directory of tables. Each public method is named after its query."""

    def __init__(self, folder, as_of=datetime.max.replace(tzinfo=UTC)):
        self.folder = folder
        self.files, self.fetches, self.stations = (
            pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in ("logger_files", "archive_fetches", "stations")
        )
        self.files = [row for row in self.files if row["modified_at"] <= as_of]
        self.fetches = [row for row in self.fetches if row["fetched_at"] <= as_of]
        self.names = {row["station_id"]: row["station"] for row in self.stations}
        self.exports = [
            Sheet.read(
                row["file_path"], row["file_path"].split("/")[0], row["file_bytes"]
            )
            for row in sorted(self.files, key=lambda row: row["file_path"])
            if row["file_path"].endswith(".csv")
        ]
        for row in self.fetches:
            row["unit"] = (
                row["station_id"],
                f"{row['data_year']}-{row['data_month']:02}",
            )
            source = "archive/{}/{}".format(*row["unit"])
            station = self.names.get(row["unit"][0])
            sheet = Sheet.read(source, station, row["file_bytes"], row["fetch_id"])
            row["has_header"] = sheet.encoding == "utf-8"
            row["sheet"] = sheet if sheet.encoding == "utf-8" and sheet.rows else None
        self.months = sorted(
            self._newest(self.fetches).values(), key=lambda sheet: sheet.source
        )
        self.sources = [sheet for sheet in self.exports if sheet.rows] + self.months

    def _newest(self, fetches):
        ordered = sorted(fetches, key=lambda row: (row["fetched_at"], row["fetch_id"]))
        eligible = (
            r
            for r in ordered
            if r["station_id"] in self.names and r["data_year"] >= 2022
        )
        return {row["unit"]: row["sheet"] for row in eligible if row["sheet"]}

    @cached_property
    def _loaded(self):
        rows = []
        for sheet in self.sources:
            non_constant_columns = {
                name: i
                for name, i in sheet.kept.items()
                if name not in TIME_HEADERS
                and len({normalize_cell(c[i]) for _, c in sheet.rows} - {None}) > 1
            }
            for line_no, cells in sheet.rows:
                record = {name: cells[i] for name, i in sheet.kept.items()}
                rows.append(
                    sheet.line(
                        line_no,
                        record,
                        {name: record[name] for name in non_constant_columns},
                    )
                )
        return rows

    @cached_property
    def _found(self):
        return list(
            dict.fromkeys(name for row in self._loaded for name in row["values"])
        )

    @cached_property
    def measures(self):
        return [name for name in self._found if name not in EXCLUDED_HEADERS]

    @cached_property
    def _cleaned(self):
        return [
            {
                **row,
                "values": {
                    name: number(row["values"].get(name)) for name in self.measures
                },
            }
            for row in self._loaded
            if any(row["values"].get(name) is not None for name in self.measures)
        ]

    @cached_property
    def _filled(self):
        return impute(
            self._cleaned, list(dict.fromkeys(MEASURE_HEADERS + self.measures))
        )

    def _hours(self):
        def truncate_to_hour(row):
            return row["datetime_utc"].replace(minute=0, second=0)

        timestamped = (row for row in self._filled if row["datetime_utc"])
        in_window = (
            row
            for row in timestamped
            if row["datetime_utc"] - truncate_to_hour(row) <= timedelta(minutes=30)
        )
        return group(in_window, lambda row: (row["station"], truncate_to_hour(row)))

    def _days(self):
        timestamped = (row for row in self._filled if row["datetime_utc"])
        midnight = {"hour": 0, "minute": 0, "second": 0}
        return group(
            timestamped,
            lambda row: (row["station"], row["datetime_utc"].replace(**midnight)),
        )

    def _light(self, coalesce):
        first_headers = {}
        for sheet in self.sources:
            for header in (header for header in sheet.headers if header != "station"):
                first_headers.setdefault(shorten_header(header), header)
        exclude_pattern = re.compile(
            "|".join(["solar", "battery", "serial", *EXCLUDED_HEADERS]), re.I
        )
        selected_columns = {
            n
            for n in first_headers
            if n not in TIME_HEADERS and not exclude_pattern.search(n)
        }
        rows = []
        for sheet in self.sources:
            fields = [
                (i, shorten_header(h), h)
                for i, h in enumerate(sheet.headers)
                if h != "station"
            ]
            if not coalesce:
                fields = [
                    f
                    for f in fields
                    if first_headers[f[1]] == f[2] not in sheet.headers[: f[0]]
                ]
            for line_no, cells in sheet.rows:
                record = {
                    name: cells[i]
                    for i, name, _ in reversed(fields)
                    if cells[i] is not None
                }
                values = tuple(
                    sorted(
                        cell for cell in record.items() if cell[0] in selected_columns
                    )
                )
                rows.append(sheet.line(line_no, record, values))
        return list(
            group(
                rows, lambda r: (r["station"], r["datetime_utc"], r["values"])
            ).values()
        )

    def scan_csv_tree(self):
        for sheet in self.exports:
            for line_no, cells in sheet.rows:
                ids = {
                    "file_path": sheet.source,
                    "station": sheet.station,
                    "line_no": line_no,
                }
                for i, (header, cell) in enumerate(zip(sheet.headers, cells)):
                    yield {**ids, "field_no": i, "header": header, "cell": cell}

    def station_from_path(self):
        return (
            {"file_path": sheet.source, "station": sheet.station}
            for sheet in self.exports
        )

    def scan_with_encoding_fallback(self):
        for sheet in self.exports:
            for line_no, line, _ in sheet.lines:
                yield dict(
                    file_path=sheet.source,
                    encoding=sheet.encoding,
                    line_no=line_no,
                    line=line,
                )

    def scan_skip_bad_lines(self):
        for sheet in self.exports:
            for line_no, line, fields in sheet.lines:
                if (padded := len(sheet.headers) - len(fields)) >= 0:
                    yield dict(
                        file_path=sheet.source,
                        line_no=line_no,
                        line=line,
                        padded=padded,
                    )

    def truncate_headers(self):
        counts = Counter(
            header for sheet in self.exports if sheet.rows for header in sheet.headers
        )
        return (
            {"header": h, "short_name": shorten_header(h), "uses": n}
            for h, n in counts.items()
        )

    def keep_first_columns(self):
        for sheet in self.exports:
            for line_no, cells in sheet.rows:
                record = {name: cells[i] for name, i in sheet.kept.items()}
                raw_values = {snake(name): record.get(name) for name in MEASURE_HEADERS}
                yield {"file_path": sheet.source, "line_no": line_no, **raw_values}

    def union_sources(self):
        for sheet in self.sources:
            for line_no, cells in sheet.rows:
                text = "|".join(
                    f"{n}={cells[i]}" for n, i in sorted(sheet.kept.items()) if cells[i]
                )
                yield dict(
                    source=sheet.source,
                    line_no=line_no,
                    station=sheet.station,
                    cells=text,
                )

    def ingest_audit(self):
        for sheet in self.exports:
            yield {
                "file_path": sheet.source,
                "station": sheet.station,
                "outcome": (
                    "loaded" if sheet.rows else "empty" if sheet.headers else "failed"
                ),
                "encoding": sheet.encoding,
                "column_count": len(sheet.headers) or None,
                "row_count": len(sheet.rows),
                "short_lines": sum(
                    len(fields) < len(sheet.headers) for *_, fields in sheet.lines
                ),
                "skipped_lines": len(sheet.lines) - len(sheet.rows),
            }

    def quarantine_bad_lines(self):
        for sheet in self.exports:
            for line_no, line, fields in sheet.lines:
                if len(fields) != len(sheet.headers):
                    yield {
                        "file_path": sheet.source,
                        "line_no": line_no,
                        "expected_fields": len(sheet.headers),
                        "found_fields": len(fields),
                        "action": (
                            "dropped" if len(fields) > len(sheet.headers) else "padded"
                        ),
                        "line_text": line,
                    }

    def canonicalize_headers(self):
        for sheet in (sheet for sheet in self.exports if sheet.rows):
            for i, (header, status) in enumerate(zip(sheet.headers, sheet.fates)):
                names = {
                    "short_name": shorten_header(header),
                    "canonical_name": canonicalize_header(header),
                }
                yield dict(
                    file_path=sheet.source,
                    field_no=i,
                    header=header,
                    **names,
                    fate=status,
                )

    def coalesce_duplicate_columns(self):
        for sheet in self.exports:
            indices_by_name = group(
                (i for i, status in enumerate(sheet.fates) if status != "junk"),
                lambda i: canonicalize_header(sheet.headers[i]),
            )
            for line_no, cells in sheet.rows:
                row = {
                    "file_path": sheet.source,
                    "line_no": line_no,
                    "station": sheet.station,
                }
                fallback_count = 0
                for name in MEASURE_HEADERS:
                    valid_indices = [
                        i for i in indices_by_name[name] if number(cells[i]) is not None
                    ]
                    row[snake(name)] = (
                        number(cells[valid_indices[0]]) if valid_indices else None
                    )
                    fallback_count += (
                        bool(valid_indices)
                        and sheet.fates[valid_indices[0]] == "duplicate"
                    )
                yield {**row, "rescued": fallback_count}

    def header_drift(self):
        modified_at = {row["file_path"]: row["modified_at"] for row in self.files}
        loaded = sorted(
            (s for s in self.exports if s.rows), key=lambda s: modified_at[s.source]
        )
        for station, sheets in group(loaded, lambda sheet: sheet.station).items():
            column_sets = [
                {*sheet.kept, *({"station"} & set(sheet.headers))} for sheet in sheets
            ]
            for previous, current, old_columns, new_columns in zip(
                sheets, sheets[1:], column_sets, column_sets[1:]
            ):
                for name in old_columns ^ new_columns:
                    yield {
                        "station": station,
                        "file_path": current.source,
                        "previous_path": previous.source,
                        "canonical_name": name,
                        "drift": "added" if name in new_columns else "removed",
                    }

    def misspelt_station_folders(self):
        def normalize(name):
            return re.sub("[ _]", "", name.lower())

        for folder, count in Counter(
            s.station for s in self.exports if "/" in s.source
        ).items():
            if folder not in self.names.values():
                candidates = (
                    (edit_distance(normalize(folder), normalize(n)), i)
                    for i, n in self.names.items()
                )
                distance, closest_id = min(
                    (c for c in candidates if c[0] <= 2), default=(None, None)
                )
                best_match = {
                    "suggestion": self.names.get(closest_id),
                    "distance": distance,
                }
                yield {"folder": folder, "file_count": count, **best_match}

    def scan_monthly_archive(self):
        for sheet in self.months:
            for line_no, cells in sheet.rows:
                record = {name: cells[i] for name, i in sheet.kept.items()}
                yield {
                    "source": sheet.source,
                    "line_no": line_no,
                    "station": sheet.station,
                    "fetch_id": sheet.fetch_id,
                    "datetime_utc": parse_row_time(
                        {"Date/Time": record.get("Date/Time")}
                    ),
                    **{
                        snake(name): number(record.get(name))
                        for name in MEASURE_HEADERS[:6]
                    },
                }

    def missing_months(self):
        fetches_by_key = group(self.fetches, lambda row: row["unit"])
        last_month = max((month for _, month in fetches_by_key), default="2021")
        months = [
            f"{y}-{m:02}"
            for y in range(2022, int(last_month[:4]) + 1)
            for m in range(1, 13)
        ]
        for station_id in {row["station_id"] for row in self.fetches}:
            for month in months:
                attempts = fetches_by_key[station_id, month]
                if month <= last_month and not any(row["sheet"] for row in attempts):
                    yield {
                        "station_id": station_id,
                        "station": self.names.get(station_id),
                        "year_month": month,
                        "attempts": len({row["fetch_id"] for row in attempts}),
                    }

    def archive_incremental_load(self):
        times = sorted(row["fetched_at"] for row in self.fetches)
        first_batch = [
            r
            for r in self.fetches
            if r["fetched_at"] - times[0] <= (times[-1] - times[0]) / 2
        ]
        store = {key: (sheet, 1) for key, sheet in self._newest(first_batch).items()}
        latest_keys = {max(keys) for keys in group(store, lambda key: key[0]).values()}
        for key, sheet in self._newest(self.fetches).items():
            if key not in store or key in latest_keys:
                store[key] = (sheet, 2)
        for (station_id, month), (sheet, run) in store.items():
            metadata = {
                "fetch_id": sheet.fetch_id,
                "row_count": len(sheet.rows),
                "loaded_in_run": run,
            }
            yield {"station_id": station_id, "year_month": month, **metadata}

    def archive_backfill(self):
        ordered = sorted(
            self.fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        fetches_by_key = group(ordered, lambda row: row["unit"])
        years = [r["data_year"] for r in ordered]
        last_month = max((month for _, month in fetches_by_key), default="")
        months = [
            f"{y}-{m:02}"
            for y in range(min([2022, *years]), 2100)
            for m in range(1, 13)
        ]
        for station_id in {row["station_id"] for row in ordered} & set(self.names):
            for month in (month for month in months if month <= last_month):
                attempts = sorted(
                    fetches_by_key[station_id, month],
                    key=lambda row: bool(row["sheet"]),
                )
                outcome = "absent"
                selected_fetch = attempts[-1] if attempts else {}
                if sheet := selected_fetch.get("sheet"):
                    outcome = "held" if month >= "2022" else "loaded"
                elif attempts:
                    outcome = "empty" if selected_fetch["has_header"] else "failed"
                yield {
                    "station_id": station_id,
                    "year_month": month,
                    "station": self.names[station_id],
                    "outcome": outcome,
                    "fetch_id": selected_fetch.get("fetch_id"),
                    "row_count": len(sheet.rows) if sheet else 0,
                }

    def discover_export_times(self):
        for sheet in self.exports:
            names = [name for name in sheet.kept if name not in TIME_HEADERS[:2]]
            date_time_columns = [
                next((n for n in names if w in n.lower()), None)
                for w in ("date", "time")
            ]
            for line_no, cells in sheet.rows:
                record = {
                    name: (cells[i] or "").strip(" ") for name, i in sheet.kept.items()
                }
                date_time_parts = [
                    record.get(name) for name in dict.fromkeys(date_time_columns)
                ]
                candidates = {
                    "datetime_utc": record.get("Datetime_UTC"),
                    "date_time": record.get("Date/Time"),
                    "date_and_time": (
                        " ".join(date_time_parts) if all(date_time_parts) else None
                    ),
                }
                source = next(
                    (s for s, text in candidates.items() if parse_time_lenient(text)),
                    None,
                )
                yield {
                    **{
                        "file_path": sheet.source,
                        "line_no": line_no,
                        "station": sheet.station,
                    },
                    **{
                        "date_column": date_time_columns[0],
                        "time_column": date_time_columns[1],
                    },
                    "datetime_utc": parse_time_lenient(candidates.get(source)),
                    "time_source": source,
                }

    def unit_mismatch(self):
        occurrences = defaultdict(list)
        for sheet in self.sources:
            for header, status in zip(sheet.written, sheet.fates):
                tokens = [
                    token.lower().strip(" ") for token in re.split("[(),_]", header)[1:]
                ]
                units = [
                    u for u in (UNIT_ALIASES.get(t, t) for t in tokens) if u in UNITS
                ]
                if units and status != "junk":
                    occurrences[sheet.station, canonicalize_header(header)].append(
                        (units[-1], sheet.source, status)
                    )
        for (station, name), fields in occurrences.items():
            by_unit = group(fields, lambda field: field[0])
            for unit, unit_fields in by_unit.items() if len(by_unit) > 1 else ():
                yield {
                    **{"station": station, "canonical_name": name, "unit": unit},
                    "source_count": len({source for _, source, _ in unit_fields}),
                    "kept_source_count": len(
                        {
                            source
                            for _, source, status in unit_fields
                            if status == "kept"
                        }
                    ),
                    "first_source": min(source for _, source, _ in unit_fields),
                }

    def union_column_catalog(self):
        total_rows = sum(len(sheet.rows) for sheet in self.sources)
        by_name = group(
            ((s, *column) for s in self.sources for column in s.kept.items()),
            lambda x: x[1],
        )
        for column_no, (name, occurrences) in enumerate(by_name.items(), 1):
            non_null_count = sum(
                cells[i] is not None
                for sheet, _, i in occurrences
                for _, cells in sheet.rows
            )
            yield {
                "canonical_name": name,
                "column_no": column_no,
                "source_count": len(occurrences),
                "header_count": len({sheet.headers[i] for sheet, _, i in occurrences}),
                "filled_cells": non_null_count,
                "null_cells": total_rows - non_null_count,
            }

    def clean_observations(self):
        for row in self._cleaned:
            yield {
                **_get_row_ids(row),
                **{snake(name): row["values"].get(name) for name in MEASURE_HEADERS},
            }

    def stream_export_ingest(self):
        for row in self.clean_observations():
            if row["source"].endswith(".csv"):
                yield {"file_path": row.pop("source"), **row}

    def full_run_all_data(self):
        for row in self._filled:
            flags = {
                f"{snake(name)}_imputed": row["flags"][name] for name in MEASURE_HEADERS
            }
            yield {
                **_get_row_ids(row),
                **{snake(name): row["values"][name] for name in MEASURE_HEADERS},
                **flags,
            }

    def full_run_refresh(self):
        times = sorted(row["modified_at"] for row in self.files)
        if not times:
            return
        runs = (
            ReferenceQueries(self.folder, times[0] + (times[-1] - times[0]) / 2),
            self,
        )
        old, new = (
            {(r["source"], r["line_no"]): r for r in run.full_run_all_data()}
            for run in runs
        )
        for key, row in (old | new).items():
            if key not in old or key not in new:
                change = "inserted" if key in new else "deleted"
            elif any(
                _values_differ(old[key][name], value) for name, value in row.items()
            ):
                change = "updated"
            else:
                continue
            values = {
                name: row[name]
                for name in ("station", "datetime_utc", *map(snake, MEASURE_HEADERS))
            }
            yield {"source": key[0], "line_no": key[1], "change": change, **values}

    def full_run_fill_report(self):
        rows, reports = self._filled, []
        counts = Counter(note for row in rows for note in row["notes"])
        stations = group(rows, lambda row: row["station"]).values()
        for name in (name for name in self.measures if counts[name, "missing"]):
            nulls_before = counts[name, "missing"]
            nulls_after = sum(row["values"][name] is None for row in rows)
            null_masks = (
                [(name, "missing") in row["notes"] for row in station_rows]
                for station_rows in stations
            )
            reports.append(
                {
                    **{"measure": name, "is_total": False},
                    **{
                        "original_missing": nulls_before,
                        "original_pct": 100 * nulls_before / len(rows),
                    },
                    **{f"tier{n}_imputed": counts[name, f"tier{n}"] for n in (1, 2, 3)},
                    **{
                        "out_of_bounds": counts[name, "impossible"],
                        "total_imputed": nulls_before - nulls_after,
                    },
                    **{
                        "final_missing": nulls_after,
                        "final_pct": 100 * nulls_after / len(rows),
                    },
                    "imputation_rate": 100
                    * (nulls_before - nulls_after)
                    / nulls_before,
                    "stations_skipped": sum(
                        4 * sum(mask) >= len(mask) for mask in null_masks
                    ),
                }
            )
        count_columns = [
            "tier1_imputed",
            "tier2_imputed",
            "tier3_imputed",
            "out_of_bounds",
        ]
        totals = {
            n: sum(r[n] for r in reports)
            for n in (*count_columns, "total_imputed", "final_missing")
        }
        nulls_before = sum(report["original_missing"] for report in reports)
        yield from reports
        yield {
            **{"measure": "ALL_MEASURES", "is_total": True},
            **{
                "original_missing": nulls_before,
                "original_pct": None,
                **totals,
                "final_pct": None,
            },
            "imputation_rate": (
                100 * totals["total_imputed"] / nulls_before if nulls_before else None
            ),
            "stations_skipped": None,
        }

    def full_run_hourly(self):
        for (station, hour), rows in self._hours().items():
            values = {
                snake(name): list(statistics(name, rows).values())[-1]
                for name in MEASURE_HEADERS
            }
            yield {"datetime_utc": hour, "station": station, **values}

    def full_run_daily(self):
        for (station, midnight), rows in self._days().items():
            keys = {"station": station, "date_utc": midnight.date()}
            for name in self.measures:
                for suffix, value in statistics(name, rows).items():
                    if value is not None:
                        yield {**keys, "column_name": name + suffix, "amount": value}

    def full_run_quality_report(self):
        for name in self.measures:
            for station, rows in group(
                self._filled, lambda row: row["station"]
            ).items():
                yield {"station": station, "is_total": False, **quality(name, rows)}
            yield {
                "station": "ALL_STATIONS",
                "is_total": True,
                **quality(name, self._filled),
            }

    def full_run_stage_diagnostics(self):
        def get_group_keys(groups):
            return [
                {"station": station, "datetime_utc": time} for station, time in groups
            ]

        def build_dedup_key(row):
            values = {n: v for n, v in row.get("values", {}).items() if v is not None}
            normalized = (
                (n, normalize_cell(v) if isinstance(v, str) else v)
                for n, v in values.items()
            )
            flags = tuple(row.get("flags", {}).get(name) for name in self.measures)
            return frozenset(c for c in normalized if c[0] in self._found), flags

        measures = self.measures
        measures_with_nulls = [
            n
            for n in measures
            if any(row["values"][n] is None for row in self._cleaned)
        ]
        for stage, rows, num_value_columns in (
            ("loaded", self._loaded, len(self._found)),
            ("cleaned", self._cleaned, len(measures)),
            ("imputed", self._filled, len(measures) + len(measures_with_nulls)),
            ("hourly", get_group_keys(self._hours()), len(measures)),
            (
                "daily",
                get_group_keys(self._days()),
                sum(len(statistics(name, [])) for name in measures),
            ),
        ):
            distinct = {
                (row["station"], row["datetime_utc"], build_dedup_key(row))
                for row in rows
            }
            yield {
                "stage": stage,
                "row_count": len(rows),
                "column_count": 2 + num_value_columns,
                "station_count": len({row["station"] for row in rows}),
                **_time_range(rows),
                "duplicate_rows": len(rows) - len(distinct),
            }

    def fire_risk_from_exports(self):
        offsets = {row["station"]: row["utc_offset_minutes"] for row in self.stations}
        timestamped = (row for row in self._filled if row["datetime_utc"])
        ordered = sorted(timestamped, key=lambda row: (row["source"], row["line_no"]))
        noon_measures = ("Temperature", "Rh", "Wind Speed")
        for station, rows in group(ordered, lambda row: row["station"]).items():
            utc_offset = timedelta(minutes=offsets.get(station) or 0)
            by_local_time = {row["datetime_utc"] + utc_offset: row for row in rows}
            days, times = [], group(
                by_local_time, lambda time: time.replace(hour=12, minute=0, second=0)
            )
            for noon in sorted(times):
                prev_noon = noon - timedelta(1)
                candidates = sorted(
                    (abs(time - noon), time) for time in times[noon] + times[prev_noon]
                )
                for row in (
                    by_local_time[time]
                    for delta, time in candidates
                    if delta <= timedelta(minutes=30)
                ):
                    temp, rh, wind = (row["values"][name] for name in noon_measures)
                    if None in (temp, rh, wind) or abs(temp) > 40 or wind < 0:
                        continue
                    rows_24h = (
                        by_local_time[time]
                        for _, time in candidates
                        if prev_noon < time <= noon
                    )
                    days.append(
                        {
                            "local_date": noon.date(),
                            "noon_filled": any(
                                row["flags"][name] for name in noon_measures
                            ),
                            "temperature": temp,
                            "rh": min(max(rh, 0), 100),
                            "wind_speed": wind,
                            "rain_24h": round2(
                                math.fsum(r["values"]["Rain"] or 0 for r in rows_24h)
                            ),
                        }
                    )
                    break
            output_columns = (
                "local_date",
                "noon_filled",
                "ffmc",
                "dmc",
                "dc",
                "isi",
                "bui",
                "fwi",
            )
            for day in add_fire_indices(days):
                yield {"station": station, **{key: day[key] for key in output_columns}}

    def light_run(self, coalesce=False):
        for first_row, *_ in self._light(coalesce):
            yield {
                **_get_row_ids(first_row),
                "cells": "|".join(map("=".join, first_row["values"])),
            }

    def light_run_coalesced(self):
        return self.light_run(coalesce=True)

    def light_run_summary(self):
        all_groups = self._light(coalesce=False)
        stations = group(
            all_groups, lambda group_rows: (group_rows[0]["station"], False)
        )
        for (station, is_total), groups in {
            **stations,
            ("ALL_STATIONS", True): all_groups,
        }.items():
            sizes = [len(group_rows) for group_rows in groups]
            yield {
                "station": station,
                "is_total": is_total,
                "rows_read": sum(sizes),
                "rows_in_duplicate_groups": sum(size for size in sizes if size > 1),
                "rows_removed": sum(sizes) - len(sizes),
                "rows_written": len(sizes),
                **_time_range(group_rows[0] for group_rows in groups),
            }
