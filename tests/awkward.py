"""Edge-case test data for a small station network. All data, including defects, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stationwx.config import MEASURES
from stationwx.sources.tables import READING_COLUMNS, SCHEMAS

START = datetime(2023, 6, 29, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

STATIONS = [
    (1, "North", 10, "America/Halifax", -240),
    (2, "Baie d'Été", 10, "America/St_Johns", -210),
    (3, ' Quote "Q", Point\\ ', 10, None, None),
    (4, "ALL_STATIONS", 10, "Asia/Kolkata", 330),
    (5, "Cold Hollow", 10, "America/Halifax", -240),
    (6, "Alone", None, "UTC", 0),
    (7, "Worth", 11, "UTC", 0),
    (8, "Silent", 11, "UTC", 0),
]

TIMESTAMP_STRINGS = [
    *(
        "2023-07-01 10:00",
        "2023-07-01T10:00:05Z",
        " 7/1/2023 9:05 -0330 ",
        "2023-07-01 10:00 Z",
    ),
    *("07/01/2023 23:59+18:00", "1969-12-31 23:30", "2024-02-29 0:00"),
    *("2023-02-29 10:00", "13/01/2023 1:00", "2023-07-01 24:00", "2023-07-01 10:60"),
    *(
        "2023-07-01 10:00:60",
        "2023-07-01 10:00+18:01",
        "2023-07-01 10:00  Z",
        "2023-7-1 10:00",
    ),
    *("2023-07-01", "2023-07-01 10:00:00.5", "now", ""),
]
WALL_TIMES = [
    *(
        ("2023-11-05", "01:30"),
        ("3/12/2023", "2:30:00"),
        ("07/01/2024", "21:30:00 -0300"),
    ),
    *(
        (" 2023-07-01 ", " 12:00 "),
        ("2023-07-01", "12:00Z"),
        ("2023-07-01", None),
        (None, "12:00"),
    ),
]
CELL_VALUES = [
    *(
        "4.2",
        " 4.2",
        "+4.2",
        "4.200",
        "-0",
        "0",
        "1e3",
        "1E-2",
        ".5",
        "5.",
        "-888.88",
        "1e999",
    ),
    *("ERROR", "error", "12f", "1d", "12,5", "0x1A", "4 mm", "NaN", "inf"),
    *("", " ", ".", "٣", "1\t"),
    *(None,) * 6,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the five input tables to a folder as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def build(folder: Path, seed: int = 7) -> str:
    """Generate the edge-case dataset and write its tables to a folder."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        stations=STATIONS,
        observations=observations(rng),
        raw_readings=raw_readings(rng),
        logger_files=logger_files(rng),
        archive_fetches=archive_fetches(rng),
    )


def generate_reading(
    rng: random.Random, time: datetime, temp_offset: float = 0
) -> list[float]:
    """Generate one plausible reading of the seven measures."""
    celsius = (
        15 + temp_offset + 8 * math.sin(time.timestamp() / 13751) + rng.gauss(0, 0.3)
    )
    wind_speed = round(rng.uniform(-1, 30), 1)
    return [
        round(celsius, 2),
        round(rng.uniform(30, 104), 1),
        round(celsius - rng.uniform(-1, 8), 2),
        rng.choice([0.0] * 8 + [0.2, 0.125, 1.015]),
        float(rng.choice([0, 10, 90, 180, 270, 350, 360, 725, -20])),
        wind_speed,
        wind_speed + 5,
    ]


def observations(rng: random.Random) -> list[tuple]:
    rows = []
    for station, interval_minutes, num_rows, temp_offset in (
        *(
            ("North", 10, 700, 0),
            ("Baie d'Été", 30, 200, 0.2),
            (STATIONS[2][1], 60, 110, 0.7),
        ),
        *(
            ("ALL_STATIONS", 45, 150, 3),
            ("Cold Hollow", 60, 100, -4),
            ("Alone", 100, 60, 0),
        ),
        *(("Unlisted", 181, 30, 0), ("", 60, 5, 0), ("Worth", 60, 1, 0)),
    ):
        times = [
            START + timedelta(minutes=interval_minutes * i) for i in range(num_rows)
        ]
        series = [
            [station, time, *generate_reading(rng, time, temp_offset)] for time in times
        ]
        for col_index in range(2, 9):
            for gap_length in (1, 2, 4, 7, 10, 15, 16, 60):
                if gap_length * 11 < num_rows:
                    gap_start = rng.choice(
                        [0, num_rows - gap_length, *rng.choices(range(num_rows), k=6)]
                    )
                    series[gap_start - 1][col_index] = rng.choice(
                        [-888.88, 40.0, 100.0, 9.0, 12.0, 15.0]
                    )
                    for row in series[gap_start : gap_start + gap_length]:
                        row[col_index] = None
        rows += series
    for row in rows:
        if row[0] == "Alone":
            row[4], row[6] = None, 90.0
    for row in rng.sample(rows, 60):
        conflicting_row = [*row[:2], *generate_reading(rng, row[1])]
        rows += rng.choice(
            [[row], [row, row], [conflicting_row], [[row[0], None, *row[2:]]] * 2]
        )
    rows += [
        ["Quarter", START + timedelta(hours=i), *[None if i == 1 else 1.0] * 7]
        for i in range(4)
    ]
    rows += [
        ["Untimed", None, *generate_reading(rng, START)],
        ["Blank", START, *[None] * 7],
    ]
    stuck_reading = generate_reading(rng, START)
    rows += [
        ["Stuck", START, *(rng.choice([v] * 7 + [None]) for v in stuck_reading)]
        for _ in range(400)
    ]
    for seconds in (-1800.000001, -1800, 0, 1800, 1800.000001, 12600.000001):
        time = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
        rows.append(["Two\r\nLines", time, *generate_reading(rng, time)])
    rng.shuffle(rows)
    delays = [timedelta(hours=hours) for hours in (0, 1, 1, 1, 1, 1, 48, 49, 500)]
    return [
        (i - 100, *row, (row[1] or START) + rng.choice(delays))
        for i, row in enumerate(rows)
    ]


def raw_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id, station in enumerate(
        ["North", "Baie d'Été", STATIONS[2][1], "Nroth"] * 2
    ):
        time_cases = [(text, None, None, None) for text in TIMESTAMP_STRINGS]
        time_cases += [
            (rng.choice([None, "bad"]), None, *wall_time) for wall_time in WALL_TIMES
        ]
        time_cases += [
            (None, rng.choice(TIMESTAMP_STRINGS), *rng.choice(WALL_TIMES))
            for _ in range(9)
        ]
        values_by_column = {
            m: rng.choice(
                [CELL_VALUES, CELL_VALUES, ["0", "-0.0", None], ["ERROR", "x"]]
            )
            for m in MEASURES
        }
        values_by_column |= {
            "stn_press": ["101.25", "99.5"],
            "visibility": [None],
            "sensor_status": ["OK", None],
            "notes": ["iced", "", None],
            "solar_radiation": ["-128", "127"],
            "water_level": ["123456.785", "ERROR"],
            "battery": ["4", "4.0"],
            "serial_no": ["9007199254740993", "1e10"],
        }
        for line_no, time_fields in enumerate(time_cases, 2):
            cells = [rng.choice(values_by_column[column]) for column in READING_COLUMNS]
            rows.append((file_id, line_no, station, *time_fields, *cells))
    rows += [(20, i, *row[2:-2], "4", None) for i, row in enumerate(rows[:10])]
    rows += [(21, 2, "North", *[None] * 17, "4", None), (22, 2, *rows[0][2:])]
    return rows + rows[:5]


def _generate_export_csv(
    rng: random.Random,
    header: str,
    num_rows: int,
    interval_minutes: int = 30,
    seed_day: int = 0,
) -> str:
    """Generate a CSV export with Date, Time and a value for each remaining header column."""
    num_measures = header.count(",") - header.count(", ") - 1
    lines = [header]
    for i in range(num_rows):
        time = START + timedelta(days=seed_day, minutes=interval_minutes * i)
        cells = [
            rng.choice([str(v)] * 30 + ["", "NA", "ERROR"])
            for v in generate_reading(rng, time) * 3
        ]
        if 40 <= i < 58:
            cells[1 + num_rows % 3] = ""
        lines.append(
            ",".join(
                [f"{time:%m/%d/%Y}", f"{time:%H:%M:%S} -0300", *cells[:num_measures]]
            )
        )
    return "\n".join(lines) + "\n"


def logger_files(rng: random.Random) -> list[tuple]:
    standard_header = (
        'Date,Time,"Temperature (S1), °C","RH (S1), %",Dew Point (C),Rain (mm),Wind Dir (deg),'
        "Wind Speed (km/h),Gust Speed (km/h),Solar Radiation (W/m2),Battery (V)"
    )
    edge_case_header = (
        "Date,Time, TEMP (C),Rh,dewpoint_C,Rain,Rain,,Temp_2,Dew Point Flag,terrain-moisture (%),"
        "Daylight,Source,Station,(unit),a.b `c` ${env:HOME} 'd',température,Serial_No"
    )
    base_csv = _generate_export_csv(rng, standard_header, 200)
    files = {
        "North/2023/a.csv": base_csv.encode(),
        "North/2023/a (1).csv": base_csv.replace("\n", "\r\n").encode("utf-8-sig"),
        "North/long.csv": _generate_export_csv(
            rng, "Date,Time,Temperature (S2),RH_S2", 4100, 1, 9
        ).encode(),
        "Cold Hollow/a.csv": _generate_export_csv(rng, standard_header, 301).encode(),
        "Cold Hollow/_100% +a:b.csv": _generate_export_csv(
            rng, standard_header, 62, seed_day=5
        ).encode("latin-1"),
        "Baie d'Été/.old/strange.csv": _generate_export_csv(
            rng, edge_case_header, 99
        ).encode(),
        "baie_d'ete/stray.csv": _generate_export_csv(rng, standard_header, 5).encode(
            "utf-8-sig"
        )
        + b"\xff",
        "Nrth/ragged.csv": (
            b'\n  \r\nDate,Time,Temp,Notes\n7/1/2023,1:00,1,"iced, ""badly"""\n\n'
            b"7/1/2023,2:00\n   \n7/1/2023,3:00,3,,\nDate,Time,Temp,Notes\n,,,\n"
            b'bad,4:00,ERROR,""\n"7/1/2023","5:00"," 5","x"'
        ),
        "Xorth/canonical.csv": (
            b"Datetime_UTC,station,Temperature,Rain\n2023-07-01T00:00:00Z,X,1,0\n"
            b"2023-07-01 01:00:00+00:00,Y,2,0.000\n"
        ),
        "Worth/local.csv": (
            b"Local Date,Local Time,Wind Speed (m/s),Wind Speed_mph,station_id,Uptime\n"
            b"7/1/23,12:05 AM,1,2,a,5\n7/1/23,12:05 AM,1,2,b,5\n"
            b"2023/07/01,1:00:05.25pm -0300,2,4,a,6\n"
        ),
        "Worth/one column.csv": b"Date Time,WindSpd (KPH)\n1/2/69,3\n2023-07-01T13:00 PM,4\n",
        "Far From Any/one line.csv": b"Date,Time,Temp\n7/1/2023,1:00,1\n",
        "loose.csv": _generate_export_csv(rng, standard_header, 3).encode(),
        "North/header only.csv": b"Date,Time,Never Seen\n",
        "North/too long.csv": b"Date,Time\n1,2,3\n",
        "North/zero.csv": b"",
        "North/blank.csv": b"\xef\xbb\xbf\n  \n",
        "North/unreadable.csv": None,
        "Upper/case.CSV": base_csv.encode(),
        "North/notes.txt": b"mast replaced\n",
    }
    return [
        (path, START + timedelta(rng.randrange(4)), content)
        for path, content in files.items()
    ]


def archive_fetches(rng: random.Random) -> list[tuple]:
    def generate_csv(
        year: int, month: int, num_hours: int, quoted: bool = False
    ) -> bytes:
        rows = [
            [
                "Date/Time (UTC)",
                "Year",
                "Day",
                "Temp (°C)",
                "Rel Hum (%)",
                "Dew Point Temp (°C)",
            ]
        ]
        rows[0] += [
            "Precip. Amount (mm)",
            "Wind Dir (deg)",
            "Wind Spd (km/h)",
            "Weather",
        ]
        for hour in range(num_hours):
            time = datetime(year, month, 1, tzinfo=UTC) + timedelta(hours=hour)
            cells = [
                rng.choice([v] * 12 + [""]) for v in generate_reading(rng, time)[:6]
            ]
            rows.append(
                [
                    f"{time:%Y-%m-%d %H:%M}",
                    year,
                    time.day,
                    *cells,
                    rng.choice(["Fog", "Sun"]),
                ]
            )
        cell_template = '"{}"' if quoted else "{}"
        return "\n".join(
            ",".join(map(cell_template.format, row)) for row in rows
        ).encode()

    attempts = [
        *(
            (1, 2021, 12, 0, generate_csv(2021, 12, 5)),
            (1, 2022, 1, 1, generate_csv(2022, 1, 5)),
        ),
        *(
            (1, 2022, 1, 90, generate_csv(2022, 1, 50)),
            (1, 2022, 2, 50, generate_csv(2022, 2, 6)),
        ),
        *(
            (1, 2022, 2, 60, generate_csv(2022, 2, 50, quoted=True)),
            (1, 2022, 2, 70, None),
        ),
        *(
            (1, 2022, 4, 80, b"<html>busy</html>\n"),
            (1, 2022, 4, 81, generate_csv(2022, 4, 0)),
        ),
        *((7, 2022, 1, 10, None), (7, 2022, 1, 100, generate_csv(2022, 1, 70))),
        *(
            (7, 2022, 3, 20, generate_csv(2022, 3, 40)),
            (7, 2022, 3, 20, generate_csv(2022, 3, 41)),
        ),
        *(
            (7, 2022, 4, 30, generate_csv(2022, 4, 9) + b"\xff"),
            (99, 2022, 5, 30, generate_csv(2022, 5, 4)),
        ),
        *(
            (7, 2022, 2, 0, generate_csv(2022, 2, 30)),
            (7, 2022, 2, 3, generate_csv(2022, 2, 20)),
        ),
        *((7, 2022, 5, 5, generate_csv(2022, 5, 0)), (7, 2022, 5, 6, b"")),
    ]
    rows = [
        (fetch_id, *station_month, START + timedelta(day_offset), content)
        for fetch_id, (*station_month, day_offset, content) in enumerate(attempts)
    ]
    return [*rows, rows[4], rows[6]]
