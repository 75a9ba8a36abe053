"""A small edge-case dataset covering every table, with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupted cells and files.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from sonolake import schemas
from tests.builders import make_arrow_table, make_sheet_rows, make_workbook

HUGE_ID = 2**40
UNREGISTERED_ID = 777

NAMES = {
    1: "성수",
    2: "Café Road",
    3: "Café Road",
    4: "café  road",
    5: "'a/b:c[d]*?\\ \"quoted\" <&> 100% 🚧 and far too long for a sheet'",
    6: "'a/b:c[d]*?\\ \"quoted\" <&> 100% 🚧 and far too long for a tab'",
    7: "",
    -8: "line\nbreak",
    HUGE_ID: "huge",
    **{station_id: f"station {station_id}" for station_id in range(9, 24)},
}

POINTS = {
    7: None,
    9: (126.978, 37.5665),
    10: (math.nan, 37.5),
    11: (127.0, None),
    12: (37.5, 127.0),
    13: (179.999, 10.0),
    14: (-179.999, 10.001),
    15: (-0.001, -0.001),
    16: (0.001, 0.001),
    **dict.fromkeys(range(17, 23), (127.004, 37.5)),
}

LEVELS = [0, -99.9, 55, 64.99, 65, 69.99, 70, 70, 70.25, 75, 75, 80.5]
PARTS = [
    "day",
    "night",
    "night",
    None,
    "",
    " ",
    "Day",
    "night ",
    'a,"b"\\',
    "two\r\nlines\n",
    "#",
    "null",
]
CELLS = [
    *[60, 65.5, 70, 70, 75] * 6,
    *[
        "61,5",
        "64.115",
        "70.125",
        "1e1",
        "+66",
        "64.",
        ".5",
        "-3",
        "　 58\t",
        "999.994",
    ],
    *[
        None,
        "",
        " ",
        "-",
        "nan",
        "inf",
        "7d",
        "1,234.5",
        "６０",
        "1e999",
        "6 0",
        "#N/A",
    ],
]
DATES = [
    *[
        "2024-1-31",
        "2024.02.01",
        "2024/02/02",
        "20240203",
        "2024-02-04 00:00:00",
        "　2024-02-05T09:00",
        "2024-02-29",
    ],
    *["2024-02-30", "2024-02/06", "45662", "평균", "2024", "2024-02-07\tx", None, " "],
]

IDS = [*NAMES, UNREGISTERED_ID]
FIRST_HOUR = datetime(2024, 1, 20)


def _make_stations():
    points = {
        station_id: POINTS.get(station_id, (127 + station_id % 7 * 0.003, 37.5))
        for station_id in NAMES
    }
    return [
        (station_id, name, points[station_id]) for station_id, name in NAMES.items()
    ]


def _make_series(rng, start, steps, count):
    """Yield (timestamp, level) pairs at intervals drawn from ``steps`` (seconds). Consecutive levels often repeat."""
    ts, level = start, 70
    for _ in range(count):
        ts += timedelta(seconds=rng.choice(steps))
        level = (
            level
            if rng.random() < 0.6
            else rng.choice([*LEVELS, rng.randint(5000, 8000) / 100])
        )
        yield ts, level


def _make_readings(rng):
    steps = [0.000001, 0.5, 600, 3600, 3600, 3600, 3600, 3600.000001, 7200, 90000]
    start_times = {
        1: FIRST_HOUR,
        2: datetime(1969, 12, 29),
        5: datetime(1988, 5, 5),
        6: datetime(2024, 3, 8),
    }
    rows = [
        (station_id, ts, level, rng.choice(PARTS))
        for station_id in (1, 2, 5, 6, 7, -8, 22, HUGE_ID, UNREGISTERED_ID)
        for ts, level in _make_series(
            rng,
            start_times.get(station_id, datetime(2024, 1, 30)),
            steps[3:7] if station_id == 7 else steps,
            150,
        )
    ]
    return [
        (reading_id, *row)
        for reading_id, row in zip(
            rng.sample(range(-50, 9000), len(rows)), rows, strict=True
        )
    ]


def _make_hourly_levels(rng):
    steps = [3600] * 30 + [7200, 10800, 14400, 18000]
    return [
        (
            station_id,
            ts,
            61 if station_id == 18 else level,
            rng.choice([None, -1, 0, 1, 1, 12]),
        )
        for station_id in (1, 2, 3, 7, 13, 14, 17, 18, UNREGISTERED_ID)
        for ts, level in _make_series(
            rng, FIRST_HOUR, [*steps, 1800] if station_id == 2 else steps, 330
        )
    ]


def _make_daily_levels(rng):
    rows = []
    for station_id in (
        candidate_id for candidate_id in IDS if candidate_id not in (5, 22, 23)
    ):
        for day in range(rng.choice([1, 13, 14, 45, 70])):
            if station_id % 2 == 0 or rng.random() < 0.8:
                level = (
                    65
                    + 4 * (7 <= day % 21 < 14)
                    + (station_id % 3 == 0) * rng.choice([-0.05, 0, 0.05, 1])
                )
                day_night_levels = [
                    None if rng.random() < 0.05 else value
                    for value in (level, level - 10)
                ]
                rows.append(
                    (
                        station_id,
                        date(2024, 1, 25) + timedelta(day),
                        *day_night_levels,
                        rng.choice([None, FIRST_HOUR]),
                    )
                )
    return [
        *rows,
        (1, date(2023, 11, 30), 70.3, 70.2),
        (23, date(2023, 10, 1), -0.05, None),
    ]


def _make_sheet(rng, headers):
    title = rng.choice(
        ["측정월 : 2024년 2월", "2024년 13월 2024년 2월", "2024　년 1 월", "report"]
    )
    dates = rng.sample(DATES, 9)
    body = [
        [day if "측정일" in str(header) else rng.choice(CELLS) for header in headers]
        for day in dates
    ]
    return [[title, "2023년 12월"], [], headers, *body, body[0][:0], headers]


def _make_files(rng):
    standard_headers = [
        "측정일\\시간",
        1,
        "02",
        "6.0",
        7,
        21,
        22,
        " 24.5",
        25,
        "0.5",
        "1시",
        None,
        "낮",
        "밤",
    ]
    shuffled_headers = ["번호", "night", 24, "측정일", "day", "낮", "1", "1,0"]
    files = {
        f"{name}.xlsx": {
            "성수(시간별)": _make_sheet(rng, standard_headers),
            f"Café Road (시간별){chr(0x3000)}": _make_sheet(rng, shuffled_headers),
            f"new {file_idx % 2}": _make_sheet(rng, standard_headers[:-1]),
            "notes": [["nothing here"]],
        }
        for file_idx, name in enumerate(["a", "a 수정본", "B", "～", "🚧"])
    }
    row = ["2024-02-01", 60, 61, 62]
    return files | {
        "late header.xlsx": {
            "row 29": [["x"]] * 29 + [["측정일", 1], row],
            "row 30": [["x"]] * 30 + [["측정일", 1], row],
        },
        "daily only.xlsx": {
            "only daily": [
                ["측정일", "낮", "밤"],
                ["2024-02-01", 1000, -1000],
                ["2024-02-02", 1e5],
            ]
        },
        "title as header.xlsx": {
            "t": [["측정일자별 집계"], ["측정일", 1], row],
            "u": [["측정소", "측정일", 1], ["s", *row]],
        },
        "overflow.xlsx": {
            "성수": [
                ["측정일", 1, "낮", "밤"],
                row,
                ["2024-02-02", "999.996", "1e308", 50],
                row,
            ]
        },
        "repeated date.xlsx": {"성수": [["측정일", 1, "낮", "밤"], row, row, row]},
        "repeated label.xlsx": {"성수": [["측정일", 1, "1.0", 2], row]},
        "repeated station.xlsx": {
            "성수": [["측정일", 1, 2], row],
            "성수 (시간별)": [["측정일", 2, 3], row],
        },
        "split station.xlsx": {
            "split": [["측정일", 1, 2], row],
            "split(시간별)": [["측정일", 3, "낮", "밤"], row],
        },
    }


def _make_workbooks(rng, files):
    contents = {path: make_workbook(sheets) for path, sheets in files.items()}
    valid_xlsx = contents["a.xlsx"]
    contents |= {
        "~$a.xlsx": b"lock",
        "old/z.xlsx": valid_xlsx,
        "z.XLSX": valid_xlsx,
        "cut.xlsx": valid_xlsx[:300],
        "empty.xlsx": b"",
    }
    return [
        (path, FIRST_HOUR + timedelta(rng.randrange(4)), content)
        for path, content in contents.items()
    ]


def _make_staged_rows(rng, make_values):
    names = [
        NAMES[1],
        NAMES[2],
        NAMES[3],
        NAMES[7],
        "CAFÉ　ROAD",
        "Ｎew",
        "new",
        "🚧",
        "～",
        None,
    ]
    keys = [
        (name, date(2024, 1, 31) + timedelta(day)) for name in names for day in range(3)
    ] + [(NAMES[1], None)]
    paths = ["a.xlsx", "B.xlsx", "～.xlsx", "🚧.xlsx", "🚧 repeats.xlsx"]
    rows = [
        (path, *key, *values)
        for path in paths
        for key in rng.sample(keys, 22)
        for values in make_values()
    ]
    return rows + [row for row in rows if row[0] == paths[-1] or None in row]


def _make_feed(rng):
    messages = []
    for message_id in rng.sample(range(5000), 900):
        measured_at = rng.choice(
            [
                datetime(2024, 1, 31, 14),
                datetime(2024, 2, 25, 14),
                datetime(2024, 3, 2, 12),
            ]
        )
        measured_at += timedelta(
            minutes=5 * rng.randrange(30), microseconds=rng.random() < 0.1
        )
        received_at = measured_at + timedelta(hours=rng.choice([-9, 0, 0, 1, 1000]))
        values = [
            rng.choice([1, 1, 1, 7, -8, UNREGISTERED_ID]),
            measured_at,
            rng.choice([*LEVELS, 999.9]),
        ]
        payload = [None if rng.random() < 0.03 else value for value in values]
        messages.append((message_id, *payload, rng.choice(PARTS[:6]), received_at))
    return messages + rng.sample(messages, 100)


def build_tables() -> dict:
    rng = random.Random(7)
    files = _make_files(rng)

    def sample_level():
        return rng.choice([*LEVELS, None])

    def sample_hour_levels():
        return [(label, sample_level()) for label in (0, 1, 6, 7, 21, 22, 24, 25, None)]

    coordinates = [
        (127.5, 37.0),
        (180.0, -90.0),
        (37.0, 127.5),
        (None, 37.0),
        (math.nan, 37.0),
    ]
    requests = [
        *[
            ("retire", station_id, None)
            for station_id in (1, 3, 3, 23, 999, UNREGISTERED_ID, None)
        ],
        *[("rekey", *ids) for ids in [(22, 500), (22, 500), (1, 501), (5, 2)]],
        *[("rekey", *ids) for ids in [(998, 502), (6, 502), (4, 503), (4, 504)]],
        *[("rekey", 5, None), ("Retire", 4, None), (None, 4, 505)],
    ]
    tables = {
        "stations": (schemas.STATIONS, _make_stations()),
        "noise_reading": (schemas.READINGS, _make_readings(rng)),
        "noise_level_h": (
            schemas.HOURLY,
            [
                (s, t, n, db, rng.choice([None, t]), t)
                for s, t, db, n in _make_hourly_levels(rng)
            ],
        ),
        "noise_level_d": (schemas.DAILY, _make_daily_levels(rng)),
        "workbooks": (schemas.WORKBOOKS, _make_workbooks(rng, files)),
        "sheet_rows": (
            schemas.SHEET_ROWS,
            [row for item in files.items() for row in make_sheet_rows(*item)],
        ),
        "staged_readings": (
            schemas.STAGED_READINGS,
            _make_staged_rows(rng, sample_hour_levels),
        ),
        "staged_hour_levels": (
            schemas.STAGED_HOUR_LEVELS,
            _make_staged_rows(rng, sample_hour_levels),
        ),
        "staged_day_night": (
            schemas.STAGED_DAY_NIGHT,
            _make_staged_rows(rng, lambda: [(sample_level(), sample_level())]),
        ),
        "reading_feed": (schemas.FEED, _make_feed(rng)),
        "station_coords": (
            schemas.COORDINATES,
            [
                (row_id, rng.choice([*IDS, None]), *rng.choice(coordinates))
                for row_id in range(40)
            ],
        ),
        "station_requests": (
            schemas.REQUESTS,
            [(request_id, *request) for request_id, request in enumerate(requests)],
        ),
    }
    return {
        name: make_arrow_table(schema, rng.sample(rows, len(rows)))
        for name, (schema, rows) in tables.items()
    }


def write_tables(folder: Path, with_rows: bool = True) -> str:
    for name, table in build_tables().items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)
