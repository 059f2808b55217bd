"""Small input tables full of awkward rows. All names, damage and dirt are made up for the tests."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokeflow.schemas import RIDE_FIELDS, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
MONDAY_MORNING = datetime(2017, 7, 3, 8, 0)
HEADER = ",".join(field.header for field in RIDE_FIELDS)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

STATIONS = [
    (1, 31000, "Mill St", 41.30, -48.60, 3, 12),
    (2, 31001, 'The "Old" Quay, East', 41.35, -48.62, 2**31 - 1, 5),
    (3, 31002, "Listed twice", 41.40, -48.55, None, 4),
    (4, 31003, "No latitude, then no longitude", None, -48.70, 1, 1),
    (5, 31004, "Not a number", NAN, NAN, 1, 1),
    (6, None, "No number", 41.90, -48.10, 1, 1),
    (7, 32034, "Retired but listed", 41.33, -48.66, 1, 1),
    (8, 31005, "Endless", INF, -48.20, 1, 1),
    (9, 31006, "Unused, near the equator", 0.00001, -48.0, 0, 0),
    (10, 31003, "No latitude, then no longitude", 41.20, None, 1, 1),
    (11, 31007, "Line\nbreak", 41.31, -48.51, 7, 7),
    (12, 31009, "First without a position", None, None, 7, 7),
    (13, 31009, "Then with one", 41.37, -48.58, 7, 7),
    (0, 31002, "Listed twice", 41.41, -48.56, 9, 9),
]


def make_ride(ride_id: int, **overrides) -> tuple:
    """Build a ride row from default values and the given column overrides."""
    defaults = {
        "duration": 600,
        "start_ts": MONDAY_MORNING,
        "end_ts": MONDAY_MORNING + timedelta(minutes=10),
        "start_station_id": 31000,
        "start_station": "Mill St",
        "end_station_id": 31001,
        "end_station": "Quay",
        "bike_number": "W1",
        "member_type": "Member",
    }
    return (ride_id, *(defaults | overrides).values())


def make_valid_rides(n_rides: int, seed: int = 1, first_id: int = 1000) -> list[tuple]:
    """Generate random rides between known stations, with longer durations for casual riders."""
    rng = random.Random(seed)
    station_ids = [31000, 31000, 31001, 31002, 31007, 31009]
    rides = []
    for ride_id in range(first_id, first_id + n_rides):
        is_casual = rng.random() < 0.3
        rides.append(
            make_ride(
                ride_id,
                duration=rng.randint(200, 1200) * (3 if is_casual else 1),
                start_ts=datetime(2016, 1, 1)
                + timedelta(seconds=rng.randrange(2 * 365 * 86400)),
                start_station_id=rng.choice(station_ids),
                end_station_id=rng.choice(station_ids),
                bike_number=f"W{rng.randrange(9)}",
                member_type="Casual" if is_casual else "Member",
            )
        )
    return rides


def make_edge_case_rides() -> list[tuple]:
    """Build valid rides plus one ride per boundary value, null field and unusual string."""
    station_ids = (31003, 31004, 31005, 31008, 32034, 32051, 39999, -(2**63))
    texts = (
        "",
        " a ",
        'x,"y"',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        '""',
        "NaN",
        "é" * 5000,
    )
    timestamps = (
        datetime(2017, 1, 1),
        datetime(2016, 1, 1, 23, 59, 59, 999999),
        datetime(2017, 3, 12, 2, 30),
        datetime(2017, 11, 5, 1, 30),
        datetime(1500, 3, 1, 12),
        datetime(9999, 12, 31, 23, 59, 59),
    )
    # These sort one way by code point and the other way in UTF-16.
    symbols = ("\uff5e", "\U0001f6b2")
    member_types = ("Unknown", "unknown", "member", "Casual ", "", "it's \\", *symbols)
    cases = [
        *[{field.name: None} for field in RIDE_FIELDS],
        dict.fromkeys(field.name for field in RIDE_FIELDS),
        *[
            {"duration": seconds}
            for seconds in (-500, -1, 0, 179, 180, 3600, 3601, 5400, 5401)
        ],
        {"duration": 90_018},
        *[{"start_station_id": station_id} for station_id in station_ids],
        *[{"end_station_id": station_id} for station_id in station_ids],
        *[{"start_ts": ts} for ts in timestamps],
        *[{"member_type": member_type} for member_type in member_types],
        *[{"start_station": text, "bike_number": text} for text in texts],
        *[{"start_station_id": 40001, "end_station_id": 40002, "bike_number": "W2"}]
        * 2,
        {"start_station_id": 40003, "end_station_id": 40003},
    ]
    return [
        make_ride(ride_id, **overrides) for ride_id, overrides in enumerate(cases, -9)
    ] + make_valid_rides(250)


def csv_line(row: tuple) -> str:
    """Format a valid ride as an unquoted CSV line in the standard column order."""
    return ",".join(map(str, row[1:]))


def make_edge_case_files() -> dict[str, list[str | None]]:
    """Build CSV files with schema drift and deliberately malformed lines."""
    valid_line = csv_line(make_ride(0))
    numbers = (
        "+7",
        " 600 ",
        "600.0",
        "600.00",
        "6e2",
        "2147483648",
        "٣",
        "0h 14m 3s",
        " ",
        "1\t",
    )
    timestamps = (
        "2017-02-30 08:00:00",
        "2017-03-12 02:30:00",
        "2017-07-03 24:00:00",
        "2017-07-03 08:00:60",
        "2017-07-03T08:00:00",
        "2017-7-3 08:00:00",
        " 2017-07-03 08:00:00 ",
        "0000-01-01 00:00:00",
        "1500-03-01 12:00:00",
    )
    return {
        "plain.csv": [HEADER, *map(csv_line, make_valid_rides(200, seed=2))],
        "ragged.csv": [
            None,
            "  ",
            HEADER,
            "",
            valid_line,
            valid_line,
            HEADER,
            "600",
            valid_line + ",x,y",
            ",,,",
        ],
        "values.csv": [
            "Duration,Start date,Start station number",
            *[f"{number},,{number}" for number in numbers],
            *[f"600,{ts},9223372036854775808" for ts in timestamps],
        ],
        "sample_set-quoted.csv": [
            '\ufeff"MEMBER TYPE", duration ,"Start station",Duration,,Dock.`note`,É,é',
            '"Casual","700","The ""Old"" Quay, East",1,2,3,4,5',
            '"",, back\\slash\\,9',
            "",
            '"""",800,"' + '""x,' * 3000 + '"',
        ],
        "Sample_Set.csv": [
            "Duration,End station number,Bi\u212ae Number",
            "1.5,.5,W1",
            "2,1e3",
        ],
        "sample_set-header-only.csv": [HEADER + ",Weather"],
        "blank.csv": ["", None, " "],
    }


def to_line_rows(files: Mapping[str, Sequence[str | None]]) -> list[tuple]:
    """Convert files to ``ride_lines`` rows, in reverse order."""
    rows = [
        (name, *numbered_line)
        for name in files
        for numbered_line in enumerate(files[name], start=1)
    ]
    return rows[::-1]


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_archives() -> list[tuple]:
    """Build archives that supersede each other's members, plus deliberately corrupt archives."""
    csv_contents = {
        name: "\n".join(line or "" for line in lines)
        for name, lines in make_edge_case_files().items()
    }
    short_csv = f"{HEADER}\r\n{csv_line(make_ride(0))}\r\n"
    first_zip = make_zip(
        [
            *csv_contents.items(),
            ("docs/", ""),
            ("notes.txt", "hello"),
            ("emptied.csv", short_csv),
        ]
    )
    malformed_bytes = b"Member type,Duration\n\xff\xfeA\rB,5\n \r\nC,6\r"
    uncompressed_zip = make_zip(
        [("lost.csv", short_csv), ("notes.txt", "hello")], zipfile.ZIP_STORED
    )
    return [
        (
            9,
            "later.zip",
            make_zip(
                [
                    ("ragged.csv", short_csv),
                    ("emptied.csv", ""),
                    ("in/a.CSV", short_csv),
                ]
            ),
        ),
        (1, "first.zip", first_zip),
        (2, "first.zip", first_zip),
        (
            3,
            "twice.zip",
            make_zip([("twice.csv", short_csv * 3), ("twice.csv", short_csv)]),
        ),
        (4, "bytes.zip", make_zip([("bytes.csv", malformed_bytes)])),
        (5, "no-members.zip", make_zip([])),
        (6, "no-csv.zip", make_zip([("folder.csv/", ""), ("a.csv.txt", short_csv)])),
        (10, "missing.zip", None),
        (11, "page.zip", b"<html>not found</html>"),
        (12, "cut.zip", first_zip[:-40]),
        (13, "checksum.zip", uncompressed_zip.replace(b"hello", b"jello")),
    ]


def make_edge_case_starts() -> list[tuple]:
    """Build ride start events covering every status, including some duplicates."""
    station_ids = (31000, 31002, 31003, 31004, 31005, 31009, 32034, 39999, None)
    member_types = ("Casual", "Corporate", "MEMBER", "Unknown", "", "\U0001f6b2", None)
    starts = [
        *[
            (datetime(2018, 3, 11, 2, 30), station_id, "Member")
            for station_id in station_ids
        ],
        *[
            (datetime(2018, 12, 31, 8, 5), 31001, member_type)
            for member_type in member_types
        ],
        (None, 31000, "Member"),
        (None, None, None),
    ]
    rows = [(start_id, *start) for start_id, start in enumerate(starts)]
    return rows + rows[::4]


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of ``table_name``."""
    column_types = dict(
        column.split() for column in TABLE_SCHEMAS[table_name].split(", ")
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[sql_type] for column, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables with no rows given are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    return write_tables(
        folder,
        rides=make_edge_case_rides(),
        stations=STATIONS,
        ride_lines=to_line_rows(make_edge_case_files()),
        ride_archives=make_edge_case_archives(),
        ride_starts=make_edge_case_starts(),
    )
