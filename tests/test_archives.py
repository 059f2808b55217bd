"""Reading, auditing, landing and sampling ZIP archives. Damaged ones are made up for the tests."""

import csv
import hashlib
import logging
import os
import random
from collections import Counter
from math import sqrt
from pathlib import Path, PurePosixPath

import pyarrow.parquet as pq
from hypothesis import example, given
from hypothesis import strategies as st

from spokeflow.jobs import sample_set
from spokeflow.jobs.land import land, get_landing_path
from spokeflow.schemas import RIDE_COLUMNS, TABLE_SCHEMAS
from spokeflow.sources import archives
from spokeflow.sources.csv_files import read_stations
from spokeflow.sources.csv_lines import split_headers_and_records, with_raw_ride_columns
from spokeflow.sources.text import read_lines
from tests import brute_force, odd_tables
from tests.comparing import CachedQueryRunner, assert_same_table, to_row_multiset
from tests.odd_tables import (
    HEADER,
    STATIONS,
    to_arrow_table,
    csv_line,
    make_valid_rides,
    make_zip,
)

ARCHIVES_SCHEMA = TABLE_SCHEMAS["ride_archives"]


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def test_scan_returns_all_records_from_every_archive(tables):
    assert to_row_multiset(tables.result("scan_zip_csv")) == Counter(
        (archive_id, name, *row)
        for archive_id, name, content in brute_force.list_csv_members(
            tables.raw("ride_archives")
        )
        for row in brute_force.parse_text_rows(content)
    )


def test_multi_block_member_preserves_line_numbers(frame):
    lines = ["", HEADER, *map(csv_line, make_valid_rides(9000))]
    lines[1000::1000] = [" "] * 9
    content = "\r\n".join(lines).encode()
    unpacked = archives.unpack(
        frame([(1, "big.zip", make_zip([("big.csv", content)]))], ARCHIVES_SCHEMA)
    )
    rides = with_raw_ride_columns(unpacked.members.records).select(
        "line_no", *RIDE_COLUMNS
    )
    assert to_row_multiset(rides) == Counter(brute_force.parse_text_rows(content))


def test_audit_counts_members_and_replacements(tables):
    downloads = tables.raw("ride_archives")
    members_by_archive = brute_force.open_archives(downloads)
    latest = brute_force.get_latest_members(downloads)
    expected = Counter()
    for archive_id, name, _ in map(dict.values, downloads):
        members = members_by_archive[archive_id]
        if members is None:
            expected[archive_id, name, "unreadable", None, None, None, None] += 1
            continue
        csv_sizes = {
            member: len(members[member]) for member in members if member in latest
        }
        n_replaced = sum(latest[member][0] > archive_id for member in csv_sizes)
        counts = (
            len(csv_sizes),
            len(members) - len(csv_sizes),
            sum(csv_sizes.values()),
            n_replaced,
        )
        expected[archive_id, name, "ok" if csv_sizes else "no_csv", *counts] += 1
    assert to_row_multiset(tables.result("archive_audit")) == expected


def test_landing_lists_latest_version_of_each_file(tables):
    latest = brute_force.get_latest_members(tables.raw("ride_archives"))
    assert to_row_multiset(tables.result("land_archives")) == Counter(
        (name, archive_id, len(content), hashlib.sha256(content).hexdigest())
        for name, (archive_id, content) in latest.items()
    )


def test_landed_files_read_back_as_typed_rides(tables):
    latest = brute_force.get_latest_members(tables.raw("ride_archives"))
    assert to_row_multiset(tables.result("landed_rides")) == Counter(
        (name, *row)
        for name, (_, content) in latest.items()
        for row in brute_force.parse_typed_rows(content)
    )


def test_landing_is_idempotent_and_order_independent(spark, odd, tmp_path, caplog):
    downloads = odd.read("ride_archives")
    stations = odd.read("stations")
    data_dir = tmp_path / "data folder"
    with caplog.at_level(logging.WARNING):
        first_run = land(downloads.where("archive_id >= 9"), stations, str(data_dir))
    assert sorted(row.archive_id for row in first_run.unreadable.collect()) == [
        10,
        11,
        12,
        13,
    ]
    assert "checksum.zip" in caplog.text

    latest = brute_force.get_latest_members(odd.raw("ride_archives"))
    expected = {name: content for name, (_, content) in latest.items()}
    land(downloads.where("archive_id < 9"), stations, str(data_dir))
    assert read_files_recursively(data_dir / "rides") == expected

    # Simulate a partially written file left by an interrupted run.
    (data_dir / "_incoming" / "stopped").write_text("Duration,Sta")
    rerun = land(downloads, stations, str(data_dir))
    assert read_files_recursively(data_dir / "rides") == expected
    assert_same_table(rerun.files.toArrow(), odd.result("land_archives"))

    expected_stations = [
        (row_no, *row[1:]) for row_no, row in enumerate(sorted(STATIONS), start=1)
    ]
    actual_stations = read_stations(spark, str(data_dir / "stations")).toArrow()
    assert_same_table(actual_stations, to_arrow_table("stations", expected_stations))


def test_unsafe_member_names_land_inside_rides_dir(frame, odd, tmp_path):
    names = [
        "../up.csv",
        "/root.csv",
        "a.csv",
        "a.csv/b.csv",
        "./a.csv",
        "x//y.csv",
        "x/y.csv",
    ]
    names += ["_hidden.csv", "c:\\d.csv", "é" * 200 + ".csv", "deep/" * 900 + "a.csv"]
    downloads = frame(
        [(1, "names.zip", make_zip((name, name) for name in names))], ARCHIVES_SCHEMA
    )
    result = land(downloads, odd.read("stations"), str(tmp_path))
    assert sorted(row.file_name for row in result.files.collect()) == sorted(names)
    assert sorted(read_files_recursively(tmp_path / "rides").values()) == sorted(
        n.encode() for n in names
    )


def test_escaped_member_names_round_trip_without_collisions(spark, tmp_path):
    names = [".csv", ".csv/x.csv", "_q1.csv", "50%.csv", "%5Fq1.csv", "plain.csv"]
    content = make_zip((name, f"Member type\n{name}") for name in names)
    tables = CachedQueryRunner(
        spark, odd_tables.write_tables(tmp_path, ride_archives=[(1, "a.zip", content)])
    )
    assert sorted(tables.result("land_archives")["file_name"].to_pylist()) == sorted(
        names
    )
    landed_rides = tables.result("landed_rides").select(["file_name", "member_type"])
    assert to_row_multiset(landed_rides) == Counter(zip(names, names, strict=True))


def test_every_unreadable_archive_is_reported(spark, tmp_path, caplog):
    corrupt_archives = [(n, f"{n}.zip", b"no archive") for n in range(25)]
    tables = CachedQueryRunner(
        spark, odd_tables.write_tables(tmp_path, ride_archives=corrupt_archives)
    )
    for query in ("scan_zip_csv", "land_archives", "make_sample_set"):
        caplog.clear()
        assert tables.result(query).num_rows == 0
        (message,) = [
            line for line in caplog.messages if line.startswith("all 25 unreadable")
        ]
        report = pq.read_table(
            message.partition(" listed in ")[2].removeprefix("file:")
        )
        assert sorted(report["archive_id"].to_pylist()) == list(range(25))


def test_reading_archives_and_folders_does_not_copy_text_to_scratch(
    spark, frame, tmp_path, scratch_bytes
):
    text = "Member type\n" + random.Random(0).randbytes(10**6).hex("\n", 50)
    (tmp_path / "a.csv").write_text(text)
    unpacked = archives.unpack(
        frame([(1, "a.zip", make_zip([("a.csv", text)]))], ARCHIVES_SCHEMA)
    )
    for files in unpacked.members, split_headers_and_records(
        read_lines(spark, str(tmp_path))
    ):
        assert (
            with_raw_ride_columns(files.records)
            .select("member_type")
            .distinct()
            .count()
            == 20_000
        )
    assert scratch_bytes() < len(text) / 20


MEMBER_NAMES_STRATEGY = st.lists(
    st.sampled_from(["a", ".", "..", "/", "_", "%", "%2E", ".csv", ":"])
).map(lambda parts: "".join(parts) + ".csv")


@given(MEMBER_NAMES_STRATEGY, MEMBER_NAMES_STRATEGY)
@example(".csv/.csv", ".csv")
@example("a/.CSV/x.csv", "a/.CSV")
def test_landing_paths_are_visible_relative_and_collision_free(name, other_name):
    path = PurePosixPath(get_landing_path(name))
    assert str(path) == get_landing_path(name) and not path.is_absolute()
    assert not any(part.startswith((".", "_")) for part in path.parts)
    assert name == other_name or not path.is_relative_to(get_landing_path(other_name))


def test_safe_names_land_unchanged():
    for name in ("2016Q3-trips_000.csv", "export/May 2016.CSV", "café+v1.2.csv"):
        assert get_landing_path(name) == name


def test_sample_contains_about_half_of_scanned_records(tables):
    sampled = to_row_multiset(tables.result("make_sample_set"))
    scanned = to_row_multiset(tables.result("scan_zip_csv"))
    assert sampled <= scanned
    assert abs(sampled.total() - scanned.total() / 2) <= 3 * sqrt(scanned.total())


def test_sample_overwrites_previous_output_and_keeps_extra_columns(odd, tmp_path):
    downloads = odd.read("ride_archives")
    sample_set.write_sample_set(downloads, str(tmp_path), seed=1)
    sample = sample_set.write_sample_set(downloads.repartition(3), str(tmp_path))
    expected = odd.result("make_sample_set")
    assert to_row_multiset(sample.rides) == to_row_multiset(expected)

    written_rows = Counter()
    for file in (tmp_path / "sample_set").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as handle:
            header, *rows = csv.reader(handle)
        extra_columns = ["bi\u212ae number_", "dock.`note`", "weather", "É", "é_"]
        assert header == HEADER.split(",") + extra_columns
        written_rows.update(tuple(value or None for value in row[:9]) for row in rows)
    assert written_rows == to_row_multiset(expected.select(RIDE_COLUMNS))
    assert (sample.n_rows, sample.n_columns) == (expected.num_rows, 14)


def test_archives_are_numbered_by_arrival_and_include_empty_files(spark, tmp_path):
    (tmp_path / "no bytes.zip").touch()
    for mtime, name in enumerate(
        ["z.zip", "a.ZIP", "notes.txt", "m +%.zip"], start=1_700_000_000
    ):
        (tmp_path / name).write_bytes(make_zip([]))
        os.utime(tmp_path / name, (mtime, mtime))
    rows = archives.read_archives(spark, str(tmp_path)).orderBy("archive_id").collect()
    assert [row.archive_name for row in rows] == [
        "no bytes.zip",
        "z.zip",
        "a.ZIP",
        "m +%.zip",
    ]
    assert [row.content for row in rows] == [None, *[make_zip([])] * 3]
