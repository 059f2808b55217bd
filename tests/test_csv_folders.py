"""Reading, staging and exporting CSV folders. Malformed lines are made up for the tests."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, raise_error

from spokeflow.jobs import stage
from spokeflow.schemas import TABLE_SCHEMAS
from spokeflow.sources import csv_files
from spokeflow.sources.csv_lines import (
    get_first_records,
    split_headers_and_records,
    union_files_by_name,
    with_ride_id,
)
from spokeflow.sources.deliveries import DeliveryStore, generate_load_id
from spokeflow.sources.text import list_files, read_lines
from tests.comparing import to_row_multiset
from tests.odd_tables import HEADER, to_line_rows, csv_line, make_ride

LINES_SCHEMA = TABLE_SCHEMAS["ride_lines"]


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    files = {
        "sample_set 1+1%.csv": [f"line {n}" for n in range(1500)],
        "sample_set/part.csv": ["a", "", "lone\rreturn"],
        "other.csv": ["x"],
        "sample_set-empty.csv": [],
    }
    (tmp_path / "sample_set").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    del files["other.csv"]
    assert to_row_multiset(read_lines(spark, str(tmp_path), "sample_set")) == Counter(
        to_line_rows(files)
    )
    listed_files = list_files(spark, str(tmp_path), "sample_set")
    assert sorted(row.file_name for row in listed_files.collect()) == sorted(files)


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    lines = [f"line {n}" for n in range(1500)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    numbered_lines = read_lines(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "4096")
    assert to_row_multiset(numbered_lines) == Counter(to_line_rows({"a.csv": lines}))


def test_union_limits_columns_only_when_max_columns_is_set(frame):
    files = split_headers_and_records(
        frame(
            to_line_rows({f"{n}.csv": [f"a{n},b{n}"] for n in range(60)}), LINES_SCHEMA
        )
    )
    assert len(union_files_by_name(files).table.columns) == 120
    with pytest.raises(ValueError, match="over 119 column names"):
        union_files_by_name(files, max_columns=119)


def test_union_aligns_columns_by_name(frame):
    files = {"a": ["x,Duration", "1,2"], "b": ["DURATION,y,y", "20,30,40", "21"]}
    union_df = union_files_by_name(
        split_headers_and_records(frame(to_line_rows(files), LINES_SCHEMA))
    ).table
    assert union_df.columns == ["duration", "x", "y"]
    assert to_row_multiset(union_df) == Counter(
        [("2", "1", None), ("20", None, "30"), ("21", None, None)]
    )


def test_record_limit_is_per_file_and_counts_only_data_lines(frame):
    files = {"s1": ["", "h", "1", " ", "2", "3"], "s2": ["h", "1"], "other": ["h", "1"]}
    first_records = get_first_records(
        frame(to_line_rows(files), LINES_SCHEMA), "s", n=2
    )
    expected = [("s1", 1, 3), ("s1", 2, 5), ("s2", 1, 2)]
    assert to_row_multiset(
        first_records.select("file_name", "row_no", "line_no")
    ) == Counter(expected)


def test_ride_ids_are_unique_and_ordered_by_file_and_line(frame):
    line_keys = [("a", 2), ("a", 10**9), ("b", 2), ("b", 3)]
    rides = with_ride_id(
        frame(line_keys[::-1], "file_name string, line_no bigint")
    ).collect()
    assert [row[:2] for row in sorted(rides, key=lambda row: row.ride_id)] == line_keys
    assert len({row.ride_id for row in rides}) == 4


def test_restaging_file_replaces_its_rows_in_all_year_partitions(spark, tmp_path):
    def make_line_for_year(year):
        return csv_line(make_ride(0, start_ts=datetime(year, 5, 5)))

    rides_dir = tmp_path / "rides"
    output_dir = str(tmp_path / "staged")
    rides_dir.mkdir()
    (rides_dir / "a1.csv").write_text(
        "\n".join(
            [HEADER, make_line_for_year(2015), make_line_for_year(2016), "5,never"]
        )
    )
    (rides_dir / "a2.csv").write_text("\n".join([HEADER, make_line_for_year(2015)]))
    (rides_dir / "b.csv").write_text(
        "\n".join([HEADER, make_line_for_year(2015), "long,"])
    )
    stage.run(spark, str(tmp_path), output_dir)
    year_partitions = {
        path.name for path in (tmp_path / "staged" / "rides").glob("*/start_year=*")
    }
    assert {"start_year=2015", "start_year=2016"} < year_partitions

    (rides_dir / "a1.csv").write_text("\n".join([HEADER, make_line_for_year(2017)]))
    (rides_dir / "a2.csv").write_text("")
    stage.run(spark, str(tmp_path), output_dir, prefix="a")
    staged = stage.read_staged_rides(spark, output_dir).select(
        "file_name", "line_no", "start_year"
    )
    assert to_row_multiset(staged) == Counter(
        [("a1.csv", 2, 2017), ("b.csv", 2, 2015), ("b.csv", 3, None)]
    )
    assert stage.read_malformed_lines(spark, output_dir).collect() == [
        ("b.csv", 3, 1, "long,")
    ]


def test_loads_are_visible_only_after_publish_and_replay_is_idempotent(
    spark, frame, tmp_path
):
    store = DeliveryStore(spark, str(tmp_path), "file")
    schema = "file string, x int"
    unpublished_id = generate_load_id()
    first_id = generate_load_id()
    replayed_id = generate_load_id()
    store.write("rows", unpublished_id, frame([("a", 0)], schema))
    assert store.read("rows", schema).isEmpty()
    for load_id in (first_id, replayed_id):
        store.write("rows", load_id, frame([("a", 1)], schema))
        store.publish(load_id, frame([("a", 7)], "file string, version int"))
    assert store.read("rows", schema).collect() == [("a", 1, 7)]


def test_export_round_trips_special_characters_and_overwrites_previous_output(
    spark, frame, tmp_path
):
    rng = random.Random(4)

    def make_random_text():
        return "".join(
            rng.choices('a ,"\\\n\r\t#\x00é\ufeff\u2028', k=rng.randint(1, 4))
        )

    rows = [
        make_ride(n, start_station=make_random_text(), member_type=make_random_text())
        for n in range(3000)
    ]
    folder = str(tmp_path / "export")
    csv_files.export_rides(frame([make_ride(-1)], TABLE_SCHEMAS["rides"]), folder)
    csv_files.export_rides(frame(rows, TABLE_SCHEMAS["rides"]), folder)
    assert to_row_multiset(csv_files.read_exported_rides(spark, folder)) == Counter(
        rows
    )
    for file in (tmp_path / "export").glob("*.csv"):
        assert file.read_bytes().startswith(f"ride_id,{HEADER}\n".encode())


def test_previous_export_survives_failure_and_is_backed_up_on_overwrite(
    spark, frame, tmp_path
):
    folder = str(tmp_path / "my export")
    original_df = frame([make_ride(1)], TABLE_SCHEMAS["rides"])
    csv_files.export_rides(original_df, folder)
    original_files = {
        file.name: file.read_bytes() for file in (tmp_path / "my export").iterdir()
    }

    failing_df = original_df.withColumn(
        "duration", raise_error("made up for the test").cast("int")
    )
    with pytest.raises(Exception, match="made up"):
        csv_files.export_rides(failing_df, folder)
    assert [path.name for path in tmp_path.iterdir()] == ["my export"]

    renumbered_df = csv_files.read_exported_rides(spark, folder).withColumn(
        "ride_id", lit(2)
    )
    csv_files.export_rides(renumbered_df, f"{folder}/")
    assert csv_files.read_exported_rides(spark, folder).collect() == [
        (2, *make_ride(1)[1:])
    ]
    (backup_dir,) = tmp_path.glob("_*")
    assert {
        file.name: file.read_bytes() for file in backup_dir.iterdir()
    } == original_files


def test_export_refuses_to_overwrite_unrelated_files(odd, tmp_path):
    (tmp_path / "2016Q3-trips.csv").write_text(HEADER)
    with pytest.raises(FileExistsError, match="not replacing"):
        csv_files.export_rides(odd.read("rides"), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["2016Q3-trips.csv"]


def test_station_list_is_read_by_header_name(spark, tmp_path):
    file = tmp_path / "stations.csv"
    header = "\ufeffLongitude,OBJECT.ID, LATITUDE ,TERMINAL_NUMBER"
    file.write_bytes(f"{header}\r\n-48.5,1,41.5,31000.0\r\nwest,2,,depot\r\n".encode())
    assert csv_files.read_stations(spark, str(file)).collect() == [
        (1, 31000, None, 41.5, -48.5, None, None),
        (2, None, None, None, None, None, None),
    ]
