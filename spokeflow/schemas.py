"""Schemas of the input tables and their CSV header mappings."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A table column's name, Spark SQL type and CSV header."""

    name: str
    type: str
    header: str


# Ride file columns, in their standard order.
RIDE_FIELDS = (
    Field("duration", "int", "Duration"),
    Field("start_ts", "timestamp_ntz", "Start date"),
    Field("end_ts", "timestamp_ntz", "End date"),
    Field("start_station_id", "bigint", "Start station number"),
    Field("start_station", "string", "Start station"),
    Field("end_station_id", "bigint", "End station number"),
    Field("end_station", "string", "End station"),
    Field("bike_number", "string", "Bike Number"),
    Field("member_type", "string", "Member type"),
)

# Columns read from the station list.
STATION_FIELDS = (
    Field("station_id", "bigint", "TERMINAL_NUMBER"),
    Field("address", "string", "ADDRESS"),
    Field("lat", "double", "LATITUDE"),
    Field("lon", "double", "LONGITUDE"),
    Field("n_bikes", "int", "NUMBER_OF_BIKES"),
    Field("n_empty_docks", "int", "NUMBER_OF_EMPTY_DOCKS"),
)

RIDE_COLUMNS = tuple(field.name for field in RIDE_FIELDS)

# Ride columns used for interactive analysis.
ANALYSIS_COLUMNS = (
    "duration",
    "start_ts",
    "end_ts",
    "start_station",
    "start_station_id",
    "end_station_id",
    "member_type",
)


def to_ddl(fields: Iterable[Field]) -> str:
    """Format fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


TABLE_SCHEMAS = {
    "rides": f"ride_id bigint, {to_ddl(RIDE_FIELDS)}",
    "stations": f"station_row bigint, {to_ddl(STATION_FIELDS)}",
    "ride_lines": "file_name string, line_no bigint, line string",
    "ride_archives": "archive_id bigint, archive_name string, content binary",
    "ride_starts": (
        "start_id bigint, start_ts timestamp_ntz, start_station_id bigint, member_type string"
    ),
}
