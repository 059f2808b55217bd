"""Readers for the shared data folder, which holds CSV files under ``rides/`` and ``stations/``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeflow.schemas import RIDE_COLUMNS
from spokeflow.sources.csv_files import read_stations
from spokeflow.sources.csv_lines import (
    LINE_KEY,
    split_headers_and_records,
    with_typed_ride_columns,
    with_ride_id,
)
from spokeflow.sources.text import read_lines
from spokeflow.workspace import materialize

RIDES_DIR = "rides"
STATIONS_DIR = "stations"


def read_data_folder(
    spark: SparkSession, folder: str, prefix: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Read the lines of ride files whose names start with ``prefix``, and the stations table."""
    lines = read_lines(spark, f"{folder}/{RIDES_DIR}", prefix)
    return lines, read_stations(spark, f"{folder}/{STATIONS_DIR}")


def parse_and_materialize(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ride lines and materialize the given columns to avoid reparsing in later passes."""
    return materialize(
        with_typed_ride_columns(split_headers_and_records(lines).records).select(
            *columns
        ),
        "rides",
    )


def read_as_tables(
    spark: SparkSession, folder: str, prefix: str = ""
) -> dict[str, DataFrame]:
    """Read a data folder's input tables, keyed by table name."""
    lines, stations = read_data_folder(spark, folder, prefix)
    rides = with_ride_id(parse_and_materialize(lines, [*LINE_KEY, *RIDE_COLUMNS]))
    return {
        "rides": rides.select("ride_id", *RIDE_COLUMNS),
        "stations": stations,
        "ride_lines": lines,
    }
