"""Stage ride CSV files as typed Parquet partitioned by year, so downstream jobs skip parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year

from spokeflow.schemas import RIDE_COLUMNS, RIDE_FIELDS, to_ddl
from spokeflow.sources.csv_lines import (
    LINE_KEY,
    split_headers_and_records,
    with_typed_ride_columns,
)
from spokeflow.sources.data_folder import RIDES_DIR
from spokeflow.sources.deliveries import DeliveryStore, generate_load_id
from spokeflow.sources.text import list_files, read_lines

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"


def run(spark: SparkSession, data_dir: str, staging_dir: str, prefix: str = "") -> None:
    """Load ride files in ``data_dir`` whose names start with ``prefix`` into ``staging_dir``."""
    rides_dir = f"{data_dir}/{RIDES_DIR}"
    stage_rides(
        read_lines(spark, rides_dir, prefix),
        staging_dir,
        list_files(spark, rides_dir, prefix),
    )


def stage_rides(
    lines: DataFrame, staging_dir: str, files: DataFrame | None = None
) -> None:
    """Parse CSV lines into the staging table, replacing existing rows from the same files.

    Rows with malformed values are kept and also written to a separate table with their raw text.
    Pass ``files`` to list the source file names if some files may be empty.
    """
    store = _get_staging_tables(lines.sparkSession, staging_dir)
    load_id = generate_load_id()
    is_malformed = col("n_malformed") > 0
    rides = with_typed_ride_columns(split_headers_and_records(lines).records).select(
        *LINE_KEY,
        *RIDE_COLUMNS,
        "n_malformed",
        when(is_malformed, col("line")).alias("line"),
        year("start_ts").alias("start_year"),
    )
    staged_rides = store.write("rides", load_id, rides, partition_by=["start_year"])
    malformed = staged_rides.where(is_malformed).select(
        *LINE_KEY, "n_malformed", "line"
    )
    store.write("malformed", load_id, malformed)
    file_names = (lines if files is None else files).select("file_name").distinct()
    store.publish(load_id, file_names.withColumn("version", lit(store.next_version())))


def read_staged_rides(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the staged rides. Filtering on ``start_year`` enables partition pruning."""
    schema = (
        f"{_LINE_KEY_SCHEMA}, {to_ddl(RIDE_FIELDS)}, n_malformed int, start_year int"
    )
    return _get_staging_tables(spark, staging_dir).read("rides", schema).drop("version")


def read_malformed_lines(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read the raw text of staged lines containing values that failed to parse."""
    schema = f"{_LINE_KEY_SCHEMA}, n_malformed int, line string"
    return (
        _get_staging_tables(spark, staging_dir)
        .read("malformed", schema)
        .drop("version")
    )


def _get_staging_tables(spark: SparkSession, staging_dir: str) -> DeliveryStore:
    return DeliveryStore(spark, staging_dir, source="file_name")
