"""Parquet table I/O with explicit schemas, which avoids schema inference from file footers."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeflow.schemas import TABLE_SCHEMAS
from spokeflow.sources.paths import exists
from spokeflow.workspace import run_concurrently, create_small_dataframe


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet``, a file or a folder of files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_rides_and_stations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``rides`` and ``stations`` input tables."""
    return read_table(spark, folder, "rides"), read_table(spark, folder, "stations")


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 256 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A glob lets the path be a single file, which the streaming file source otherwise rejects.
    pattern = f"{folder}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_tables(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> None:
    """Build independent tables concurrently, writing each to a new Parquet folder named for it."""

    def write_table(name: str) -> None:
        table_builders[name]().write.parquet(f"{folder}/{name}")

    run_concurrently(spark, [partial(write_table, name) for name in table_builders])
