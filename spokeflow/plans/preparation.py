"""Queries that clean, join, audit, sample and split the rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from spokeflow.operators import datasets, quality, sampling
from spokeflow.operators.datasets import (
    COORDINATE_COLUMNS,
    EXPLORATION_KEY,
    START_COORDINATE_COLUMNS,
    TRAINING_KEY,
)
from spokeflow.operators.ordering import get_top_n
from spokeflow.schemas import RIDE_COLUMNS
from spokeflow.sources.tables import read_table, read_rides_and_stations


def preview_rides(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """Return the first rides in load order with their start coordinates."""
    joined = datasets.join_start_station(
        *read_rides_and_stations(spark, tables)
    ).select(
        *TRAINING_KEY,
        "duration",
        "start_ts",
        "start_station_id",
        "member_type",
        *START_COORDINATE_COLUMNS
    )
    return get_top_n(joined, TRAINING_KEY, n, rank="position")


def training_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Build the main model's dataset: clean rides with label, start coordinates and cyclical time.

    Returns one row per ride and matching start station row. Features derived from a null
    timestamp or coordinate are null.
    """
    return datasets.training_dataset(*read_rides_and_stations(spark, tables))


def exploration_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Build the denormalized table used for exploratory analysis.

    Returns one row per ride and pair of matching station rows. Only rides that start or end at a
    retired station are excluded.
    """
    ride_cols = (
        "duration",
        "start_ts",
        "start_station_id",
        "end_station_id",
        "member_type",
    )
    calendar_cols = ("weekday", "week", "month", "hour", "minute")
    return datasets.exploration_dataset(*read_rides_and_stations(spark, tables)).select(
        *EXPLORATION_KEY,
        *ride_cols,
        *COORDINATE_COLUMNS,
        "capacity",
        "label",
        *calendar_cols,
        "distance"
    )


def model_comparison_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Build the model comparison dataset, split into a train set and an exact 33% holdout."""
    ride_cols = ("start_ts", "start_station_id", "member_type")
    return datasets.build_comparison_dataset(
        *read_rides_and_stations(spark, tables)
    ).select(
        *EXPLORATION_KEY, *ride_cols, *COORDINATE_COLUMNS, "capacity", "label", "split"
    )


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows remaining after each cleaning and join step before training.

    ``n_change`` can only be positive at the join, where duplicate station IDs cause fan-out.
    """
    return quality.count_rows_by_stage(*read_rides_and_stations(spark, tables))


def rejected_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rides excluded from duration model training, with the rejection reason."""
    rejected = quality.find_rejected_rides(*read_rides_and_stations(spark, tables))
    return rejected.select(
        "ride_id", "reason", "duration", "start_station_id", "member_type"
    )


def missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls and NaNs in the raw rides and their start stations."""
    rides, stations = read_rides_and_stations(spark, tables)
    joined = rides.join(stations, col("start_station_id") == col("station_id"), "left")
    return quality.count_missing_values(
        joined, [*RIDE_COLUMNS, "lat", "lon", "n_bikes", "n_empty_docks"]
    )


def unlisted_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Find station IDs in rides that are missing from the stations table and may be retired."""
    return quality.summarize_unmatched_stations(*read_rides_and_stations(spark, tables))


def bernoulli_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a deterministic 50% Bernoulli sample of the rides."""
    return sampling.bernoulli_sample(read_table(spark, tables, "rides"), ["ride_id"])


def sample_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Compare ride estimates from the 50% sample with actual values, by member type and weekday."""
    rides = read_table(spark, tables, "rides").withColumn(
        "weekday", weekday("start_ts")
    )
    return sampling.sample_estimates(rides, ["ride_id"], by=["member_type", "weekday"])


def random_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the training data roughly 70:30, keeping all rows of a ride in the same split."""
    rides = training_dataset(spark, tables).select(*TRAINING_KEY, "label")
    return sampling.random_split(rides, ["ride_id"])


def assign_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly assign the training rows to seven equal-sized folds."""
    rides = training_dataset(spark, tables).select(*TRAINING_KEY)
    return sampling.assign_balanced_folds(rides, TRAINING_KEY)
