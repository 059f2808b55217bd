"""Shared query inputs, prepared from a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeflow.ml.linear import Glm
from spokeflow.ml.stages import save_model
from spokeflow.operators import datasets
from spokeflow.sources.data_folder import parse_and_materialize
from spokeflow.sources.tables import read_table, read_rides_and_stations
from spokeflow.workspace import new_scratch_path


def load_csv_rides_and_stations(
    spark: SparkSession, tables: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the requested ride columns parsed from the CSV files, and the stations table."""
    rides = parse_and_materialize(read_table(spark, tables, "ride_lines"), columns)
    return rides, read_table(spark, tables, "stations")


def load_exploration_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Load all rides between active stations, joined to both stations and with derived columns."""
    return datasets.exploration_dataset(*read_rides_and_stations(spark, tables))


def load_training_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Load the rides used to train the main model."""
    return datasets.filter_complete_rides(
        datasets.training_rides(*read_rides_and_stations(spark, tables))
    )


def load_comparison_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Load the model comparison rides that have complete model inputs, regardless of split."""
    return datasets.filter_complete_rides(
        datasets.comparison_rides(*read_rides_and_stations(spark, tables))
    )


def load_comparison_split(spark: SparkSession, tables: str) -> DataFrame:
    """Load all model comparison rides with their split, including rows with missing values."""
    return datasets.build_comparison_dataset(*read_rides_and_stations(spark, tables))


def fit_and_save_linear_model(spark: SparkSession, tables: str) -> str:
    """Fit the least-squares duration model on all valid rides, save it and return its path."""
    model_path = new_scratch_path(spark, "model")
    save_model(spark, Glm().fit(load_training_rides(spark, tables)), model_path)
    return model_path
