"""Queries that run a streaming job over all available data in a table and return its output."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs import train
from spokeflow.ml.linear import Glm
from spokeflow.operators.datasets import training_rides, filter_complete_rides
from spokeflow.plans.inputs import (
    load_csv_rides_and_stations,
    fit_and_save_linear_model,
)
from spokeflow.sources.tables import read_table, stream_table
from spokeflow.streaming.archives import read_current_rides, keep_ride_table
from spokeflow.streaming.rides import (
    start_model_error_stream,
    keep_monthly_stats,
    start_training_table_stream,
)
from spokeflow.streaming.sinks import read_result, read_summary
from spokeflow.streaming.starts import read_current_predictions, start_prediction_stream
from spokeflow.workspace import new_scratch_path


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest a stream of archives into a typed ride table, replacing redelivered files."""
    output_dir = new_scratch_path(spark, "ingest")
    keep_ride_table(
        stream_table(spark, tables, "ride_archives"), output_dir
    ).awaitTermination()
    return read_current_rides(spark, output_dir)


def stream_training_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, join and featurise incoming rides to keep the training dataset up to date."""
    rides = stream_table(spark, tables, "rides")
    stations = read_table(spark, tables, "stations")
    output_dir = new_scratch_path(spark, "training")
    start_training_table_stream(rides, stations, output_dir).awaitTermination()
    return read_result(spark, output_dir)


def stream_monthly_ride_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally aggregate rides by month and member type, accepting arbitrarily late data."""
    output_dir = new_scratch_path(spark, "monthly-stats")
    keep_monthly_stats(
        stream_table(spark, tables, "rides"), output_dir
    ).awaitTermination()
    return read_summary(spark, output_dir)


def stream_score_ride_starts(spark: SparkSession, tables: str) -> DataFrame:
    """Score incoming ride starts with a saved model, producing one duration prediction per ride."""
    starts = stream_table(spark, tables, "ride_starts")
    stations = read_table(spark, tables, "stations")
    output_dir = new_scratch_path(spark, "predictions")
    start_prediction_stream(
        starts, stations, fit_and_save_linear_model(spark, tables), output_dir
    ).awaitTermination()
    return read_current_predictions(spark, output_dir)


def stream_model_error(spark: SparkSession, tables: str) -> DataFrame:
    """Track monthly error on incoming rides for a model trained on the historical CSV data.

    Rising error indicates that the model needs retraining. Member types not seen in training are
    excluded.
    """
    history, stations = load_csv_rides_and_stations(spark, tables, train.INPUT_COLUMNS)
    model = Glm().fit(filter_complete_rides(training_rides(history, stations)))
    rides = stream_table(spark, tables, "rides")
    output_dir = new_scratch_path(spark, "model-error")
    start_model_error_stream(rides, stations, model, output_dir).awaitTermination()
    return read_summary(spark, output_dir)
