"""Streaming jobs that consume completed rides."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.calendar import month_start
from spokeflow.functions.measures import is_round_trip
from spokeflow.ml.features import get_encoder
from spokeflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokeflow.operators.datasets import (
    training_dataset,
    training_rides,
    filter_complete_rides,
)
from spokeflow.operators.residuals import rmse_log, rmse_seconds
from spokeflow.streaming.sinks import (
    start_summary_stream,
    build_checkpointed_writer,
    table_path,
)


def start_training_table_stream(
    rides: DataFrame,
    stations: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append incoming rides to the training table exactly once, using Spark's file sink."""
    training_df = training_dataset(rides, stations, rules)
    return (
        build_checkpointed_writer(training_df, folder, every)
        .format("parquet")
        .start(table_path(folder))
    )


def keep_monthly_stats(
    rides: DataFrame,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Incrementally aggregate counts, round trips and durations by start month and member type."""
    stats = (
        rides.where(rules.fits_exploration() & isnotnull("start_ts"))
        .groupBy(month_start("start_ts").alias("month_start"), "member_type")
        .agg(
            count("*").alias("n_rides"),
            count_if(is_round_trip()).alias("n_round_trips"),
            F.max("duration").alias("longest_seconds"),
            avg("duration").alias("mean_seconds"),
        )
    )
    return start_summary_stream(stats, folder, every)


def start_model_error_stream(
    rides: DataFrame,
    stations: DataFrame,
    model: PipelineModel,
    folder: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Track a frozen model's error by start month, on rides that pass the training filters."""
    encoder = get_encoder(model)
    eligible_rides = filter_complete_rides(
        training_rides(rides, stations, rules)
    ).where(encoder.knows_member_type())
    error_metrics = (
        model.transform(eligible_rides)
        .groupBy(month_start("start_ts").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            avg("label").alias("mean_label"),
            avg("prediction").alias("mean_prediction"),
            rmse_log(),
            rmse_seconds(),
        )
    )
    return start_summary_stream(error_metrics, folder, every)
