"""Residual diagnostics for a baseline model that predicts the mean per member type and start hour.

To evaluate another model, pass its predictions to ``spokeflow.operators.residuals``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from spokeflow.functions.measures import log_duration_to_seconds
from spokeflow.operators import residuals as errors
from spokeflow.operators.datasets import TRAINING_KEY
from spokeflow.plans.inputs import load_training_rides


def residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each trip's residual in log units and in seconds."""
    predicted_seconds = log_duration_to_seconds("prediction")
    return _predict_baseline(spark, tables).select(
        *TRAINING_KEY,
        "label",
        "prediction",
        errors.residual().alias("residual"),
        predicted_seconds.alias("predicted_seconds"),
        (col("duration") - predicted_seconds).alias("error_seconds"),
    )


def rmse_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the RMSE in log units, seconds and minutes, overall and by member type.

    The overall row has a null member type.
    """
    return errors.build_error_report(_predict_baseline(spark, tables), "member_type")


def residual_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 10-bin histogram of the residuals."""
    return errors.compute_residual_histogram(_predict_baseline(spark, tables))


def residual_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each residual with the previous one by start time, to detect autocorrelation."""
    return errors.build_lag_pairs(
        errors.index_by_start_time(_predict_baseline(spark, tables), TRAINING_KEY)
    )


def residual_run_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """Build run sequence plot data for the residuals, with a trend line to detect drift.

    ``position`` is a 0-based index over all trips, ordered by start time.
    """
    return errors.build_run_sequence(
        errors.index_by_start_time(_predict_baseline(spark, tables), TRAINING_KEY)
    )


def residual_qq(spark: SparkSession, tables: str) -> DataFrame:
    """Build Q-Q plot data to check whether the residuals are normally distributed."""
    return errors.build_normal_plot(_predict_baseline(spark, tables), TRAINING_KEY)


def approx_residual_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the residuals' normal Q-Q plot at 99 percentiles, without a global sort."""
    return errors.build_approx_normal_plot(_predict_baseline(spark, tables))


def _predict_baseline(spark: SparkSession, tables: str) -> DataFrame:
    rides = load_training_rides(spark, tables).withColumn("hour", hour("start_ts"))
    return errors.predict_group_mean(rides, ["member_type", "hour"])
