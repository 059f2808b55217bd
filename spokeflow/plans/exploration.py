"""Exploratory queries on ride counts and durations by member type and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, weekday

from spokeflow.jobs import explore
from spokeflow.operators import charts
from spokeflow.operators.cleaning import DEFAULT_RULES
from spokeflow.operators.datasets import EXPLORATION_KEY, training_rides
from spokeflow.plans.inputs import load_csv_rides_and_stations, load_exploration_dataset
from spokeflow.sources.tables import read_table, read_rides_and_stations
from spokeflow.workspace import new_scratch_path


def exploration_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the exploration job on the CSV files, write all chart tables and return the summary."""
    rides, stations = load_csv_rides_and_stations(spark, tables, explore.INPUT_COLUMNS)
    return explore.write_report(rides, stations, new_scratch_path(spark, "report"))


def member_weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and mean log duration of cleaned trips per member type and weekday."""
    return (
        training_rides(*read_rides_and_stations(spark, tables))
        .groupBy("member_type", weekday("start_ts").alias("weekday"))
        .agg(count("*").alias("n_rides"), avg("label").alias("mean_label"))
    )


def longest_ride(spark: SparkSession, tables: str) -> DataFrame:
    """Report the longest trip between open stations in seconds, minutes and hours.

    Returns a single row, all null if no ride has a duration.
    """
    rides = read_table(spark, tables, "rides").where(DEFAULT_RULES.fits_exploration())
    return rides.agg(*charts.max_duration_aggregates())


def rides_by_member(spark: SparkSession, tables: str) -> DataFrame:
    """Count trips by member type."""
    return charts.ride_counts(load_exploration_dataset(spark, tables), ["member_type"])


def rides_by_member_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Count trips by member type and weekday, to distinguish commuting from weekend use."""
    return charts.ride_counts(
        load_exploration_dataset(spark, tables), ["member_type", "weekday"]
    )


def rides_by_member_month(spark: SparkSession, tables: str) -> DataFrame:
    """Count trips by member type and month across all years, to show seasonality."""
    return charts.ride_counts(
        load_exploration_dataset(spark, tables), ["member_type", "month"]
    )


def round_trips_by_member(spark: SparkSession, tables: str) -> DataFrame:
    """Compare round-trip frequency between members and casual riders."""
    return charts.count_round_trips_by_segment(load_exploration_dataset(spark, tables))


def duration_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 50-bin histograms of duration, in seconds and on the log scale."""
    return charts.duration_histograms(load_exploration_dataset(spark, tables))


def histogram_by_member(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 50-bin log duration histograms, binned separately for members and casual riders."""
    return charts.histogram_by_segment(load_exploration_dataset(spark, tables))


def box_stats_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles and whiskers of log duration for each start hour.

    Whiskers end at the last value within 1.5 interquartile ranges; ``n_outliers`` counts the rest.
    """
    return charts.duration_boxes(load_exploration_dataset(spark, tables), ["hour"])


def box_stats_by_hour_member(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact quartiles and whiskers of log duration for each start hour and member type."""
    return charts.duration_boxes(
        load_exploration_dataset(spark, tables), ["hour", "member_type"]
    )


def box_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips whose duration is an outlier for their start hour and member type.

    These are the points beyond the whiskers, each with the ``fence`` that its label crossed.
    """
    group_cols = ["hour", "member_type"]
    rides = load_exploration_dataset(spark, tables).select(
        *EXPLORATION_KEY, *group_cols, "duration", "label"
    )
    return charts.find_duration_outliers(rides, group_cols)


def approx_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quartiles of log duration and distance per start station and member type.

    Each quartile is an observed value within 0.2% of the target rank. Count, min and max are exact.
    """
    return charts.compute_approx_ride_box_stats(
        load_exploration_dataset(spark, tables), ["start_station_id", "member_type"]
    )


def distance_duration_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 2D histograms of distance against duration and against log duration.

    One row per non-empty cell of each 50 by 50 grid, with the cell's lower bin edges.
    """
    return charts.distance_duration_grids(load_exploration_dataset(spark, tables))


def distance_duration_grid_by_member(spark: SparkSession, tables: str) -> DataFrame:
    """Overlay members and casual riders on a shared grid of distance against log duration."""
    return charts.distance_duration_overlay(load_exploration_dataset(spark, tables))
