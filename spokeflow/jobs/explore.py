"""Exploratory ride analysis: headline metrics and the data for each chart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from spokeflow.functions.measures import is_round_trip
from spokeflow.operators import charts
from spokeflow.operators.cleaning import (
    CASUAL,
    DEFAULT_RULES,
    MEMBER,
    CleaningRules,
    in_segment,
)
from spokeflow.operators.datasets import exploration_dataset
from spokeflow.operators.stations import markers
from spokeflow.sources.data_folder import parse_and_materialize, read_data_folder
from spokeflow.sources.paths import fail_if_exists
from spokeflow.sources.tables import write_tables

CHARTS = {
    "box_stats_by_hour": partial(charts.duration_boxes, by=["hour"]),
    "box_stats_by_hour_member": partial(
        charts.duration_boxes, by=["hour", "member_type"]
    ),
    "duration_histograms": charts.duration_histograms,
    "histogram_by_member": charts.histogram_by_segment,
    "distance_duration_grid": charts.distance_duration_grids,
    "distance_duration_grid_by_member": charts.distance_duration_overlay,
    "rides_by_member": partial(charts.ride_counts, by=["member_type"]),
    "rides_by_member_weekday": partial(
        charts.ride_counts, by=["member_type", "weekday"]
    ),
    "rides_by_member_month": partial(charts.ride_counts, by=["member_type", "month"]),
}

INPUT_COLUMNS = (
    "duration",
    "start_ts",
    "start_station_id",
    "end_station_id",
    "member_type",
)


def run(
    spark: SparkSession, data_dir: str, output_dir: str, prefix: str = ""
) -> DataFrame:
    """Write a report on the ride files in ``data_dir`` whose names start with ``prefix``."""
    fail_if_exists(spark, f"{output_dir}/headline")
    lines, stations = read_data_folder(spark, data_dir, prefix)
    return write_report(
        parse_and_materialize(lines, INPUT_COLUMNS), stations, output_dir
    )


def write_report(
    rides: DataFrame,
    stations: DataFrame,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ``CHARTS``, ``station_markers`` and ``headline`` tables and return ``headline``.

    ``rides`` must be typed and contain ``INPUT_COLUMNS``. Every chart scans it, so it should be
    backed by Parquet, such as the rides table or the staging table.
    """
    spark = rides.sparkSession
    explored = exploration_dataset(rides, stations, rules)
    table_builders = {name: partial(chart, explored) for name, chart in CHARTS.items()}
    table_builders["station_markers"] = partial(markers, stations)
    table_builders["headline"] = partial(
        _compute_headline_metrics, rides, stations, explored
    )
    write_tables(spark, output_dir, table_builders)
    return spark.read.parquet(f"{output_dir}/headline")


def _compute_headline_metrics(
    rides: DataFrame, stations: DataFrame, explored: DataFrame
) -> DataFrame:
    return explored.agg(
        lit(rides.count()).cast("bigint").alias("n_loaded"),
        lit(stations.count()).cast("bigint").alias("n_stations"),
        count("*").alias("n_rows"),
        count_if(in_segment(MEMBER)).alias("n_member"),
        count_if(in_segment(CASUAL)).alias("n_casual"),
        count_if(in_segment(MEMBER) & is_round_trip()).alias("member_round_trips"),
        count_if(in_segment(CASUAL) & is_round_trip()).alias("casual_round_trips"),
        *charts.max_duration_aggregates(),
    )
