"""Tables for the exploration charts, computed from the output of ``exploration_dataset``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct, try_divide

from spokeflow.functions.measures import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_to_unit,
    is_round_trip,
)
from spokeflow.operators import quantiles
from spokeflow.operators.cleaning import RIDER_SEGMENTS, in_segment
from spokeflow.operators.histograms import grid, histogram
from spokeflow.operators.reshape import unpivot_structs

_DURATION_SCALES = ("duration", "label")


def max_duration_aggregates() -> tuple[Column, ...]:
    """Return aggregate expressions for the maximum duration in seconds, minutes and hours."""
    max_duration = F.max("duration")
    return (
        max_duration.alias("longest_seconds"),
        seconds_to_unit(max_duration, SECONDS_PER_MINUTE).alias("longest_minutes"),
        seconds_to_unit(max_duration, SECONDS_PER_HOUR).alias("longest_hours"),
    )


def ride_counts(explored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rides per group, including groups with null keys."""
    return explored.groupBy(*by).agg(count("*").alias("n_rides"))


def count_round_trips_by_segment(explored: DataFrame) -> DataFrame:
    """Count rides and round trips for members and casual riders, including empty segments."""
    totals = explored.agg(
        *[
            struct(
                count_if(in_segment(segment)).alias("n_rides"),
                count_if(in_segment(segment) & is_round_trip()).alias("n_round_trips"),
            ).alias(segment)
            for segment in RIDER_SEGMENTS
        ]
    )
    return unpivot_structs(totals, "member_type", RIDER_SEGMENTS).withColumn(
        "round_trip_share", try_divide("n_round_trips", "n_rides")
    )


def duration_histograms(explored: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a duration histogram for each ``measure``: seconds and log scale."""
    long_df = explored.unpivot([], _DURATION_SCALES, "measure", "value")
    return _rename_count_to_n_rides(histogram(long_df, "value", ["measure"], bins))


def histogram_by_segment(explored: DataFrame, bins: int = 50) -> DataFrame:
    """Compute log duration histograms for members and casual riders, each over its own range."""
    rides = explored.where(in_segment(*RIDER_SEGMENTS))
    return _rename_count_to_n_rides(histogram(rides, "label", ["member_type"], bins))


def duration_boxes(explored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of log duration for groups with no missing keys."""
    return _rename_count_to_n_rides(
        quantiles.compute_box_stats(explored.dropna(subset=by), "label", by)
    )


def find_duration_outliers(explored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rides that ``duration_boxes`` counts as outliers."""
    return quantiles.find_box_outliers(explored.dropna(subset=by), "label", by)


def compute_approx_ride_box_stats(explored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate the quartiles of log duration and distance for groups with no missing keys."""
    return quantiles.approx_box_stats(
        explored.dropna(subset=by), ["label", "distance"], by
    )


def distance_duration_grids(explored: DataFrame, bins: int = 50) -> DataFrame:
    """Compute a 2D histogram of distance and duration per ``measure``: seconds and log scale."""
    long_df = explored.unpivot("distance", _DURATION_SCALES, "measure", "value")
    return _rename_count_to_n_rides(
        grid(long_df, "distance", "value", by=["measure"], bins=bins)
    )


def distance_duration_overlay(explored: DataFrame, bins: int = 50) -> DataFrame:
    """Count member and casual rides in shared 2D bins of distance and log duration."""
    rides = explored.where(in_segment(*RIDER_SEGMENTS))
    return _rename_count_to_n_rides(
        grid(rides, "distance", "label", overlay=["member_type"], bins=bins)
    )


def _rename_count_to_n_rides(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("n_rows", "n_rides")
