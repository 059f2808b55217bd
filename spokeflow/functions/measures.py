"""Derived measures for rides and stations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, log1p, sqrt, when

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def log_duration(seconds_col: str = "duration") -> Column:
    """Return the model target, ln(1 + seconds), which reduces skew. Null for negative durations."""
    return when(col(seconds_col) >= 0, log1p(seconds_col))


def log_duration_to_seconds(log_value: Column | str) -> Column:
    """Convert a log-scale label or prediction back to seconds."""
    return expm1(log_value)


def seconds_to_unit(seconds: Column, seconds_per_unit: int) -> Column:
    """Convert integer seconds to a larger unit, using decimals to round exactly to two places."""
    return F.round(seconds.cast("decimal(20, 0)") / seconds_per_unit, 2).cast("double")


def ride_distance() -> Column:
    """Return the Euclidean distance between the start and end stations, in degrees."""
    d_lat = col("start_lat") - col("end_lat")
    d_lon = col("start_lon") - col("end_lon")
    return sqrt(d_lat * d_lat + d_lon * d_lon)


def is_round_trip() -> Column:
    """Return whether a ride starts and ends at the same station, or null if either id is null."""
    return col("start_station_id") == col("end_station_id")


def station_capacity() -> Column:
    """Return a station's total number of docks, occupied or empty."""
    return col("n_bikes").cast("bigint") + col("n_empty_docks")
