"""Joins between rides and the station table, and station map data.

The joins use no hints. Spark broadcasts the station table when its files are under
``spark.sql.autoBroadcastJoinThreshold``. Otherwise it shuffles, and adaptive query execution
splits the partitions skewed by busy stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, min_by, struct, when

from spokeflow.functions.formatting import plain_decimal
from spokeflow.functions.measures import finite_or_null, is_finite, station_capacity
from spokeflow.operators.reshape import unpivot_structs

ROLES = ("start", "end")


def has_coordinates() -> Column:
    """Return a predicate that is true when both latitude and longitude are finite."""
    return is_finite("lat") & is_finite("lon")


def alias_station_columns(stations: DataFrame, role: str) -> DataFrame:
    """Prefix station columns with ``start`` or ``end``. Only ``start`` includes ``capacity``."""
    capacity_cols = [station_capacity().alias("capacity")] if role == "start" else []
    return stations.select(
        col("station_id").alias(f"{role}_station_id"),
        col("station_row").alias(f"{role}_row"),
        finite_or_null("lat").alias(f"{role}_lat"),
        finite_or_null("lon").alias(f"{role}_lon"),
        *capacity_cols,
    )


def join_station(
    rides: DataFrame, stations: DataFrame, role: str, how: str
) -> DataFrame:
    """Join rides to their start or end station. Duplicate station IDs duplicate their rides."""
    return rides.join(alias_station_columns(stations, role), f"{role}_station_id", how)


def get_station_coordinates(stations: DataFrame) -> DataFrame:
    """Return one coordinate pair per station ID, from its first row with both coordinates."""
    return (
        alias_station_columns(stations.where(has_coordinates()), "start")
        .groupBy("start_station_id")
        .agg(
            *[
                min_by(coord_col, "start_row").alias(coord_col)
                for coord_col in ("start_lat", "start_lon")
            ]
        )
    )


def markers(stations: DataFrame) -> DataFrame:
    """Build a labelled map marker for every station row with an ID and coordinates."""
    popup = concat_ws(",", plain_decimal("lat"), plain_decimal("lon"))
    return stations.where(isnotnull("station_id") & has_coordinates()).select(
        "station_row",
        "station_id",
        "lat",
        "lon",
        station_capacity().alias("capacity"),
        popup.alias("popup"),
    )


def compute_bounding_box(stations: DataFrame) -> DataFrame:
    """Compute the bounding box of the finite coordinates, treating each axis independently."""
    return stations.agg(
        F.min(finite_or_null("lon")).alias("min_lon"),
        F.max(finite_or_null("lon")).alias("max_lon"),
        F.min(finite_or_null("lat")).alias("min_lat"),
        F.max(finite_or_null("lat")).alias("max_lat"),
    )


def get_first_start_coordinates(exploration_df: DataFrame) -> DataFrame:
    """Return each used start station's first non-null latitude and longitude, in load order."""

    def first_non_null(coord_col: str) -> Column:
        # Every ride joins to all rows of its station, so ordering by station row is sufficient.
        return min_by(coord_col, when(isnotnull(coord_col), col("start_row"))).alias(
            coord_col
        )

    return (
        exploration_df.where(isnotnull("start_station_id"))
        .groupBy("start_station_id")
        .agg(first_non_null("start_lat"), first_non_null("start_lon"))
    )


def unpivot_endpoints(rides: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Unpivot each joined ride's start and end coordinates into one row per ``role``."""
    endpoints = [
        struct(col(f"{role}_lon").alias("lon"), col(f"{role}_lat").alias("lat")).alias(
            role
        )
        for role in ROLES
    ]
    return unpivot_structs(rides.select(*key, *endpoints), "role", ROLES, keep=key)
