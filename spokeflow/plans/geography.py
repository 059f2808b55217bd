"""Geographic queries on stations, routes and bike usage areas."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import stations, traffic
from spokeflow.operators.cleaning import RIDER_SEGMENTS, in_segment
from spokeflow.operators.datasets import EXPLORATION_KEY, comparison_rides
from spokeflow.plans.inputs import load_exploration_dataset
from spokeflow.sources.tables import read_table, read_rides_and_stations


def station_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Build one map marker per station, with its capacity and a coordinate label."""
    return stations.markers(read_table(spark, tables, "stations"))


def bounding_box(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bounding box of all stations."""
    return stations.compute_bounding_box(read_table(spark, tables, "stations"))


def station_first_coords(spark: SparkSession, tables: str) -> DataFrame:
    """Return one coordinate pair per start station.

    Coordinates missing from the stations table are null.
    """
    return stations.get_first_start_coordinates(load_exploration_dataset(spark, tables))


def stack_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the start and end coordinates of valid rides into one table of points."""
    rides = comparison_rides(*read_rides_and_stations(spark, tables))
    return stations.unpivot_endpoints(rides, EXPLORATION_KEY)


def station_ride_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate ride count, round trip, duration and distance metrics by start station."""
    return traffic.build_station_profiles(load_exploration_dataset(spark, tables))


def top_route_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 routes per rider segment (member and casual) for a flow map."""
    rides = load_exploration_dataset(spark, tables).where(in_segment(*RIDER_SEGMENTS))
    return traffic.get_top_routes(rides, ["member_type"])


def cut_off_station_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the station graph to identify isolated areas.

    Returns one row per station. An edge requires at least two rides and at least 1% of the less
    busy station's rides. ``group_id`` is the lowest station ID in the component.
    """
    return traffic.find_connected_station_groups(read_table(spark, tables, "rides"))


def bike_home_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find each bike's home group and share of rides there, to check if bikes stay in one area.

    Returns one row per bike. The home group is the ``cut_off_station_groups`` component where
    the bike's rides start most often.
    """
    rides = read_table(spark, tables, "rides")
    return traffic.find_bike_home_groups(
        rides, traffic.find_connected_station_groups(rides)
    )
