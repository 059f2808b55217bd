"""Traffic analysis: station profiles, top routes and connected station groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    min_by,
    row_number,
    struct,
    try_divide,
)

from spokeflow.functions.measures import is_round_trip
from spokeflow.operators.cleaning import DEFAULT_RULES, CleaningRules
from spokeflow.operators.components import with_connected_component
from spokeflow.operators.datasets import COORDINATE_COLUMNS
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.quantiles import compute_exact_quantiles
from spokeflow.workspace import checkpoint

ROUTE_KEY = ("start_station_id", "end_station_id")


def build_station_profiles(exploration_df: DataFrame) -> DataFrame:
    """Compute ride and round-trip counts, exact median duration and mean distance per start station."""
    station_col = "start_station_id"
    duration_counts_df = checkpoint(
        exploration_df.where(isnotnull(station_col))
        .groupBy(station_col, "duration")
        .agg(
            count("*").alias("count"),
            count_if(is_round_trip()).alias("n_round_trips"),
            count("distance").alias("n_distances"),
            F.sum("distance").alias("distance"),
        )
    )
    totals_df = duration_counts_df.groupBy(station_col).agg(
        F.sum("count").alias("n_rides"),
        F.sum("n_round_trips").alias("n_round_trips"),
        try_divide(F.sum("distance"), F.sum("n_distances")).alias("mean_distance"),
    )
    medians_df = compute_exact_quantiles(
        duration_counts_df, "duration", [station_col], {"median_duration": 0.5}
    )
    return totals_df.join(medians_df, station_col, "left").select(
        station_col, "n_rides", "n_round_trips", "median_duration", "mean_distance"
    )


def get_top_routes(
    exploration_df: DataFrame, by: Sequence[str], n: int = 100
) -> DataFrame:
    """Return each group's top ``n`` routes by ride count, with coordinates for plotting arrows.

    Spark applies the rank limit in every task before the shuffle, so a window partition receives
    at most ``n`` routes from each task.
    """
    routes_df = (
        exploration_df.dropna(subset=COORDINATE_COLUMNS)
        .groupBy(*by, *ROUTE_KEY)
        .agg(
            count("*").alias("n_rides"),
            *[avg(name).alias(name) for name in COORDINATE_COLUMNS],
            avg("duration").alias("mean_duration"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(*by).orderBy(desc("n_rides"), *ROUTE_KEY)
    )
    return routes_df.select(
        *by,
        rank.alias("route_rank"),
        *ROUTE_KEY,
        "n_rides",
        *COORDINATE_COLUMNS,
        "mean_duration",
    ).where(col("route_rank") <= n)


def find_connected_station_groups(
    rides: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    min_rides: int = 2,
    min_percent: float = 1,
) -> DataFrame:
    """Find the connected components of the station graph, each labelled by its lowest station ID.

    Two stations share an edge if their rides in both directions total at least ``min_rides``
    and at least ``min_percent`` of the lower-traffic station's rides. Round trips are excluded.
    """
    pair_counts_df = checkpoint(
        rides.where(~is_round_trip() & rules.fits_exploration())
        .groupBy(least(*ROUTE_KEY).alias("a"), greatest(*ROUTE_KEY).alias("b"))
        .agg(count("*").alias("n_between"))
    )
    endpoints_df = pair_counts_df.withColumn("station_id", explode(array("a", "b")))
    traffic_lookup = Lookup(
        endpoints_df.groupBy("station_id").agg(F.sum("n_between").alias("n_rides")),
        ["station_id"],
    )
    # A pair meets the lower-traffic station's threshold exactly when it meets either station's.
    edges_df = (
        traffic_lookup.attach(endpoints_df.where(col("n_between") >= min_rides))
        .where(col("n_between") * 100 >= col("n_rides") * min_percent)
        .select("a", "b")
    )
    components_df = checkpoint(
        with_connected_component(traffic_lookup.table, "station_id", edges_df)
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("station_id").alias("group_id"), count("*").alias("group_size")
    )
    return Lookup(groups_df, ["component"]).attach(components_df).drop("component")


def find_bike_home_groups(rides: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Find each bike's most frequent start station group, breaking ties by lowest group ID."""
    start_group_lookup = Lookup(
        groups_df.select(col("station_id").alias("start_station_id"), "group_id"),
        ["start_station_id"],
    )
    sort_key = struct(-col("count"), "group_id")
    return (
        start_group_lookup.attach(rides.where(isnotnull("bike_number")))
        .groupBy("bike_number", "group_id")
        .count()
        .groupBy("bike_number")
        .agg(
            F.sum("count").alias("n_rides"),
            count("*").alias("n_groups"),
            min_by("group_id", sort_key).alias("home_group_id"),
            F.max("count").alias("n_home_rides"),
        )
        .withColumn("home_share", col("n_home_rides") / col("n_rides"))
    )
