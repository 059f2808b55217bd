"""Queries that cluster trips by origin, destination and duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeflow.ml.templates import RIDE_ATTRIBUTES, Z_ATTRIBUTES, RideSpace, ride_points
from spokeflow.ml.zones import fit_start_zones
from spokeflow.operators import scaling
from spokeflow.operators.datasets import EXPLORATION_KEY, START_COORDINATE_COLUMNS
from spokeflow.operators.sampling import DEFAULT_SEED, get_train_rows
from spokeflow.operators.traffic import ROUTE_KEY
from spokeflow.plans.inputs import load_exploration_dataset, load_comparison_split


def column_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean and population standard deviation of the five clustering features."""
    return scaling.compute_column_moments(
        ride_points(load_exploration_dataset(spark, tables)), RIDE_ATTRIBUTES
    )


def zscore_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise each trip's coordinates and duration so that all features have equal weight."""
    return RideSpace(load_exploration_dataset(spark, tables)).points.select(
        *EXPLORATION_KEY, *Z_ATTRIBUTES
    )


def cluster_rides(
    spark: SparkSession,
    tables: str,
    k: int = 100,
    restarts: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` clusters and assign every trip to the nearest centroid.

    ``squared_distance`` is measured from the centroid, in the units of ``zscore_rides``.
    """
    feature_space = RideSpace(load_exploration_dataset(spark, tables))
    assignments_df = feature_space.assign(feature_space.fit(k, seed, restarts))
    return assignments_df.select(
        *EXPLORATION_KEY, "member_type", "cluster", "squared_distance"
    )


def typical_rides(
    spark: SparkSession,
    tables: str,
    k: int = 100,
    restarts: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarise all trips as ``k`` typical rides with size, origin, destination and duration.

    One row per k-means centroid, ranked by size. ``d_lat`` and ``d_lon`` are map arrow offsets.
    """
    feature_space = RideSpace(load_exploration_dataset(spark, tables))
    centroids_df = feature_space.typical_rides(feature_space.fit(k, seed, restarts))
    return centroids_df.select(
        "size_rank", "n_points", "n_rides", *RIDE_ATTRIBUTES, "d_lat", "d_lon"
    )


def search_ride_clusters(
    spark: SparkSession,
    tables: str,
    counts: Sequence[int] = (50, 100),
    restarts: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Search over k-means cluster counts and random restarts, and report each run's fit.

    One row per ``k``, restart and centroid. For each ``k``, the restart with the lowest ``cost``
    is refined to convergence and marked ``is_best``.
    """
    return RideSpace(load_exploration_dataset(spark, tables)).search(
        counts, restarts, seed
    )


def route_template_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign every trip to the nearest of the top 100 routes, and rank them by cluster size.

    A route's template is the centroid of its own trips; trips of any route can be assigned to it.
    """
    feature_space = RideSpace(load_exploration_dataset(spark, tables))
    routes_df, centroids = feature_space.busiest_routes()
    return (
        routes_df.join(feature_space.sizes(centroids), "cluster")
        .withColumnRenamed("cluster", "template")
        .select("template", *ROUTE_KEY, "n_rides", "n_member", "n_casual", "size_rank")
    )


def refine_ride_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Refine the top routes' centroids with ten deterministic k-means iterations."""
    feature_space = RideSpace(load_exploration_dataset(spark, tables))
    _, centroids = feature_space.busiest_routes()
    return feature_space.refined_templates(centroids).withColumnRenamed(
        "cluster", "template"
    )


def cluster_feature(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 50 start zones on the training split, and assign a zone to trips in both splits."""
    rides = load_comparison_split(spark, tables).select(
        *EXPLORATION_KEY, *START_COORDINATE_COLUMNS, "split"
    )
    return fit_start_zones(get_train_rows(rides)).transform(rides)
