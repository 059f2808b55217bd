"""Test ride clustering against a NumPy reference implementation of k-means."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from spokeflow.ml import kmeans
from spokeflow.ml.kmeans import fit_centres, refine_centres, with_nearest_centre
from spokeflow.ml.restarts import search_restarts
from spokeflow.ml.zones import fit_start_zones
from spokeflow.plans import clustering
from tests import brute_force, odd_tables
from tests.brute_force import squared_distances, z_scores
from tests.comparing import CachedQueryRunner


@pytest.fixture(scope="module")
def commuting(town, tmp_path_factory) -> CachedQueryRunner:
    """Build a skewed dataset: ``town`` rides of 1 to 90 minutes, with 90 of them duplicated 100 times."""
    rides = [row for row in town.raw("rides") if 60 <= (row["duration"] or 0) <= 5400]
    rides += rides[::30][:90] * 100
    folder = odd_tables.write_tables(
        tmp_path_factory.mktemp("commuting"),
        rides=[tuple((row | {"ride_id": n}).values()) for n, row in enumerate(rides)],
        stations=[tuple(row.values()) for row in town.raw("stations")],
    )
    return CachedQueryRunner(town.spark, folder)


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """Record the size of each partition passed to ``KMeans.fit``, with a limit of 250 points per task."""
    partition_sizes, original_fit = [], KMeans.fit

    def fit_spy(estimator, vectors):
        partition_ids = vectors.select(spark_partition_id().alias("part"))
        partition_sizes.extend(
            size for _, size in partition_ids.groupBy("part").count().collect()
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(kmeans, "_POINTS_PER_TASK", 250)
    monkeypatch.setattr(KMeans, "fit", fit_spy)
    return partition_sizes


def compute_route_kmeans_cost(points) -> float:
    centres, _ = brute_force.fit_route_kmeans(points)
    return squared_distances(z_scores(points, points), centres).min(axis=1).mean()


def test_refined_templates_match_ten_reference_iterations(tables):
    points = tables.sql_frame("ride_points")
    templates = tables.result_frame("refine_ride_templates").sort_values("template")
    centres, sizes = brute_force.fit_route_kmeans(points)
    assert list(templates.n_rides) == list(sizes)
    np.testing.assert_allclose(z_scores(templates, points), centres, atol=1e-9)
    np.testing.assert_allclose(templates.d_lon, templates.end_lon - templates.start_lon)


def test_typical_rides_have_correct_cluster_sizes_and_low_cost(tables):
    points = tables.sql_frame("ride_points")
    typical_rides = tables.result_frame("typical_rides").sort_values("size_rank")
    distances = squared_distances(
        z_scores(points, points), z_scores(typical_rides, points)
    )
    assert list(typical_rides.size_rank) == list(range(1, 101)) and set(
        typical_rides.n_points
    ) == {len(points)}
    assert list(typical_rides.n_rides) == list(
        np.bincount(distances.argmin(axis=1), minlength=100)
    )
    assert typical_rides.n_rides.is_monotonic_decreasing
    assert distances.min(axis=1).mean() <= 1.1 * compute_route_kmeans_cost(points)


def test_clusters_converge_with_low_cost(town):
    points = town.sql_frame("ride_points")
    assignments = town.result_frame("cluster_rides")
    scaled = z_scores(points, points)
    cluster_ids = np.unique(assignments.cluster)
    means = np.array(
        [scaled[assignments.cluster == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    assert list(assignments.ride_id) == list(points.ride_id) and set(
        cluster_ids
    ) <= set(range(100))
    assert (
        cluster_ids[squared_distances(scaled, means).argmin(axis=1)]
        == assignments.cluster
    ).mean() >= 0.9
    assert assignments.squared_distance.mean() <= 1.1 * compute_route_kmeans_cost(
        points
    )


def test_cost_stays_low_with_duplicate_rides(commuting):
    points = commuting.sql_frame("ride_points")
    centres = z_scores(commuting.result_frame("typical_rides"), points)
    max_cost = 1.1 * compute_route_kmeans_cost(points)
    assert (
        squared_distances(z_scores(points, points), centres).min(axis=1).mean()
        <= max_cost
    )
    assert commuting.result_frame("cluster_rides").squared_distance.mean() <= max_cost


@pytest.mark.parametrize("name", ["town", "odd", "commuting"])
def test_every_restart_is_scored_and_best_converges(request, name):
    tables = request.getfixturevalue(name)
    points = tables.sql_frame("ride_points")
    trials = tables.result_frame("search_ride_clusters")
    scaled = z_scores(points, points)
    assert (
        len(trials.drop_duplicates(["k", "restart", "cluster"]))
        == len(trials)
        == 100 * 150
    )
    assert list(trials.is_best) == list(
        trials.cost == trials.groupby("k").cost.transform("min")
    )
    assert trials.cost.nunique() == 200
    assert trials.cost.min() <= 1.1 * compute_route_kmeans_cost(points)
    for (k, _), trial in trials[trials.is_best | (trials.restart < 2)].groupby(
        ["k", "restart"]
    ):
        distances = squared_distances(scaled, z_scores(trial, points))
        nearest, cost = distances.argmin(axis=1), distances.min(axis=1).mean()
        assert trial.cost.iloc[0] == pytest.approx(cost) and trial.n_rides.sum() == len(
            scaled
        )
        if trial.is_best.all():
            updated_centres = np.array(
                [
                    scaled[nearest == cluster].mean(axis=0)
                    for cluster in np.unique(nearest)
                ]
            )
            assert list(trial.n_rides) == list(np.bincount(nearest, minlength=k))
            assert (
                squared_distances(scaled, updated_centres).min(axis=1).mean()
                >= 0.99 * cost
            )


def test_restarts_cap_centres_at_distinct_point_count(frame):
    points = frame([(0.0,)] * 50 + [(1.0,), (2.0,)], "x double")
    ((_, trials, _),) = search_restarts(points, ["x"], counts=[5], restarts=3)
    assert [(sorted(trial.sizes), trial.cost) for trial in trials] == [
        ([1, 1, 50], 0)
    ] * 3


def test_zones_are_compact_and_null_only_for_missing_coordinates(tables):
    rides = tables.result_frame("cluster_feature")
    coord_cols = ["start_lat", "start_lon"]
    assert list(rides.split) == list(
        tables.result_frame("model_comparison_dataset").split
    )
    assert list(rides.ride_cluster.isna()) == list(rides[coord_cols].isna().any(axis=1))
    assert set(rides.ride_cluster.dropna()) <= set(map(str, range(50)))
    assert rides.groupby(coord_cols).ride_cluster.nunique().max() == 1

    train = rides[rides.split == "train"].dropna(subset=coord_cols)
    offsets = train[coord_cols] - train.groupby("ride_cluster")[coord_cols].transform(
        "mean"
    )
    assert ((offsets / train[coord_cols].std(ddof=0)) ** 2).sum(axis=1).mean() <= 0.15


def test_zones_are_fitted_on_training_rides_only(frame):
    rides = frame(
        [(0.0, 0.0), (1.0, 1.0), (90.0, 90.0)], "start_lat double, start_lon double"
    )
    rides_with_zones = fit_start_zones(rides.where("start_lat < 2"), k=2).transform(
        rides
    )
    assert [row.ride_cluster for row in rides_with_zones.collect()] == ["0", "1", "1"]


def test_centres_are_weighted_by_duplicate_points(frame):
    points = frame([(0.0,)] * 9 + [(1.0,), (100.0,), (102.0,)], "x double")
    centres = fit_centres(points, ["x"], k=2, restarts=2)
    assert sorted(centres.ravel()) == pytest.approx([0.1, 101.0])


def test_ties_use_lowest_index_and_empty_clusters_keep_their_centres(frame):
    points = frame([(1.0,), (1.0,)], "x double")
    centres = np.array([[0.0], [2.0], [0.0]])
    assert with_nearest_centre(points, ["x"], centres).collect() == [(1.0, 0, 1.0)] * 2
    updated_centres, sizes = refine_centres(points, ["x"], centres, n_steps=1)
    assert list(updated_centres.ravel()) == [1.0, 2.0, 0.0] and list(sizes) == [2, 0, 0]


def test_clustering_fits_all_rides_with_bounded_partition_size(town, task_sizes):
    assignments = clustering.cluster_rides(town.spark, town.folder, k=2)
    assert sum(task_sizes) == assignments.count() and max(task_sizes) <= 250


def test_typical_rides_bounds_partition_size_on_every_restart(town, task_sizes):
    typical_rides = clustering.typical_rides(town.spark, town.folder, k=2, restarts=2)
    assert (
        sum(task_sizes) == 2 * typical_rides.first().n_points and max(task_sizes) <= 250
    )


def test_zone_fitting_bounds_partition_size_on_skewed_input(spark, task_sizes):
    skewed_df = spark.range(0, 4000, 1, 8).where("id < 500 OR id % 100 = 0")
    fit_start_zones(
        skewed_df.selectExpr("double(id % 7) AS start_lat", "double(id) AS start_lon"),
        k=2,
    )
    assert sum(task_sizes) == 535 and max(task_sizes) <= 250


def test_nearest_centres_are_exact_without_all_pairwise_differences(monkeypatch):
    rng = np.random.default_rng(3)
    original_square = np.square
    input_sizes = []
    centres = rng.normal(50, 1, (100, 5))
    midpoints = (centres[:-1] + centres[1:]) / 2
    points = np.vstack([rng.normal(50, 1, (3000, 5)), midpoints, centres])
    expected = sum(
        original_square(points[:, [axis]] - centres[:, axis]) for axis in range(5)
    )
    monkeypatch.setattr(
        np,
        "square",
        lambda values: input_sizes.append(values.size) or original_square(values),
    )
    cluster, distance = kmeans._nearest(points, centres)
    assert list(cluster) == list(expected.argmin(axis=1)) and list(distance) == list(
        expected.min(axis=1)
    )
    assert sum(input_sizes) < 50 * len(points)
