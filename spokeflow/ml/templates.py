"""Ride templates: cluster centres converted back to degrees and seconds."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from spokeflow.ml.kmeans import fit_centres, refine_centres, with_nearest_centre
from spokeflow.ml.restarts import search_restarts
from spokeflow.operators.cleaning import CASUAL, MEMBER, in_segment
from spokeflow.operators.datasets import COORDINATE_COLUMNS
from spokeflow.operators.ordering import get_top_n
from spokeflow.operators.sampling import DEFAULT_SEED
from spokeflow.operators.scaling import Scaler
from spokeflow.operators.traffic import ROUTE_KEY
from spokeflow.workspace import create_small_dataframe

RIDE_ATTRIBUTES = (*COORDINATE_COLUMNS, "duration")
_Z_PREFIX = "z_"
Z_ATTRIBUTES = tuple(_Z_PREFIX + name for name in RIDE_ATTRIBUTES)
_Z_SCHEMA = ", ".join(f"{name} double" for name in Z_ATTRIBUTES)
_SEARCH_SCHEMA = f"k int, restart int, cluster int, n_rides bigint, {_Z_SCHEMA}, cost double, is_best boolean"


def ride_points(rides: DataFrame) -> DataFrame:
    """Drop rides with a missing value in any of the ``RIDE_ATTRIBUTES``."""
    return rides.dropna(subset=RIDE_ATTRIBUTES)


class RideSpace:
    """A feature space of five z-scores per ride, giving coordinates and duration equal weight.

    All methods accept and return centre arrays in these standardised units.
    """

    def __init__(self, rides: DataFrame):
        complete_rides = ride_points(rides)
        self._scaler = Scaler.z_scores(complete_rides, RIDE_ATTRIBUTES)
        self.points = complete_rides.withColumns(self._scaler.scaled(_Z_PREFIX))

    def fit(
        self, k: int = 100, seed: int = DEFAULT_SEED, restarts: int = 1
    ) -> np.ndarray:
        """Fit k-means and return up to ``k`` centres."""
        return fit_centres(self.points, Z_ATTRIBUTES, k, seed, restarts)

    def search(
        self, k_values: Sequence[int], restarts: int, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return the centres of every random restart for each ``k``, in degrees and seconds.

        ``cost`` is the restart's mean squared distance. Only the ``is_best`` restart is refined.
        """
        records = [
            (k, restart, cluster, size, *centre, run.cost, restart == best)
            for k, runs, best in search_restarts(
                self.points, Z_ATTRIBUTES, k_values, restarts, seed
            )
            for restart, run in enumerate(runs)
            for cluster, (size, centre) in enumerate(
                zip(run.sizes, run.centres, strict=True)
            )
        ]
        scaled_df = create_small_dataframe(
            self.points.sparkSession, records, _SEARCH_SCHEMA
        )
        unscaled_df = scaled_df.withColumns(self._scaler.restored(_Z_PREFIX))
        return unscaled_df.select(
            *scaled_df.columns[:4], *RIDE_ATTRIBUTES, "cost", "is_best"
        )

    def busiest_routes(self, n: int = 100) -> tuple[DataFrame, np.ndarray]:
        """Return the top ``n`` routes by ride count, indexed by ``cluster``, and their centres."""
        means = [avg(name).alias(name) for name in Z_ATTRIBUTES]
        routes = self.points.groupBy(*ROUTE_KEY).agg(
            count("*").alias("n_rides"), *means
        )
        top_routes = routes.orderBy(desc("n_rides"), *ROUTE_KEY).take(n)
        indexed_routes = create_small_dataframe(
            self.points.sparkSession,
            [
                (cluster, *route[: len(ROUTE_KEY)])
                for cluster, route in enumerate(top_routes)
            ],
            "cluster int, start_station_id bigint, end_station_id bigint",
        )
        centres = [[route[name] for name in Z_ATTRIBUTES] for route in top_routes]
        return indexed_routes, np.reshape(centres, (-1, len(Z_ATTRIBUTES)))

    def assign(self, centres: np.ndarray) -> DataFrame:
        """Add each point's nearest ``cluster`` and its ``squared_distance`` to that centre."""
        return with_nearest_centre(self.points, Z_ATTRIBUTES, centres)

    def sizes(self, centres: np.ndarray) -> DataFrame:
        """Count total, member and casual rides per cluster, and rank the clusters by size."""
        rides = self.assign(centres).select(
            "cluster", "member_type", lit(1).alias("ride")
        )
        all_clusters = self._table(centres).select("cluster")
        counts = (
            rides.unionByName(all_clusters, allowMissingColumns=True)
            .groupBy("cluster")
            .agg(
                count("ride").alias("n_rides"),
                count_if(in_segment(MEMBER)).alias("n_member"),
                count_if(in_segment(CASUAL)).alias("n_casual"),
            )
        )
        return get_top_n(
            counts, [desc("n_rides"), "cluster"], len(centres), "size_rank"
        )

    def templates(self, centres: np.ndarray) -> DataFrame:
        """Convert centres to degrees and seconds, adding displacements ``d_lat`` and ``d_lon``."""
        displacement = {
            "d_lat": col("end_lat") - col("start_lat"),
            "d_lon": col("end_lon") - col("start_lon"),
        }
        unscaled_df = self._table(centres).withColumns(self._scaler.restored(_Z_PREFIX))
        return unscaled_df.withColumns(displacement).drop(*Z_ATTRIBUTES)

    def typical_rides(self, centres: np.ndarray) -> DataFrame:
        """Join templates to their cluster sizes and add the total point count."""
        joined_df = self.sizes(centres).join(self.templates(centres), "cluster")
        return joined_df.withColumn("n_points", lit(self._scaler.n_rows).cast("bigint"))

    def refined_templates(self, centres: np.ndarray, n_iter: int = 10) -> DataFrame:
        """Run k-means from the given centres; ``n_rides`` is the last iteration's cluster size."""
        centres, sizes = refine_centres(self.points, Z_ATTRIBUTES, centres, n_iter)
        spark = self.points.sparkSession
        counts = create_small_dataframe(
            spark, enumerate(sizes.tolist()), "cluster int, n_rides bigint"
        )
        return counts.join(self.templates(centres), "cluster")

    def _table(self, centres: np.ndarray) -> DataFrame:
        records = [
            (cluster, *centre) for cluster, centre in enumerate(centres.tolist())
        ]
        return create_small_dataframe(
            self.points.sparkSession, records, f"cluster int, {_Z_SCHEMA}"
        )
