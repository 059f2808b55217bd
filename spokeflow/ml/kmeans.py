"""K-means over numeric columns. Centres are small arrays with one row per cluster."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf

from spokeflow.ml.batch_sums import as_matrix, sum_batches
from spokeflow.operators.sampling import DEFAULT_SEED
from spokeflow.workspace import (
    cached,
    checkpoint,
    is_underpartitioned,
    repartition_round_robin,
    with_bounded_partitions,
)

# Keeps the point-to-centre distance matrix within a core's cache.
_POINT_BATCH_SIZE = 512

# Well above a matrix product's rounding error, relative to the squared norms involved.
_ROUNDING_TOLERANCE = 1e-12

# Checking this many rows per centre is nearly always enough to find over ``k`` distinct points.
_SAMPLE_ROWS_PER_CENTRE = 100

# Scans are partitioned by file size, but a point is many times larger as a cached vector.
_POINTS_PER_TASK = 500_000


class LloydStep(NamedTuple):
    """One iteration's input centres, cluster sizes, mean squared distance and updated centres."""

    centres: np.ndarray
    sizes: np.ndarray
    cost: float
    moved: np.ndarray


def fit_centres(
    points: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int = DEFAULT_SEED,
    restarts: int = 1,
    max_iter: int = 20,
) -> np.ndarray:
    """Fit up to ``k`` centres to all points, keeping the best of ``restarts`` MLlib runs.

    Duplicates are not merged into weighted points, since MLlib's initialisation ignores weights.
    """
    features = points.select(*columns)
    if features.limit(_SAMPLE_ROWS_PER_CENTRE * k).distinct().count() <= k:
        distinct_points = features.distinct().take(k + 1)
        if len(distinct_points) <= k:
            return np.array(sorted(distinct_points), float).reshape(-1, len(columns))
    partitioned = with_bounded_partitions(
        (
            repartition_round_robin(features)
            if is_underpartitioned(features)
            else features
        ),
        _POINTS_PER_TASK,
    )
    vectors = checkpoint(
        partitioned.select(array_to_vector(array(*columns)).alias("features"))
    )
    models = (
        KMeans(k=k, seed=seed + run, maxIter=max_iter).fit(vectors)
        for run in range(restarts)
    )
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def refine_centres(
    points: DataFrame, columns: Sequence[str], centres: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``n_steps`` Lloyd iterations from the given centres.

    MLlib's estimator does not accept initial centres. The centre of an empty cluster is left
    unchanged. Returns the centres and the cluster sizes from the last iteration.
    """
    sizes = np.zeros(len(centres), np.int64)
    with cached(aggregate_duplicate_points(points, columns)) as weighted_points:
        for _ in range(n_steps):
            (step,) = kmeans_steps(weighted_points, [centres])
            centres, sizes = step.moved, step.sizes
    return centres, sizes


def aggregate_duplicate_points(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate points, adding a ``count``. Duplicates are common as there are few stations."""
    return checkpoint(points.groupBy(*columns).count())


def kmeans_steps(weighted: DataFrame, starts: Sequence[np.ndarray]) -> list[LloydStep]:
    """Run one Lloyd iteration for each of several equal-sized sets of centres in a single pass."""
    n_centres, n_dims = starts[0].shape
    summaries = [partial(_compute_cluster_totals, centres) for centres in starts]
    totals = sum_batches(weighted, _unpack, summaries, (n_centres, n_dims + 2))

    def build_step(centres: np.ndarray, stats: np.ndarray) -> LloydStep:
        sums = stats[:, :n_dims]
        sizes = stats[:, n_dims : n_dims + 1]
        squared_errors = stats[:, -1]
        updated_centres = np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)
        cost = float(squared_errors.sum() / max(sizes.sum(), 1))
        return LloydStep(centres, sizes.ravel().astype(np.int64), cost, updated_centres)

    return list(map(build_step, starts, totals))


def with_nearest_centre(
    rows: DataFrame, columns: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's index as ``cluster``, and the ``squared_distance`` to it.

    Ties go to the lowest index. Both columns are null for rows with a missing coordinate.
    """
    if not len(centres):
        return rows.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS squared_distance"
        )

    @arrow_udf("cluster int, squared_distance double")
    def assign_cluster(*coordinates: pa.Array) -> pa.Array:
        cluster, distance = _nearest(as_matrix(coordinates), centres)
        fields = [cluster.astype(np.int32), distance]
        null_mask = pa.array(np.isnan(distance))
        return pa.StructArray.from_arrays(
            fields, ["cluster", "squared_distance"], mask=null_mask
        )

    return rows.withColumn("_nearest", assign_cluster(*columns)).select(
        *rows.columns, "_nearest.*"
    )


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest centres by matrix product, computing distances directly for near ties."""
    squared_norms = np.square(centres).sum(axis=1)
    augmented_centres = np.vstack([-2 * centres.T, squared_norms])
    augmented_points = np.column_stack([points, np.ones(len(points))])
    cluster = np.empty(len(points), np.intp)
    margin = np.empty(len(points))
    for start in range(0, len(points), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        scores = augmented_points[batch] @ augmented_centres
        flat_scores = scores.ravel()
        offsets = np.arange(0, scores.size, len(centres))
        cluster[batch] = scores.argmin(axis=1)
        best_indices = offsets + cluster[batch]
        best_scores, flat_scores[best_indices] = flat_scores[best_indices], np.inf
        margin[batch] = flat_scores[offsets + scores.argmin(axis=1)] - best_scores

    near_ties = np.flatnonzero(
        ~(
            margin
            > _ROUNDING_TOLERANCE
            * (np.square(points).sum(axis=1) + squared_norms.max())
        )
    )
    for start in range(0, len(near_ties), _POINT_BATCH_SIZE):
        batch = near_ties[start : start + _POINT_BATCH_SIZE]
        cluster[batch] = _squared_distances(
            points[batch].T[:, :, None], centres.T
        ).argmin(axis=1)
    return cluster, _squared_distances(points.T, centres.T.take(cluster, axis=1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between arrays whose first axis holds the coordinates."""
    return sum(np.square(x - y) for x, y in zip(left, right, strict=True))


def _unpack(rows: pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows.columns)


def _compute_cluster_totals(centres: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Return each cluster's coordinate sums, point count and sum of squared distances."""
    points, counts = weighted[:, :-1], weighted[:, -1]
    cluster, distance = _nearest(points, centres)
    point_stats = [*(points.T * counts), counts, counts * distance]
    return np.column_stack(
        [np.bincount(cluster, stat, len(centres)) for stat in point_stats]
    )
