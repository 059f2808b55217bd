"""Evaluate many random k-means initialisations in a single pass and refine only the best.

Each restart uses k-means++ (Arthur and Vassilvitskii, 2007) on one shared coreset of bounded size.
The coreset oversamples duplicated and distant points and reweights them to correct the bias
(Bachem, Lucic and Krause, "Scalable k-means clustering via lightweight coresets", 2018). Cluster
sizes, costs and the refinement use all points.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from spokeflow.functions.draws import uniform
from spokeflow.ml.batch_sums import as_matrix
from spokeflow.ml.kmeans import LloydStep, kmeans_steps, aggregate_duplicate_points
from spokeflow.operators.sampling import DEFAULT_SEED
from spokeflow.workspace import cached, is_underpartitioned, repartition_round_robin

_SAMPLE_POINTS_PER_CENTRE = 40

# Refinement stops when another iteration would lower the cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.003


class RestartResults(NamedTuple):
    """The result of each restart for ``k`` centres. ``best`` indexes the one that was refined."""

    k: int
    tries: list[LloydStep]
    best: int


def search_restarts(
    points: DataFrame,
    columns: Sequence[str],
    counts: Sequence[int],
    restarts: int,
    seed: int = DEFAULT_SEED,
) -> list[RestartResults]:
    """Cluster standardised points for each k in ``counts``. Empty input returns an empty list."""
    if restarts < 1 or min(counts) < 1:
        raise ValueError("cluster counts and the number of restarts must be at least 1")
    weighted = aggregate_duplicate_points(points, columns)
    coreset, weights = _sample_points(
        weighted, columns, _SAMPLE_POINTS_PER_CENTRE * max(counts), seed
    )
    if not len(coreset):
        return []
    with cached(
        repartition_round_robin(weighted) if is_underpartitioned(weighted) else weighted
    ) as cached_points:
        run_iteration = partial(kmeans_steps, cached_points)
        results = []
        for k in counts:
            rngs = (
                np.random.default_rng([seed, k, restart]) for restart in range(restarts)
            )
            trials = run_iteration(
                [_init_kmeans_plus_plus(coreset, weights, k, rng) for rng in rngs]
            )
            best = min(range(restarts), key=lambda restart: trials[restart].cost)
            while True:
                (next_step,) = run_iteration([trials[best].moved])
                if next_step.cost >= (1 - _CONVERGENCE_TOLERANCE) * trials[best].cost:
                    break
                trials[best] = next_step
            results.append(RestartResults(k, trials, best))
        return results


def _sample_points(
    weighted: DataFrame, columns: Sequence[str], size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``size`` points by priority sampling and return them with their weights."""
    importance = col("count") * (
        1 + sum(col(name) ** 2 for name in columns) / len(columns)
    )
    priority = importance / (1 - uniform(columns, "pool", seed))
    ranked = weighted.select(*columns, "count", importance, priority.alias("priority"))
    candidates = as_matrix(
        ranked.orderBy(desc("priority")).limit(size + 1).toArrow().columns
    )
    threshold = candidates[size, -1] if len(candidates) > size else 0
    count = candidates[:size, -3]
    importance = candidates[:size, -2]
    return candidates[:size, :-3], count * np.maximum(threshold / importance, 1)


def _init_kmeans_plus_plus(
    coreset: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres in proportion to weighted squared distance from the nearest chosen centre."""
    centres = []
    sampling_weights = weights
    min_squared_distances = np.inf
    for _ in range(min(k, len(coreset))):
        cum_weights = sampling_weights.cumsum()
        centres.append(
            coreset[np.searchsorted(cum_weights, rng.random() * cum_weights[-1])]
        )
        min_squared_distances = np.minimum(
            min_squared_distances, np.square(coreset - centres[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_squared_distances
    return np.array(centres)
