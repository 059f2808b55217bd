"""Pivot index geometry: triangle inequality bounds and top-k search within a cell.

Maximum inner product search reduces to nearest neighbour search by adding one coordinate that
lifts every vector onto a common sphere and is zero for queries (Bachrach et al., RecSys 2014):
``distance^2 = |query|^2 + sphere_radius^2 - 2 * score``. A vector at radius ``r`` from a pivot is
at least ``|d - r|`` away from a query at distance ``d`` from that pivot.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Slack added to the bounds, relative to the norms involved. Far exceeds any rounding error.
_TOLERANCE = 1e-6

_ANNULUS_ROWS = 256
_NO_ID = np.iinfo(np.int64).max


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


@dataclass(frozen=True)
class Pivots:
    """Pivot points in the lifted space. ``sphere`` is the squared radius of the common sphere."""

    points: np.ndarray
    sphere: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_pivots: int, squared_radius: float, n_iter: int = 8
    ) -> "Pivots":
        """Fit pivots with k-means, initialized from the first rows of the sample."""
        lifted = lift_to_sphere(sample, squared_radius)
        pivots = cls(lifted[:n_pivots].copy(), squared_radius)
        for _ in range(n_iter):
            nearest = pivots.distances(lifted).argmin(axis=1)
            for pivot in np.unique(nearest):
                pivots.points[pivot] = lifted[nearest == pivot].mean(axis=0)
        return pivots

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's distance to each pivot. Queries omit their final zero coordinate."""
        products = vectors @ self.points[:, : vectors.shape[1]].T
        squared_distances = (
            _squared_norms(vectors)[:, None]
            + _squared_norms(self.points)
            - 2 * products
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the maximum distance at which a vector can meet each query's minimum score."""
        norm_sums = _squared_norms(queries) + self.sphere
        return np.sqrt(
            np.maximum(norm_sums - 2 * min_scores, 0)
        ) + _TOLERANCE * np.sqrt(norm_sums)


def lift_to_sphere(matrix: np.ndarray, squared_radius: float) -> np.ndarray:
    return np.c_[
        matrix, np.sqrt(np.maximum(squared_radius - _squared_norms(matrix), 0))
    ]


class TopKAccumulator:
    """Tracks the top ``k`` vectors per query, ordered by descending score, then ascending id."""

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, k: int, exclude_own_id: bool
    ):
        self._queries = queries
        self._exclude_own_id = exclude_own_id
        self._floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.full((len(min_scores), k), _NO_ID)
        self.n_products = 0

    def search(self, cell: Vectors, pivot: Pivots) -> None:
        """Search the annulus at each query's radius, then the outer annuli, then the inner ones.

        Annuli are pruned by the query's minimum score, which rises as better matches are found.
        """
        radii = pivot.distances(lift_to_sphere(cell.matrix, pivot.sphere))[:, 0]
        annuli = np.split(
            np.argsort(radii), range(_ANNULUS_ROWS, len(radii), _ANNULUS_ROWS)
        )
        inner, outer = (radii[[rows[end] for rows in annuli]] for end in (0, -1))
        query_radii = pivot.distances(self._queries.matrix)[:, 0]
        start_annulus = np.minimum(np.searchsorted(outer, query_radii), len(annuli) - 1)
        indices = range(len(annuli))
        for compare, order in (
            (np.equal, indices),
            (np.less, indices),
            (np.greater, indices[::-1]),
        ):
            for i in order:
                active = np.flatnonzero(compare(start_annulus, i))
                lower_bound = np.maximum(
                    inner[i] - query_radii[active], query_radii[active] - outer[i]
                )
                in_range = active[
                    lower_bound
                    <= pivot.reach(self._queries.matrix[active], self._floors[active])
                ]
                self._offer(in_range, Vectors(*(column[annuli[i]] for column in cell)))

    def hits(self) -> list[np.ndarray]:
        """Return the query ids, vector ids and scores of all filled top-k slots."""
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        return [
            self._queries.ids[query_idx],
            self.ids[query_idx, rank],
            self.scores[query_idx, rank],
        ]

    def _offer(self, query_idx: np.ndarray, annulus: Vectors) -> None:
        scores = self._queries.matrix[query_idx] @ annulus.matrix.T
        self.n_products += scores.size
        if self._exclude_own_id:
            scores[self._queries.ids[query_idx, None] == annulus.ids] = -np.inf
        k = self.ids.shape[1]
        min_scores = self._floors[query_idx]
        if scores.shape[1] > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k])
        row, column = np.nonzero(scores >= min_scores[:, None])

        changed = query_idx[np.unique(row)]
        merged_queries = np.r_[np.repeat(changed, k), query_idx[row]]
        merged_scores = np.r_[self.scores[changed].ravel(), scores[row, column]]
        merged_ids = np.r_[self.ids[changed].ravel(), annulus.ids[column]]
        order = np.lexsort((merged_ids, -merged_scores, merged_queries))
        top_k = order[
            np.searchsorted(merged_queries[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self._floors[changed] = np.maximum(
            self._floors[changed], merged_scores[top_k[:, -1]]
        )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
