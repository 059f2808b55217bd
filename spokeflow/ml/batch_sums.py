"""Array-valued sums over a DataFrame that let multiple model fits share a single pass."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Sparse(NamedTuple):
    """A sparse array of ``values`` at the flat indices ``places``. Duplicate entries are summed."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, arrays: Sequence["Sparse"]) -> "Sparse":
        """Sum sparse arrays into one with unique indices."""
        indices, values = map(np.concatenate, zip(*arrays, strict=True))
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        return cls(unique_indices, np.bincount(inverse, values).astype(float))


def sum_sparse[B](
    df: DataFrame,
    unpack: Callable[[pa.RecordBatch], B],
    summaries: Sequence[Callable[[B], Sparse]],
) -> list[Sparse]:
    """Sum each summary over all record batches in a single pass.

    Each task unpacks its batches once and pre-aggregates their summaries. Spark then adds the
    partial sums by index, so the collected result does not grow with the number of rows or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [Sparse(np.empty(0, np.int64), np.empty(0))] * len(summaries)
        for batch in map(unpack, batches):
            for summary_id, summary in enumerate(summaries):
                totals[summary_id] = Sparse.total([totals[summary_id], summary(batch)])
        for summary_id, (indices, values) in enumerate(totals):
            columns = {
                "summary": np.full(len(indices), summary_id),
                "place": indices,
                "value": values,
            }
            yield pa.record_batch(columns)

    if not summaries:
        return []
    partial_sums = df.mapInArrow(
        sum_partition, "summary bigint, place bigint, value double"
    )
    summed = (
        partial_sums.groupBy("summary", "place")
        .sum("value")
        .toArrow()
        .sort_by("summary")
    )
    summary_ids, indices, values = (column.to_numpy() for column in summed.columns)
    bounds = np.searchsorted(summary_ids, range(len(summaries) + 1))
    return [
        Sparse(indices[start:end], values[start:end]) for start, end in pairwise(bounds)
    ]


def sum_batches[B](
    df: DataFrame,
    unpack: Callable[[pa.RecordBatch], B],
    summaries: Sequence[Callable[[B], np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``sum_sparse`` to summaries that return small, dense arrays of the given shape."""
    result = np.zeros((len(summaries), *shape))
    totals = sum_sparse(
        df, unpack, [partial(_compute_sparse_summary, summary) for summary in summaries]
    )
    for dense_total, (indices, values) in zip(result, totals, strict=True):
        dense_total.flat[indices] = values
    return result


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric Arrow columns into a matrix of doubles, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    ).T


def _compute_sparse_summary[B](summary: Callable[[B], np.ndarray], batch: B) -> Sparse:
    values = summary(batch).ravel()
    return Sparse(np.flatnonzero(values), values[values != 0])
