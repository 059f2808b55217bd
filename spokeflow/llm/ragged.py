"""Ragged arrays stored as flat values and offsets, for vectorised processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.r_[0, np.cumsum(sizes, dtype=np.int64)])

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read a binary or string column as rows of ``dtype``. The column must have no nulls."""
        array = _combine_chunks(column.cast(pa.large_binary()))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        array = _combine_chunks(column)
        return cls.of_sizes(
            array.flatten().to_numpy(), array.value_lengths().to_numpy()
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Integers wrap around on overflow."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.offsets]
        )

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Encode each row as a binary value, which Spark transfers much faster than an array."""
        bounds = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, bounds, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), self.n_rows, buffers)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for each ``i``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding ``budget`` by at most its last row."""
    slice_ids = (np.cumsum(sizes) - sizes) // budget
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
