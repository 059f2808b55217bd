"""Candidate window generation for matching texts against known passages."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from spokeflow.llm.ragged import Ragged, concat_ranges, slice_by_budget

# Floating-point tolerance for comparing summed weights.
TOLERANCE = 1e-6

# Windows are batched to bound memory. The minimum cost accounts for their fixed-size signatures.
_SHINGLES_AT_ONCE, _MIN_WINDOW_COST = 2**15, 2**7


class ShingleWindows(NamedTuple):
    """A batch of windows, each with its text index, start word, nominal size and shingle set."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    sets: Ragged


class PassageMatcher:
    """Finds candidate windows for passages, each with its own shingle set and window size.

    Shingle weights default to 1; ``discounted`` overrides them for specific passage shingles.
    """

    def __init__(
        self,
        sets: Ragged,
        window_sizes: np.ndarray,
        discounted: pd.Series | None = None,
    ):
        self.sets, self.window_sizes = sets, window_sizes
        vocab, vocab_idx, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._known = pd.Index(vocab)
        # The last entry is the weight of out-of-vocabulary shingles.
        self._weights = np.ones(len(vocab) + 1)
        if discounted is not None:
            self._weights[np.searchsorted(vocab, discounted.index)] = discounted

        self._sizes, passage_size_idx = np.unique(window_sizes, return_inverse=True)
        shingle_size_idx = passage_size_idx[sets.owners()][np.argsort(vocab_idx)]
        self._sizes_of_shingle = Ragged.of_sizes(shingle_size_idx, counts).distinct()
        self._lightest = np.full(len(self._sizes), np.inf)
        passage_weights = np.bincount(
            sets.owners(), self._weights[vocab_idx], sets.n_rows
        )
        np.minimum.at(
            self._lightest,
            passage_size_idx,
            np.where(sets.sizes, passage_weights, np.inf),
        )

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        return self._weights[self._known.get_indexer(shingles)]

    def windows(
        self, shingles: Ragged, min_containment: float, half_steps: bool
    ) -> Iterator[ShingleWindows]:
        """Yield batches of windows that could contain ``min_containment`` of a passage's weight.

        Each window is considered only for passages with that window size. Windows start at every
        shingle, or at multiples of half their size with ``half_steps``, and are truncated at the
        end of the text. Windows whose known shingles have too little total weight are pruned,
        which causes no false negatives.
        """
        vocab_idx = self._known.get_indexer(shingles.values)
        hits = np.flatnonzero(vocab_idx >= 0)
        if not len(hits):
            return
        # Encode (size index, position) as one sort key, so each window size has its own key range.
        stride = len(vocab_idx) + self._sizes[-1]
        sizes_by_hit = self._sizes_of_shingle.take(vocab_idx[hits])
        hit_keys = np.sort(sizes_by_hit.values * stride + hits[sizes_by_hit.owners()])
        size_idx, position = np.divmod(hit_keys, stride)
        cum_weights = np.cumulative_sum(
            self._weights[vocab_idx[position]], include_initial=True
        )

        def meets_min_weight(hit: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
            """Check whether a window with its first hit at ``offset`` meets the weight threshold."""
            end = np.searchsorted(
                hit_keys, hit_keys[hit] - offset + self._sizes[size_idx[hit]]
            )
            return (
                cum_weights[end] - cum_weights[hit]
                >= min_containment * self._lightest[size_idx[hit]] - TOLERANCE
            )

        hit = np.flatnonzero(meets_min_weight(np.arange(len(hit_keys)), 0))
        n_offsets = np.minimum(
            np.diff(hit_keys, prepend=-stride)[hit], self._sizes[size_idx[hit]]
        )
        hit, offset = np.repeat(hit, n_offsets), concat_ranges(0, n_offsets)
        text_idx = np.searchsorted(shingles.offsets, position[hit], "right") - 1
        start = position[hit] - offset - shingles.offsets[text_idx]
        size = self._sizes[size_idx[hit]]
        is_candidate = (start >= 0) & meets_min_weight(hit, offset)
        if half_steps:
            is_candidate &= start % (size // 2) == 0
        text_idx = text_idx[is_candidate]
        start = start[is_candidate]
        size = size[is_candidate]

        flat_start = shingles.offsets[text_idx] + start
        length = np.minimum(size, shingles.sizes[text_idx] - start)
        for batch in slice_by_budget(
            np.maximum(length, _MIN_WINDOW_COST), _SHINGLES_AT_ONCE
        ):
            window_shingles = Ragged.of_sizes(
                shingles.values[concat_ranges(flat_start[batch], length[batch])],
                length[batch],
            )
            yield ShingleWindows(
                text_idx[batch], start[batch], size[batch], window_shingles.distinct()
            )


class InvertedIndex:
    """Maps each 64-bit key in a matrix to the rows that contain it."""

    def __init__(self, keys: np.ndarray):
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._n_rows = len(keys)
        self._rows = Ragged.of_sizes(
            np.argsort(keys, axis=None) // keys.shape[1], counts
        )

    def pairs(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (probe row, indexed row) pairs that share at least one key."""
        key_idx = self._keys.get_indexer(probes.ravel())
        hits = np.flatnonzero(key_idx >= 0)
        postings = self._rows.take(key_idx[hits])
        probe_rows = hits[postings.owners()] // probes.shape[1]
        return np.divmod(
            np.unique(probe_rows * self._n_rows + postings.values), self._n_rows
        )
