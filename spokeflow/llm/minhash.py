"""MinHash signatures for shingle sets and LSH band count selection."""

import math

import numpy as np

from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import mix64

# Keeps the matrix of permuted shingles small enough to fit in a CPU core's cache.
_HASH_BATCH_SIZE = 2**17


def compute_minhash_signatures(sets: Ragged, n_hashes: int) -> np.ndarray:
    """Return one row of 32-bit MinHash values per set, with zeros for empty sets.

    Two rows match at a given position with probability equal to the sets' Jaccard similarity.
    Each minimum is rehashed so that its leading bits can be used as a fingerprint.
    """
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = sets.values.astype(np.uint32) | 1
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.offsets[non_empty]
    minima = np.empty((n_hashes, len(non_empty)), np.uint32)
    batch_size = max(_HASH_BATCH_SIZE // max(len(values), 1), 1)
    for batch_start in range(0, n_hashes, batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        np.minimum.reduceat(
            multipliers[batch, None] * values, starts, axis=1, out=minima[batch]
        )
    signatures = np.zeros((sets.n_rows, n_hashes), np.uint32)
    signatures[non_empty] = minima.T * multipliers
    return signatures


def min_bands_required(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the minimum band count that meets ``miss_probability`` at the given similarity."""
    if not (0 < similarity <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "a similarity must lie in (0, 1] and a miss probability in (0, 1)"
        )
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )
