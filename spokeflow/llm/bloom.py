"""A Bloom filter of 64-bit hashes, built by Spark and small enough to send to every task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftrightunsigned

_HASHES_PER_CELL, _MAX_CELLS = 2, 2**21

# The three lowest 6-bit groups of a hash select bits within a cell; the rest selects the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


class BloomFilter:
    """Membership test with no false negatives. False positives increase past the 16 MB size cap."""

    def __init__(self, df: DataFrame, hash_col: str):
        n_cells = min(df.count() // _HASHES_PER_CELL + 1, _MAX_CELLS)
        mask = lit(0)
        for shift in _BIT_SHIFTS:
            bit = shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), bit)
            )
        cell = (shiftrightunsigned(hash_col, _CELL_SHIFT) % n_cells).alias("cell")
        cell_bits = df.groupBy(cell).agg(bit_or(mask).alias("bits")).toArrow()
        self._cells = np.zeros(n_cells, np.uint64)
        self._cells[cell_bits["cell"].to_numpy()] = (
            cell_bits["bits"].to_numpy().view(np.uint64)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.zeros_like(hashes)
        for shift in _BIT_SHIFTS:
            mask |= np.uint64(1) << (hashes >> shift & 63)
        return self._cells[(hashes >> _CELL_SHIFT) % len(self._cells)] & mask == mask
