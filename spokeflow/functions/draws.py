"""Deterministic pseudorandom values computed by hashing a row's key.

``rand()`` depends on partitioning, so task retries or repartitioned input can change its output.
Hashing the key avoids this. The salt is included in the hash so that sampling, splitting and fold
assignment are independent even when they share a seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def random_bits(
    key_cols: Sequence[str], salt: str, seed: int, n_bits: int = 63
) -> Column:
    """Return a uniformly distributed integer in ``[0, 2 ** n_bits)``."""
    # xxhash64 skips nulls, so add flags to distinguish (1, null) from (null, 1).
    null_flags = [isnull(col_name) for col_name in key_cols]
    digest = xxhash64(lit(f"{salt}:{seed}"), *key_cols, *null_flags)
    return shiftrightunsigned(digest, 64 - n_bits)


def uniform(key_cols: Sequence[str], salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_bits(key_cols, salt, seed, 53) / float(2**53)
