"""Join an aggregated lookup table back to its source rows."""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    equal_null,
    lit,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from spokeflow.workspace import checkpoint

# Session config key for the broadcast size threshold, and its default.
MAX_BROADCAST_BYTES = "spark.spokeflow.maxBroadcastBytes"
_DEFAULT_MAX_BYTES = 256 * 1024**2

# Per-row overhead in a join's hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64


class Lookup:
    """A lookup table with one row per key, computed once and then joined to a large table.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side, including
    skewed keys, before finding that the lookup table is tiny. Here the table is checkpointed and
    measured first, and broadcast only if it is small. A larger one uses a shuffle join, where
    adaptive query execution splits skewed partitions.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self.table = checkpoint(table)
        self.key = tuple(key)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table's size, conservatively estimated as JSON, fits the broadcast limit."""
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        (n_bytes,) = self.table.agg(zeroifnull(F.sum(row_bytes))).first()
        limit = self.table.sparkSession.conf.get(
            MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BYTES)
        )
        return n_bytes <= int(limit)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup table's non-key columns to ``df`` using a null-safe join.

        A table without a join key is a global aggregate; its single row is added as literals.
        """
        if not self.key:
            row = self.table.first()
            literals = {
                name: lit(row[name]).cast(dtype) for name, dtype in self.table.dtypes
            }
            return df.withColumns(literals)
        aliases = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in self.key}
        lookup_df = self.table.withColumnsRenamed(aliases)
        conditions = [equal_null(name, alias) for name, alias in aliases.items()]
        joined_df = df.join(
            broadcast(lookup_df) if self.is_small else lookup_df, conditions, how
        )
        return joined_df.drop(*aliases.values())
