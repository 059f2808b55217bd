"""Sum-of-squares bin packing of document pieces into training sequences.

The algorithm counts open sequences by remaining capacity and places each piece to minimize the sum
of the squared counts (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, JACM 2006). This keeps many
different gap sizes available, so later pieces tend to find an exact fit.

Pieces are hash-partitioned into shards of bounded size. Each shard has the corpus's length
distribution and is packed longest piece first. This wastes about half a sequence per shard.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from spokeflow.workspace import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing each sequence contiguously.

    ``length`` must be between 1 and ``capacity``. All columns are shuffled, so drop the token ids
    if only the packing plan is needed. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Duplicate rows are packed separately, and empty input produces an empty result.
    Sequence ids are not consecutive, and packing is deterministic across task retries.
    """
    input_df = pieces.drop(*_PLACEMENT_COLUMNS)
    # Before packing, sequence_id holds the shard id and offset holds a materialized row id.
    indexed = materialize(
        input_df.withColumn("offset", monotonically_increasing_id()), "pieces"
    )
    n_shards = max(math.ceil(indexed.count() / shard_pieces), 1)
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = indexed.withColumn(
        "sequence_id", pmod(xxhash64("offset"), n_shards).cast("int")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        order = np.lexsort((shard["offset"].to_numpy(), -lengths))
        bins, offsets = np.empty((2, len(shard)), np.int64)
        bins[order], offsets[order] = pack_sum_of_squares(lengths[order], capacity)
        sequence_ids = bins * n_shards + shard["sequence_id"][0].as_py()
        payload = shard.drop_columns(list(_PLACEMENT_COLUMNS))
        return payload.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = StructType(
        [
            *input_df.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    shards = sharded.repartitionById(n_partitions, "sequence_id").groupBy("sequence_id")
    return shards.applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per ``sequence_id``.

    ``doc_ids`` and ``offsets`` record the document boundaries needed to build an attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset within it.

    Ties are broken by best fit. A new bin is opened only if no open bin has room, because opening
    bins to balance the counts only pays off on an unbounded stream.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"the length of a piece must lie between 1 and {capacity}")
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap = defaultdict(list)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = length + np.flatnonzero(gap_counts[length:] > 0)
        if len(gaps):
            old_gap_delta = 1 - 2 * gap_counts[gaps]
            new_gap_delta = np.where(
                gaps > length, 1 + 2 * gap_counts[gaps - length], 0
            )
            gap = int(gaps[np.argmin(old_gap_delta + new_gap_delta)])
            bins[i] = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, bins[i] = capacity, n_bins
            n_bins += 1
        offsets[i] = capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bins[i])
            gap_counts[gap - length] += 1
    return bins, offsets
