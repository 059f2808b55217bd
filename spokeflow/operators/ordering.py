"""Distributed row numbering and lag that avoid moving a whole series to a single partition."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
)

from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import checkpoint, get_shuffle_partition_count

# Windows run over blocks of at most 2 ** 16 consecutive positions.
_BLOCK_BITS = 16

# There is one range per shuffle partition, plus one for each series boundary inside a partition.
_MAX_RANGE_PARTITIONS = 1_000_000


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a leading 1-based ``rank`` column.

    Each task emits only its local top ``n``, and only the final ``n`` are ranked in one partition.
    """
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(rank), "*"
    )


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], series: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based ``position`` in sort order and the ``length`` of its series.

    Rows are range partitioned, numbered within each partition and offset by the sizes of the
    preceding partitions. ``order_by`` should end in a unique key, so that tied values can span
    multiple partitions. ``series`` columns identify a few long sequences, such as one per model.
    """
    keys = [*series, *order_by]
    # A fixed partition count keeps row counts balanced. Adaptive coalescing uses compressed size
    # and would merge a run of equal values back into one task.
    sorted_df = df.repartitionByRange(
        get_shuffle_partition_count(df), *keys
    ).sortWithinPartitions(*keys)
    # Checkpoint so the sampled partition bounds and row IDs are stable across later reads.
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    offsets = Lookup(
        _compute_partition_offsets(indexed_df, series), [*series, "_slice"]
    )
    return (
        offsets.attach(indexed_df)
        .withColumn("position", col("_serial") + col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def _compute_partition_offsets(
    indexed_df: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Compute row ID offsets on the driver, collecting one row per series and partition."""
    sizes = indexed_df.groupBy(*series, "_slice").agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )
    partition_stats = sizes.limit(_MAX_RANGE_PARTITIONS + 1).toArrow().sort_by("_slice")
    if partition_stats.num_rows > _MAX_RANGE_PARTITIONS:
        raise ValueError(
            "too many series; short sequences are better numbered by a window"
        )
    stats_pdf = partition_stats.to_pandas().assign(_all=True)
    sizes_by_series = stats_pdf.groupby(["_all", *series], dropna=False)["_size"]
    offsets = sizes_by_series.cumsum() - stats_pdf["_size"] - stats_pdf["_first"]
    return indexed_df.sparkSession.createDataFrame(
        partition_stats.select([*series, "_slice"])
        .append_column("_shift", pa.array(offsets))
        .append_column("length", pa.array(sizes_by_series.transform("sum")))
    )


def with_lag(
    df: DataFrame, value: str, output_col: str, series: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: the ``value`` at the previous ``position``, null at a series' start.

    The lag is computed within blocks of positions; each block's last row is copied to the next.
    """
    row_block = shiftright("position", _BLOCK_BITS)
    next_row_block = shiftright(col("position") + 1, _BLOCK_BITS)
    block_window = Window.partitionBy(*series, "_block").orderBy("position")
    return (
        df.withColumn("_block", explode(sequence(row_block, next_row_block)))
        .withColumn(output_col, lag(value).over(block_window))
        .where(col("_block") == row_block)
        .drop("_block")
    )


def get_first_n_per_group(
    df: DataFrame, group_col: str, order_col: str, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_col``, with a 1-based ``row_no``.

    ``order_col`` holds integers that are unique within a group but may have gaps, like line
    numbers. Rows are counted per block of these values first, so blocks past the limit are never
    shuffled and a large group is numbered across many tasks.
    """
    blocked_df = df.withColumn("_block", shiftright(order_col, _BLOCK_BITS))
    cumulative_window = Window.partitionBy(group_col).orderBy("_block")
    rows_before = F.sum("count").over(cumulative_window) - col("count")
    block_offsets = (
        blocked_df.groupBy(group_col, "_block")
        .count()
        .select(group_col, "_block", rows_before.alias("_before"))
        .where(col("_before") < n)
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(order_col)
    return (
        Lookup(block_offsets, [group_col, "_block"])
        .attach(blocked_df)
        .withColumn("row_no", col("_before") + row_number().over(block_window))
        .where(col("row_no") <= n)
        .drop("_block", "_before")
    )
