"""Exact and approximate quantiles per group, and box plot statistics derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    log1p,
    percentile_approx,
    signum,
    struct,
    when,
)

from spokeflow.functions.measures import finite_or_null, is_finite
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.reshape import unpivot_structs
from spokeflow.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

# Values in the same bucket are within about 0.1% of each other.
_BUCKETS_PER_LOG_UNIT = 1024


def compute_exact_quantiles(
    counts_df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from each value's ``count``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. To avoid
    that, this aggregates values into narrow buckets and sorts only those containing a target rank.
    ``counts_df`` is read twice, so it should be checkpointed.
    """
    value = col(value_col).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    values_df = counts_df.where(is_finite(value)).select(
        *by, bucket.alias("_band"), value.alias("_value"), "count"
    )
    ranks = {name: (col("_total") - 1) * p for name, p in probabilities.items()}
    target_ranks = array(
        *[round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)]
    )

    def contains_rank(rank: Column) -> Column:
        return (col("_before") <= rank) & (rank < col("_before") + col("count"))

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(rank)), col("_value")))
            for round_fn in (floor, ceil)
        )
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    group_window = Window.partitionBy(*by)
    buckets_df = (
        values_df.groupBy(*by, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_before", F.sum("count").over(group_window.orderBy("_band")) - col("count")
        )
        .withColumn("_total", F.sum("count").over(group_window))
        .where(exists(target_ranks, contains_rank))
        .drop("count")
    )
    bucket_window = Window.partitionBy(*by, "_band").orderBy("_value")
    return (
        Lookup(buckets_df, [*by, "_band"])
        .attach(values_df)
        .withColumn(
            "_before",
            col("_before") + F.sum("count").over(bucket_window) - col("count"),
        )
        .groupBy(*by)
        .agg(*[interpolate(rank).alias(name) for name, rank in ranks.items()])
    )


def compute_box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the row count, exact quartiles, whiskers and outlier count for each group.

    A whisker is the most extreme value that still lies within the Tukey fences.
    """
    counts_df = _value_counts(df, value_col, by)
    is_inlier = col(value_col).between(col("fence_low"), col("fence_high"))
    return (
        _compute_fences(counts_df, value_col, by)
        .attach(counts_df)
        .groupBy(*by)
        .agg(
            F.sum("count").alias("n_rows"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("n_outliers"),
        )
    )


def find_box_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return rows outside their group's Tukey fences, with the ``side`` and ``fence`` crossed."""
    too_low = col(value_col) < col("fence_low")
    too_high = col(value_col) > col("fence_high")
    return (
        _compute_fences(_value_counts(df, value_col, by), value_col, by)
        .attach(_filter_finite(df, value_col))
        .where(too_low | too_high)
        .select(
            *df.columns,
            when(too_low, "low").otherwise("high").alias("side"),
            when(too_low, col("fence_low")).otherwise(col("fence_high")).alias("fence"),
        )
    )


def approx_box_stats(
    df: DataFrame,
    measure_cols: Sequence[str],
    by: Sequence[str],
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate quartiles per group and ``measure`` in a single pass.

    ``rank_error`` bounds the relative rank error. The count, minimum and maximum are exact.
    """

    def build_stats_struct(measure_col: str) -> Column:
        value = finite_or_null(measure_col)
        approx_quartiles = percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return struct(
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max(value).alias("max_value"),
        ).alias(measure_col)

    stats_df = df.groupBy(*by).agg(*map(build_stats_struct, measure_cols))
    return unpivot_structs(stats_df, "measure", measure_cols, keep=by).where(
        col("n_values") > 0
    )


def _filter_finite(df: DataFrame, value_col: str) -> DataFrame:
    return df.where(is_finite(col(value_col).cast("double")))


def _value_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return checkpoint(_filter_finite(df, value_col).groupBy(*by, value_col).count())


def _compute_fences(counts_df: DataFrame, value_col: str, by: Sequence[str]) -> Lookup:
    margin = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    fences = {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    return Lookup(
        compute_exact_quantiles(counts_df, value_col, by, QUARTILES).withColumns(
            fences
        ),
        by,
    )
