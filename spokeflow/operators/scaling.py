"""Column means and standard deviations, with z-score and unit-variance scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from spokeflow.operators.reshape import unpivot_structs

# A smaller stddev is floating-point noise (e.g. sin(0) vs. sin(pi)); treat the column as constant.
MIN_STDDEV = 1e-14


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], sample: bool = False
) -> DataFrame:
    """Compute each column's count, mean and population or sample (n - 1) standard deviation."""
    stddev_fn = stddev_samp if sample else stddev_pop

    def build_moments_struct(name: str) -> Column:
        # Rounding error in the partial sums would give a constant column a small nonzero stddev.
        is_constant = F.min(name) == F.max(name)
        return struct(
            count(name).alias("n_points"),
            when(is_constant, F.min(name)).otherwise(avg(name)).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_fn(name)).alias("std"),
        ).alias(name)

    return unpivot_structs(
        df.agg(*map(build_moments_struct, columns)), "column_name", columns
    )


@dataclass(frozen=True)
class Scaler:
    """Centres and scales columns using fitted statistics. Constant columns scale to 0."""

    n_rows: int
    centres: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def z_scores(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler that subtracts the mean and divides by the population stddev."""
        return cls._from_moments(compute_column_moments(df, columns))

    @classmethod
    def unit_deviation(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler that divides by the sample stddev without centring, preserving sparsity."""
        moments_df = compute_column_moments(df, columns, sample=True)
        return cls._from_moments(moments_df.withColumn("mean", lit(0.0)))

    @classmethod
    def _from_moments(cls, moments_df: DataFrame) -> Self:
        column_stats = moments_df.fillna(0.0).collect()
        return cls(
            n_rows=max(row.n_points for row in column_stats),
            centres={row.column_name: row.mean for row in column_stats},
            deviations={
                row.column_name: row.std if row.std > MIN_STDDEV else 0.0
                for row in column_stats
            },
        )

    def scaled(self, prefix: str = "") -> dict[str, Column]:
        """Return the scaled column expressions, named with ``prefix``. Nulls are preserved."""
        return {prefix + name: self._scale(name) for name in self.centres}

    def restored(self, prefix: str = "") -> dict[str, Column]:
        """Return expressions that inverse-transform the scaled columns named with ``prefix``."""
        return {
            name: col(prefix + name) * self.deviations[name] + centre
            for name, centre in self.centres.items()
        }

    def _scale(self, name: str) -> Column:
        if not self.deviations[name]:
            return when(isnotnull(name), 0.0)
        return (col(name) - self.centres[name]) / self.deviations[name]


def scaled_indicator_value(n_nonzero: Column, n_rows: int) -> Column:
    """Return the value of a nonzero indicator after scaling by its sample standard deviation.

    The standard deviation depends only on ``n_nonzero`` and ``n_rows``, so the indicator columns
    never need to be materialised.
    """
    frequency = try_divide(n_nonzero, lit(n_rows))
    variance = frequency * (1 - frequency) * (n_rows / max(n_rows - 1, 1))
    return when(variance == 0, 0.0).otherwise(1 / sqrt(variance))
