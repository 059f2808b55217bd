"""Error metrics for a duration model, and the data for its four residual plots.

The functions take predictions, with ``label`` and ``prediction`` in log units. Where accepted,
``series_cols`` names the columns that identify which model a row belongs to.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    get,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from spokeflow.functions.literals import array_literal
from spokeflow.functions.measures import SECONDS_PER_MINUTE, log_duration_to_seconds
from spokeflow.functions.normal import with_normal_quantile
from spokeflow.operators.histograms import histogram
from spokeflow.operators.lookup import Lookup
from spokeflow.operators.ordering import with_global_position, with_lag

# Residuals within this tolerance differ only by floating-point error.
_ZERO_RANGE_TOLERANCE = 1e-9


def predict_group_mean(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a baseline ``prediction`` equal to the mean label of each row's group."""
    return Lookup(df.groupBy(*by).agg(avg("label").alias("prediction")), by).attach(df)


def residual() -> Column:
    """Return the residual (label minus prediction) in log units."""
    return col("label") - col("prediction")


def rmse_log() -> Column:
    """Return an aggregate expression for the RMSE in log units."""
    return _root_mean_square(residual()).alias("rmse_log")


def rmse_seconds() -> Column:
    """Return an aggregate expression for the RMSE, with label and prediction in seconds."""
    return _root_mean_square(
        log_duration_to_seconds("label") - log_duration_to_seconds("prediction")
    ).alias("rmse_seconds")


def rmse_minutes() -> Column:
    """Return the ``rmse_seconds`` aggregate in minutes, rounded to two decimal places."""
    return F.round(rmse_seconds() / SECONDS_PER_MINUTE, 2).alias("rmse_minutes")


def compute_rmse(predictions_df: DataFrame) -> float | None:
    """Return the RMSE in log units, or ``None`` if the input is empty."""
    return predictions_df.agg(rmse_log()).first().rmse_log


def build_error_report(predictions_df: DataFrame, by: str) -> DataFrame:
    """Compute error metrics per ``by`` value, always with a grand total row where it is null."""
    # An empty rollup has no grand total; a null placeholder row forces one and affects no metric.
    placeholder_df = predictions_df.sparkSession.range(1).select(
        lit(None).cast("double").alias("label")
    )
    return (
        predictions_df.select(by, "label", "prediction")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(by)
        .agg(
            grouping(by).alias("_is_total"),
            count(residual()).alias("n_rows"),
            rmse_log(),
            rmse_seconds(),
            rmse_minutes(),
        )
        .where((col("_is_total") == 1) | isnotnull(by))
        .drop("_is_total")
    )


def compute_residual_histogram(
    predictions_df: DataFrame, series_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Count residuals in equal-width bins."""
    residuals_df = predictions_df.withColumn("residual", residual())
    return histogram(
        residuals_df, "residual", series_cols, n_bins, _ZERO_RANGE_TOLERANCE
    )


def index_by_start_time(
    predictions_df: DataFrame, key: Sequence[str], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Index residuals by start time and ``key`` for ``build_lag_pairs`` and ``build_run_sequence``."""
    residuals_df = predictions_df.select(
        *series_cols, "start_ts", *key, residual().alias("residual")
    )
    indexed_df = with_global_position(residuals_df, ["start_ts", *key], series_cols)
    return indexed_df.select(*series_cols, "position", *key, "residual")


def build_lag_pairs(
    indexed_df: DataFrame, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Pair each residual with the previous one, dropping the first row of each series."""
    lagged_df = with_lag(indexed_df, "residual", "previous_residual", series_cols)
    return lagged_df.where(col("position") > 0)


def build_run_sequence(
    indexed_df: DataFrame, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``trend``, the least-squares fit of residual on position."""
    return _with_regression_line(
        indexed_df, "position", "residual", "trend", series_cols
    )


def build_normal_plot(
    predictions_df: DataFrame, key: Sequence[str], series_cols: Sequence[str] = ()
) -> DataFrame:
    """Build Q-Q plot data: residuals ranked from 1, their normal quantiles and a fitted line.

    The probabilities are Filliben's order statistic medians (Technometrics 17, 1975).
    """
    residuals_df = predictions_df.select(
        *series_cols, *key, residual().alias("residual")
    )
    rank, n = col("position") + 1, col("length")
    max_probability = F.pow(0.5, 1 / n)
    probability = (
        when(rank == n, max_probability)
        .when(rank == 1, 1 - max_probability)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    ranked_df = with_global_position(
        residuals_df, ["residual", *key], series_cols
    ).withColumn("p", probability)
    points_df = with_normal_quantile(ranked_df, "p", "normal_quantile").select(
        *series_cols, rank.alias("position"), "residual", "normal_quantile"
    )
    return _with_regression_line(
        points_df, "residual", "normal_quantile", "fitted_quantile", series_cols
    )


def build_approx_normal_plot(
    predictions_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Approximate the normal Q-Q plot at percentiles 1 to 99 in a single pass, without sorting."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    normal_quantiles = array_literal(
        [NormalDist().inv_cdf(p) for p in probabilities], "double"
    )
    approx_quantiles = percentile_approx(
        residual(), array_literal(probabilities, "double"), round(1 / rank_error)
    )
    return (
        predictions_df.agg(
            count(residual()).alias("n_rows"), approx_quantiles.alias("estimates")
        )
        .select("n_rows", posexplode("estimates").alias("place", "residual"))
        .select(
            (col("place") + 1).alias("percentile"),
            "n_rows",
            "residual",
            get(normal_quantiles, "place").alias("normal_quantile"),
        )
    )


def _root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def _with_regression_line(
    df: DataFrame, x_col: str, y_col: str, output_col: str, series_cols: Sequence[str]
) -> DataFrame:
    """Add the least-squares fit of ``y_col`` on ``x_col``, or null where ``x_col`` is constant."""
    has_variance = F.max(x_col) - F.min(x_col) > _ZERO_RANGE_TOLERANCE
    coefficients_df = df.groupBy(*series_cols).agg(
        when(has_variance, regr_slope(y_col, x_col)).alias("_slope"),
        regr_intercept(y_col, x_col).alias("_intercept"),
    )
    return (
        Lookup(coefficients_df, series_cols)
        .attach(df)
        .withColumn(output_col, col("_intercept") + col("_slope") * col(x_col))
        .drop("_slope", "_intercept")
    )
