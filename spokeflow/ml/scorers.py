"""Metrics for scoring held-out predictions during hyperparameter search."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide, var_pop, when

from spokeflow.operators import residuals


@dataclass(frozen=True)
class Scorer:
    """A metric whose ``measure`` aggregates the ``label`` and ``prediction`` columns over a fold.

    Mean scores within ``tie`` of each other count as tied, and the earlier candidate is selected.
    """

    name: str
    measure: Callable[[], Column]
    higher_wins: bool = False
    tie: float = 1e-9


def _r_squared() -> Column:
    unexplained_fraction = try_divide(avg(residuals.residual() ** 2), var_pop("label"))
    return when(F.min("label") < F.max("label"), 1 - unexplained_fraction).otherwise(
        0.0
    )


RMSE = Scorer("rmse", residuals.rmse_log)
RMSE_SECONDS = Scorer("rmse_seconds", residuals.rmse_seconds, tie=1e-6)
R_SQUARED = Scorer("r2", _r_squared, higher_wins=True, tie=1e-6)
