"""Train duration models with the start zone as an extra categorical feature and save the best."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.ml.ensembles import LeafBudgetBoosting
from spokeflow.ml.features import MODEL_INPUTS, ZONED_FEATURES
from spokeflow.ml.linear import Ridge
from spokeflow.ml.stages import save_model
from spokeflow.ml.tuning import Regressor
from spokeflow.ml.zones import fit_start_zones
from spokeflow.operators.datasets import (
    EXPLORATION_KEY,
    build_comparison_dataset,
    filter_complete_rides,
)
from spokeflow.operators.residuals import rmse_log, rmse_minutes, rmse_seconds
from spokeflow.operators.sampling import DEFAULT_SEED, get_holdout_rows, get_train_rows
from spokeflow.sources.paths import fail_if_exists
from spokeflow.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

REGRESSORS = {
    "ridge": Ridge(alpha=1.0, features=ZONED_FEATURES),
    "boosted": LeafBudgetBoosting(n_trees=150, max_leaves=31, features=ZONED_FEATURES),
}


class ZoneTrainingResult(NamedTuple):
    """Rides with ``<name>_prediction`` columns, holdout errors by model, and the best model's name."""

    scored: DataFrame
    errors: dict[str, tuple[float | None, float | None, float | None]]
    winner: str


def train_with_zones(
    rides: DataFrame,
    stations: DataFrame,
    model_path: str,
    regressors: Mapping[str, Regressor] = REGRESSORS,
    n_zones: int = 50,
    seed: int = DEFAULT_SEED,
) -> ZoneTrainingResult:
    """Fit zones and models on the comparison training set and save the best by holdout RMSE.

    The saved pipeline includes zone assignment, so it takes the same input as the other models.
    """
    spark = rides.sparkSession
    fail_if_exists(spark, model_path)
    split_df = build_comparison_dataset(rides, stations, seed=seed)
    zone_model = fit_start_zones(get_train_rows(split_df), k=n_zones, seed=seed)
    input_df = filter_complete_rides(split_df).select(
        *EXPLORATION_KEY, "label", "split", *MODEL_INPUTS
    )
    zoned_df = materialize(zone_model.transform(input_df), "zoned-rides")
    fit_tasks = [
        partial(regressor.fit, get_train_rows(zoned_df))
        for regressor in regressors.values()
    ]
    models = dict(zip(regressors, run_concurrently(spark, fit_tasks), strict=True))

    scored, errors = zoned_df, {}
    for name, model in models.items():
        prediction_col = col("prediction").alias(f"{name}_prediction")
        scored = model.transform(scored).select(*scored.columns, prediction_col)
    scored = materialize(scored, "zone-predictions")
    for name in models:
        holdout_df = get_holdout_rows(scored).withColumnRenamed(
            f"{name}_prediction", "prediction"
        )
        errors[name] = tuple(
            holdout_df.agg(rmse_log(), rmse_seconds(), rmse_minutes()).first()
        )
        log.info(
            "%s: holdout RMSE %s in log units, %s seconds, %s minutes",
            name,
            *errors[name],
        )

    best_name = min(models, key=lambda name: errors[name][0] or 0)
    log.info("the best model is %s", best_name)
    save_model(
        spark, PipelineModel([zone_model, *models[best_name].stages]), model_path
    )
    return ZoneTrainingResult(scored, errors, best_name)
