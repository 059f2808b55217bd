"""Training job for tree ensembles: tune on the training set and evaluate on the holdout set."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spokeflow.ml.ensembles import DepthwiseBoosting, Forest
from spokeflow.ml.features import MODEL_INPUTS
from spokeflow.ml.stages import save_model
from spokeflow.ml.tuning import Regressor, Search, build_param_grid, search
from spokeflow.operators.cleaning import CleaningRules
from spokeflow.operators.datasets import (
    TRAINING_KEY,
    training_rides,
    filter_complete_rides,
)
from spokeflow.operators.residuals import compute_rmse
from spokeflow.operators.sampling import (
    DEFAULT_SEED,
    get_holdout_rows,
    assign_random_folds,
    random_split,
    get_train_rows,
)
from spokeflow.sources.paths import fail_if_exists
from spokeflow.sources.tables import read_rides_and_stations
from spokeflow.workspace import materialize

log = logging.getLogger(__name__)

FOREST_GRID = build_param_grid(Forest(n_trees=50), max_depth=(3, 5))
BOOSTING_GRID = build_param_grid(
    DepthwiseBoosting(), max_depth=(3, 5, 7), n_trees=(20, 35)
)
MAX_ONE_HOUR_RULES = CleaningRules(max_seconds=3600)


class TuningResult(NamedTuple):
    """The search result, all rides with their ``split`` and prediction, and the holdout RMSE."""

    search: Search
    scored: DataFrame
    holdout_rmse: float | None


def run(
    spark: SparkSession,
    model_name: str,
    input_dir: str,
    output_dir: str,
    candidates: Sequence[Regressor],
) -> TuningResult:
    """Tune on the tables in ``input_dir`` and save the best model to ``output_dir/model_name``."""
    fail_if_exists(spark, f"{output_dir}/{model_name}")
    result = tune(*read_rides_and_stations(spark, input_dir), candidates)
    save_model(spark, result.search.model, f"{output_dir}/{model_name}")
    return result


def tune(
    rides: DataFrame,
    stations: DataFrame,
    candidates: Sequence[Regressor],
    n_folds: int = 3,
    rules: CleaningRules = MAX_ONE_HOUR_RULES,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Cross-validate ``candidates`` on 70% of the rides, refit the best, and score all rides."""
    prepared = filter_complete_rides(training_rides(rides, stations, rules))
    input_df = materialize(
        prepared.select(*TRAINING_KEY, "label", *MODEL_INPUTS), "tree-input"
    )
    split_df = random_split(input_df, ["ride_id"], seed=seed)
    result = search(
        candidates,
        assign_random_folds(get_train_rows(split_df), ["ride_id"], n_folds, seed),
        n_folds,
    )
    scored = result.model.transform(split_df).select(*split_df.columns, "prediction")
    holdout_rmse = compute_rmse(get_holdout_rows(scored))
    log.info("holdout RMSE %s", holdout_rmse)
    return TuningResult(result, scored, holdout_rmse)
