"""Main training job: tune, evaluate and save a duration model from ride and station CSV files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, equal_null

from spokeflow.ml.features import MODEL_INPUTS
from spokeflow.ml.linear import Glm
from spokeflow.ml.stages import save_model
from spokeflow.ml.tuning import Search, build_param_grid, search
from spokeflow.operators.datasets import training_rides, filter_complete_rides
from spokeflow.operators.residuals import compute_rmse
from spokeflow.operators.sampling import (
    DEFAULT_SEED,
    get_holdout_rows,
    assign_random_folds,
    random_split,
    get_train_rows,
)
from spokeflow.sources.csv_lines import LINE_KEY
from spokeflow.sources.data_folder import parse_and_materialize, read_data_folder
from spokeflow.sources.paths import fail_if_exists
from spokeflow.workspace import create_small_dataframe

log = logging.getLogger(__name__)

GLM_GRID = build_param_grid(
    Glm(), family=("gaussian", "gamma"), reg_param=(0.0, 0.1), max_iter=(40, 50)
)
N_FOLDS = 7
INPUT_COLUMNS = (*LINE_KEY, "duration", "start_ts", "start_station_id", "member_type")

_SCORES_SCHEMA = (
    "search string, family string, reg_param double, max_iter int, n_usable bigint, "
    "cv_rmse double, is_best boolean, holdout_rmse double"
)


@dataclass(frozen=True)
class TrainingResult:
    """Row counts, both grid search results, and the holdout RMSE of the best train-split model."""

    n_rides: int
    n_stations: int
    n_joined: int
    n_usable: int
    on_train: Search
    holdout_rmse: float | None
    on_all: Search

    def scores(self, spark: SparkSession) -> DataFrame:
        """Return one row per grid search (``train`` or ``full``) and hyperparameter combination."""
        records = [
            (
                name,
                trial.candidate.family,
                trial.candidate.reg_param,
                trial.candidate.max_iter,
                self.n_usable,
                trial.cv_score(result.scorer),
                trial is result.best,
                self.holdout_rmse if trial is self.on_train.best else None,
            )
            for name, result in (("train", self.on_train), ("full", self.on_all))
            for trial in result.trials
        ]
        return create_small_dataframe(spark, records, _SCORES_SCHEMA)


def run(
    spark: SparkSession, model_name: str, data_dir: str, models_dir: str
) -> TrainingResult:
    """Train on the ride and station CSVs in ``data_dir`` and save to ``models_dir/model_name``."""
    fail_if_exists(spark, f"{models_dir}/{model_name}")
    lines, stations = read_data_folder(spark, data_dir)
    return train(
        parse_and_materialize(lines, INPUT_COLUMNS),
        stations,
        f"{models_dir}/{model_name}",
    )


def train(
    rides: DataFrame,
    stations: DataFrame,
    model_path: str,
    candidates: Sequence[Glm] = GLM_GRID,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> TrainingResult:
    """Tune and evaluate on a 70/30 split, then retune on all rides and save the best model.

    The first search gives an unbiased holdout error; the second fits the saved model on all data.
    ``rides`` must be typed and contain ``INPUT_COLUMNS``, as in the staging table.
    """
    joined = training_rides(rides, stations)
    usable_rides = assign_random_folds(
        random_split(filter_complete_rides(joined), LINE_KEY, seed=seed),
        LINE_KEY,
        n_folds,
        seed,
    )
    counts = [df.count() for df in (rides, stations, joined, usable_rides)]
    log.info("%d rides and %d stations give %d joined rows, %d of them usable", *counts)

    train_search = search(candidates, get_train_rows(usable_rides), n_folds)
    holdout_rmse = compute_rmse(
        train_search.model.transform(get_holdout_rows(usable_rides))
    )
    log.info("holdout RMSE %s", holdout_rmse)

    full_search = search(candidates, usable_rides, n_folds)
    save_model(rides.sparkSession, full_search.model, model_path)
    _validate_saved_model(full_search.model, model_path, get_holdout_rows(usable_rides))
    return TrainingResult(*counts, train_search, holdout_rmse, full_search)


def _validate_saved_model(model: PipelineModel, path: str, df: DataFrame) -> None:
    expected = model.transform(df).select(
        *MODEL_INPUTS, col("prediction").alias("before")
    )
    comparison = PipelineModel.load(path).transform(expected)
    (n_mismatches,) = comparison.agg(
        count_if(~equal_null("prediction", "before"))
    ).first()
    if n_mismatches:
        raise RuntimeError(
            f"the model saved to {path} does not predict what the fitted one does"
        )
