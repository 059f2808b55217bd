"""Queries that fit, tune, compare and apply ride duration models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from spokeflow.functions.measures import log_duration_to_seconds
from spokeflow.jobs import backtest, compare, score, train, tune_trees, zone_model
from spokeflow.ml.ensembles import LeafBudgetBoosting, feature_importances
from spokeflow.ml.features import MODEL_INPUTS
from spokeflow.ml.linear import Glm, Lasso, Ridge
from spokeflow.ml.scorers import R_SQUARED, RMSE, RMSE_SECONDS, Scorer
from spokeflow.ml.stages import save_model
from spokeflow.ml.tuning import Regressor, search
from spokeflow.operators.datasets import (
    EXPLORATION_KEY,
    TRAINING_KEY,
    filter_complete_rides,
)
from spokeflow.operators.sampling import assign_random_folds, get_train_rows
from spokeflow.plans.inputs import (
    load_csv_rides_and_stations,
    fit_and_save_linear_model,
    load_comparison_split,
    load_comparison_rides,
    load_training_rides,
)
from spokeflow.sources.tables import read_table, read_rides_and_stations
from spokeflow.workspace import new_scratch_path, create_small_dataframe


def glm_gaussian(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a least-squares model of log duration on the main feature set and score every ride."""
    return _with_predicted_seconds(
        _fit_predict(Glm(), load_training_rides(spark, tables), TRAINING_KEY)
    )


def glm_gamma(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a gamma GLM with an inverse link on the main feature set and score every ride."""
    return _fit_predict(
        Glm(family="gamma"), load_training_rides(spark, tables), TRAINING_KEY
    )


def ridge(spark: SparkSession, tables: str) -> DataFrame:
    """Fit ridge regression on the wide, collinear feature set and score every ride."""
    return _fit_predict(
        Ridge(alpha=1.0), load_comparison_rides(spark, tables), EXPLORATION_KEY
    )


def lasso(spark: SparkSession, tables: str) -> DataFrame:
    """Fit lasso regression on the wide feature set and score every ride."""
    return _fit_predict(
        Lasso(alpha=0.1), load_comparison_rides(spark, tables), EXPLORATION_KEY
    )


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a random forest of 300 shallow trees on the train split, then score train and holdout."""
    return _predict_both_splits(compare.SHALLOW_FOREST, spark, tables)


def boosted_leaf_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 150 boosted trees of at most 31 leaves on the train split and score both splits."""
    regressor = LeafBudgetBoosting(n_trees=150, max_leaves=31)
    return _with_predicted_seconds(_predict_both_splits(regressor, spark, tables))


def top_features(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most important features of a random forest fitted on all rides.

    ``importance`` is the feature's share of the total squared error reduction across tree splits.
    """
    forest = compare.SHALLOW_FOREST
    importances = feature_importances(
        forest.fit(load_comparison_rides(spark, tables)), forest.features
    )
    top_names = sorted(importances, key=lambda name: (-importances[name], name))[:n]
    records = [
        (rank, name, importances[name]) for rank, name in enumerate(top_names, start=1)
    ]
    return create_small_dataframe(
        spark, records, "feature_rank int, feature string, importance double"
    )


def grid_search_cv(spark: SparkSession, tables: str, n_folds: int = 7) -> DataFrame:
    """Cross-validate the lasso penalty on folds assigned by ride ID and report per-fold RMSE.

    Returns one row per penalty and non-empty fold. Ties go to the strongest penalty. The best
    model is refitted on all rides and saved.
    """
    rides = _assign_folds_by_id(spark, tables, n_folds)
    result = search(compare.FAMILIES["lasso"].candidates, rides, n_folds)
    save_model(spark, result.model, new_scratch_path(spark, "lasso"))
    records = [
        (trial.candidate.alpha, *fold_score, trial.cv_score(RMSE), trial is result.best)
        for trial in result.trials
        for fold_score in trial.scores[RMSE]
    ]
    return create_small_dataframe(
        spark,
        records,
        "alpha double, fold int, n_rows bigint, fold_rmse double, cv_rmse double, is_best boolean",
    )


def search_by_scorer(
    spark: SparkSession,
    tables: str,
    scorers: Sequence[Scorer] = (RMSE_SECONDS, R_SQUARED),
    n_folds: int = 7,
) -> DataFrame:
    """Select the best lasso or ridge model for each scorer, reusing the same cross-validation fits.

    Returns one row per scorer, candidate and non-empty fold. Ties go to the first candidate. Each
    scorer's best model is refitted on all rides and saved.
    """
    candidates = [
        *compare.FAMILIES["lasso"].candidates,
        *compare.FAMILIES["ridge"].candidates,
    ]
    result = search(
        candidates, _assign_folds_by_id(spark, tables, n_folds), n_folds, scorers
    )
    records = []
    for scorer in scorers:
        scorer_result = result.by(scorer)
        save_model(spark, scorer_result.model, new_scratch_path(spark, "winner"))
        for trial in result.trials:
            trial_key = (
                scorer.name,
                type(trial.candidate).__name__.lower(),
                trial.candidate.alpha,
            )
            cv_summary = trial.cv_score(scorer), trial is scorer_result.best
            records += [
                (*trial_key, *fold_score, *cv_summary)
                for fold_score in trial.scores[scorer]
            ]
    return create_small_dataframe(
        spark,
        records,
        "scorer string, family string, alpha double, fold int, n_rows bigint, "
        "fold_score double, cv_score double, is_best boolean",
    )


def backtest_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate future error by scoring each year with a model trained on all earlier years.

    Returns one row per year except the first, including the error of a baseline that predicts
    the mean for each member type.
    """
    return backtest.backtest(load_training_rides(spark, tables))


def train_zone_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit ridge and boosted trees with a 50-level start zone feature and score both splits."""
    model_path = new_scratch_path(spark, "zone-model")
    result = zone_model.train_with_zones(
        *read_rides_and_stations(spark, tables), model_path
    )
    return result.scored.drop(*MODEL_INPUTS)


def best_params(spark: SparkSession, tables: str) -> DataFrame:
    """List all parameters of the best model from the main grid search, flagging the tuned ones."""
    rides = assign_random_folds(
        load_training_rides(spark, tables), ["ride_id"], train.N_FOLDS
    )
    records = search(train.GLM_GRID, rides, train.N_FOLDS).parameter_rows()
    return create_small_dataframe(
        spark, records, "name string, value string, searched boolean"
    )


def train_duration_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run the main training job on the CSV files and return the scores of both grid searches.

    The ``train`` search uses 70% of the rides and reports ``holdout_rmse`` for its best model. The
    ``full`` search uses all rides, and its best model is saved.
    """
    rides, stations = load_csv_rides_and_stations(spark, tables, train.INPUT_COLUMNS)
    return train.train(
        rides, stations, new_scratch_path(spark, "duration-model")
    ).scores(spark)


def train_forest_model(spark: SparkSession, tables: str) -> DataFrame:
    """Tune random forest depth on rides of up to an hour and score the train and holdout splits."""
    return _tune_and_predict(
        spark, tables, tune_trees.FOREST_GRID, best_depth="max_depth"
    )


def gradient_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Tune boosted tree depth and count on rides of up to an hour and score both splits."""
    reported_params = {"best_depth": "max_depth", "best_rounds": "n_trees"}
    return _tune_and_predict(spark, tables, tune_trees.BOOSTING_GRID, **reported_params)


def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Tune five model families and compare their errors on the same holdout set.

    Returns one row per family, with the selected penalty or leaf limit as ``best_value``.
    """
    return compare.compare(
        *read_rides_and_stations(spark, tables), new_scratch_path(spark, "comparison")
    )


def score_ride_starts(spark: SparkSession, tables: str) -> DataFrame:
    """Fit, save and reload the linear model, then predict the duration of newly started rides.

    Returns one row per distinct start. ``status`` is ``scored`` on success, otherwise ``no_time``,
    ``no_station`` or ``unseen_member_type``.
    """
    starts, stations = (
        read_table(spark, tables, name) for name in ("ride_starts", "stations")
    )
    model_path = fit_and_save_linear_model(spark, tables)
    return score.score(
        model_path, starts, stations, new_scratch_path(spark, "predictions")
    )


def _assign_folds_by_id(spark: SparkSession, tables: str, n_folds: int) -> DataFrame:
    return load_comparison_rides(spark, tables).withColumn(
        "fold", pmod("ride_id", n_folds)
    )


def _fit_predict(regressor: Regressor, df: DataFrame, key: Sequence[str]) -> DataFrame:
    return regressor.fit(df).transform(df).select(*key, "label", "prediction")


def _predict_both_splits(
    regressor: Regressor, spark: SparkSession, tables: str
) -> DataFrame:
    rides = filter_complete_rides(load_comparison_split(spark, tables))
    predictions = regressor.fit(get_train_rows(rides)).transform(rides)
    return predictions.select(*EXPLORATION_KEY, "label", "split", "prediction")


def _tune_and_predict(
    spark: SparkSession, tables: str, candidates: Sequence[Regressor], **reported: str
) -> DataFrame:
    result = tune_trees.tune(*read_rides_and_stations(spark, tables), candidates)
    best_candidate = result.search.best.candidate
    param_cols = [
        lit(getattr(best_candidate, param)).alias(column)
        for column, param in reported.items()
    ]
    return result.scored.select(
        *TRAINING_KEY, "label", "split", "prediction", *param_cols
    )


def _with_predicted_seconds(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(
        "predicted_seconds", log_duration_to_seconds("prediction")
    )
