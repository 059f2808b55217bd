"""Hyperparameter tuning with cross-validation.

MLlib's ``CrossValidator`` fits each candidate on each fold separately, scanning the data several
times per fit. Here a model family receives all candidates and folds at once, so they can share
the same passes over the data.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import product
from statistics import fmean
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from spokeflow.ml.features import FeatureSet
from spokeflow.ml.scorers import RMSE, Scorer

log = logging.getLogger(__name__)


class FoldScore(NamedTuple):
    """A model's score on its held-out fold."""

    fold: int
    n_rows: int
    score: float


class Regressor(ABC):
    """The hyperparameters of a duration model; subclasses are frozen dataclasses.

    Training data must have a ``label`` and the ``MODEL_INPUTS``, of which only the member type
    may be null. A fitted model adds ``prediction``, which is null if the training data was empty.
    """

    features: FeatureSet

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit a model with these hyperparameters on the full dataset."""
        (trial,) = self.run_trials([self], df, n_folds=0, scorers=())
        return trial.refit()

    def parameters(self) -> dict[str, Any]:
        """Return all hyperparameters by name, including defaults."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def implied(self) -> dict[str, Any]:
        """Return derived parameters, which cannot be set independently."""
        return {}

    @classmethod
    @abstractmethod
    def run_trials(
        cls,
        candidates: Sequence[Self],
        df: DataFrame,
        n_folds: int,
        scorers: Sequence[Scorer],
    ) -> list["Trial"]:
        """Score each candidate on each fold in the ``fold`` column; skip scoring for 0 folds."""

    def shares_passes_with(self, other: "Regressor") -> bool:
        """Return whether both candidates can be evaluated in one ``run_trials`` call."""
        return type(other) is type(self) and other.features == self.features


@dataclass(frozen=True)
class Trial:
    """A candidate, its fold scores per scorer, and a callable to refit it on the full dataset."""

    candidate: Regressor
    scores: Mapping[Scorer, Sequence[FoldScore]]
    refit: Callable[[], PipelineModel]

    def cv_score(self, scorer: Scorer) -> float | None:
        """Return the unweighted mean of the fold scores, or None if there are none."""
        return (
            fmean(fold.score for fold in self.scores[scorer])
            if self.scores[scorer]
            else None
        )


@dataclass(frozen=True)
class Search:
    """All trials of a search, in candidate order, and the scorer used to select the best."""

    trials: Sequence[Trial]
    scorer: Scorer = RMSE

    def by(self, scorer: Scorer) -> "Search":
        """Return the same trials, selecting the best by another scorer used in the search."""
        return Search(self.trials, scorer)

    @cached_property
    def best(self) -> Trial:
        if not self.trials[0].scores[self.scorer]:
            return self.trials[0]
        sign = -1 if self.scorer.higher_wins else 1
        losses = np.nan_to_num(
            [sign * t.cv_score(self.scorer) for t in self.trials], nan=np.inf
        )
        return self.trials[np.argmax(losses <= losses.min() + self.scorer.tie)]

    @cached_property
    def model(self) -> PipelineModel:
        """The best candidate, refitted on the full search dataset."""
        return self.best.refit()

    @cached_property
    def searched(self) -> list[str]:
        """The names of the parameters that vary across candidates."""
        first, *others = (trial.candidate.parameters() for trial in self.trials)
        return [
            name
            for name in first
            if any(other.get(name) != first[name] for other in others)
        ]

    def parameter_rows(self) -> list[tuple[str, str, bool]]:
        """Return (name, string value, was searched) for each parameter of the best candidate."""
        parameters = self.best.candidate.parameters() | self.best.candidate.implied()
        return [
            (name, str(value), name in self.searched)
            for name, value in parameters.items()
        ]


def build_param_grid[R: Regressor](base: R, **grid: Iterable) -> tuple[R, ...]:
    """Return a copy of ``base`` for every combination of the given parameter values."""
    combinations = product(*grid.values())
    return tuple(
        replace(base, **dict(zip(grid, values, strict=True))) for values in combinations
    )


def search(
    candidates: Sequence[Regressor],
    df: DataFrame,
    n_folds: int,
    scorers: Sequence[Scorer] = (RMSE,),
) -> Search:
    """Cross-validate candidates of one model family on the ``fold`` column (0 to ``n_folds - 1``).

    All linear models count as one family. Every fit is evaluated with all ``scorers``, and the
    first scorer selects the best candidate. Empty folds are skipped. If fewer than two folds have
    rows, the first candidate is selected without scoring.
    """
    if not all(map(candidates[0].shares_passes_with, candidates)):
        raise ValueError("a search needs candidates of one family with one feature set")
    result = Search(
        candidates[0].run_trials(candidates, df, n_folds, scorers), scorers[0]
    )
    for trial, scorer in product(result.trials, scorers):
        if trial.scores[scorer]:
            parameters = trial.candidate.parameters()
            searched_params = {name: parameters.get(name) for name in result.searched}
            score = trial.cv_score(scorer)
            log.info(
                "cross-validated %s %.6f with %s", scorer.name, score, searched_params
            )
    best_params = ", ".join(
        f"{name}={value}" for name, value, _ in result.parameter_rows()
    )
    log.info("chose %s with %s", type(result.best.candidate).__name__, best_params)
    return result


def get_validation_folds(fold_sizes: Sequence[float]) -> list[int]:
    """Return the non-empty folds, provided that holding one out leaves rows to train on."""
    non_empty_folds = [fold for fold, size in enumerate(fold_sizes) if size]
    return non_empty_folds if len(non_empty_folds) > 1 else []


def with_fold(df: DataFrame, n_folds: int) -> DataFrame:
    """Lazily validate the ``fold`` column, or assign all rows to fold 0 if ``n_folds`` is 0."""
    if not n_folds:
        return df.withColumn("fold", lit(0))
    range_error = raise_error(f"folds must be numbered from 0 to {n_folds - 1}")
    in_range = col("fold").between(0, n_folds - 1)
    return df.withColumn("fold", when(in_range, col("fold")).otherwise(range_error))
