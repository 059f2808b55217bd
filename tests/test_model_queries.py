"""Test the full-size tree models by checking their error on holdout rides."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from spokeflow.workspace import run_concurrently
from tests import brute_force, odd_tables
from tests.comparing import CachedQueryRunner

REQUIRED_COLUMNS = ["start_ts", "start_lat", "start_lon"]
BOOSTING_QUERIES = (
    "compare_models",
    "boosted_leaf_budget",
    "gradient_boosting",
    "train_zone_model",
)


@pytest.fixture(scope="module", autouse=True)
def boost_side_by_side(town) -> None:
    """Run boosting queries concurrently, as each one's small sequential jobs leave cores idle."""
    run_concurrently(
        town.spark, [partial(town.result, query) for query in BOOSTING_QUERIES]
    )


def assert_beats_member_mean_baseline(
    scored: pd.DataFrame, rides: pd.DataFrame
) -> None:
    assert (
        list(scored.ride_id) == list(rides.ride_id)
        and np.isfinite(scored.prediction).all()
    )
    np.testing.assert_allclose(scored.label, rides.label)
    holdout = scored[scored.split == "holdout"]
    baseline_rmse = brute_force.member_mean_rmse(
        scored.assign(member_type=rides.member_type)
    )
    assert brute_force.rmse(holdout.label, holdout.prediction) <= 1.05 * baseline_rmse
    assert scored.prediction.groupby(rides.member_type).nunique()["Member"] > 10
    train = scored[scored.split == "train"]
    member_means = train.label.groupby(rides.member_type.fillna("")).transform("mean")
    train_rmses = [
        brute_force.rmse(train.label, predicted)
        for predicted in (train.prediction, member_means)
    ]
    assert train_rmses[0] < 0.99 * train_rmses[1]


@pytest.fixture
def compared(town) -> pd.DataFrame:
    return town.result_frame("model_comparison_dataset").dropna(
        subset=REQUIRED_COLUMNS, ignore_index=True
    )


@pytest.mark.parametrize("query", ["random_forest", "boosted_leaf_budget"])
def test_wide_feature_ensembles_use_shared_split(town, compared, query):
    scored = town.result_frame(query)
    assert list(scored.split) == list(compared.split)
    assert_beats_member_mean_baseline(scored, compared)


@pytest.mark.parametrize(
    ("query", "choices"),
    [
        ("train_forest_model", {"best_depth": (3, 5)}),
        ("gradient_boosting", {"best_depth": (3, 5, 7), "best_rounds": (20, 35)}),
    ],
)
def test_tuned_ensembles_score_rides_up_to_one_hour(town, query, choices):
    scored = town.result_frame(query)
    rides = town.sql_frame("usable_rides")
    assert_beats_member_mean_baseline(
        scored, rides[rides.duration <= 3600].reset_index()
    )
    for column, candidates in choices.items():
        (best_value,) = set(scored[column])
        assert best_value in candidates


def test_member_type_has_highest_feature_importance(odd):
    top_features = odd.result_frame("top_features")
    assert (
        list(top_features.feature_rank) == list(range(1, 11))
        and top_features.feature.is_unique
    )
    assert (
        top_features.feature[0] == "member_type=Casual"
        and top_features.importance.is_monotonic_decreasing
    )
    assert (
        top_features.importance.min() >= 0
        and top_features.importance.sum() <= 1 + 1e-12
    )


def test_all_model_families_are_evaluated_on_shared_holdout(town, compared):
    scores = town.result_frame("compare_models").set_index("family")
    assert list(scores.index) == ["forest", "boosting", "lasso", "ridge", "leaf_budget"]
    assert list(scores.best_value.isna()) == [True, True, False, False, False]
    assert set(scores.n_usable) == {len(compared)}
    assert list(scores.is_best) == list(scores.rmse_log == scores.rmse_log.min())
    assert scores.rmse_log.max() <= 1.1 * brute_force.member_mean_rmse(compared)
    np.testing.assert_allclose(
        scores.rmse_minutes, scores.rmse_seconds / 60, atol=0.005
    )


def test_duration_model_rmse_is_close_to_least_squares(spark, city, tmp_path):
    typed_rides = city.sql("stage_typed_rides").drop_columns(
        ["file_name", "line_no", "n_malformed"]
    )
    history_dir = odd_tables.write_tables(
        tmp_path,
        rides=[
            (ride_id, *row.values())
            for ride_id, row in enumerate(typed_rides.to_pylist())
        ],
        stations=[tuple(row.values()) for row in city.raw("stations")],
    )
    rides = CachedQueryRunner(spark, history_dir).sql_frame("usable_rides")
    ols_rmse = brute_force.rmse(
        rides.label, brute_force.predict_least_squares(rides, rides)
    )
    scores = city.result_frame("train_duration_model")
    best_full, best_train = scores[scores.is_best].sort_values("search").itertuples()
    assert best_full.n_usable == len(rides) >= 5000
    assert best_full.cv_rmse == pytest.approx(ols_rmse, rel=0.03)
    assert [best_train.cv_rmse, best_train.holdout_rmse] == pytest.approx(
        [ols_rmse] * 2, rel=0.1
    )


def test_zone_ridge_matches_closed_form_and_boosting_has_comparable_rmse(
    town, compared
):
    scored = town.result_frame("train_zone_model")
    assert list(scored.split) == list(compared.split)
    assert set(scored.ride_cluster) == set(map(str, range(50)))
    clustered_rides = compared.assign(ride_cluster=scored.ride_cluster)
    expected = brute_force.predict_ridge(
        clustered_rides[clustered_rides.split == "train"], clustered_rides
    )
    np.testing.assert_allclose(scored.ridge_prediction, expected, rtol=1e-8)

    holdout = scored[scored.split == "holdout"]
    ridge_rmse = brute_force.rmse(holdout.label, holdout.ridge_prediction)
    assert (
        brute_force.rmse(holdout.label, holdout.boosted_prediction) <= 1.05 * ridge_rmse
    )
