"""Validate the linear models against row-level NumPy reference implementations and MLlib."""

import numpy as np
import pandas as pd
import pytest
from spokeflow.ml.tuning import search
from spokeflow.operators.datasets import training_rides, filter_complete_rides
from spokeflow.operators.residuals import compute_rmse
from spokeflow.schemas import TABLE_SCHEMAS
from spokeflow.workspace import checkpoint
from tests import brute_force
from tests.comparing import to_row_multiset
from tests.odd_tables import STATIONS, make_valid_rides, make_ride


@pytest.fixture
def prepare(frame):
    def build_usable_rides(rows):
        stations_df = frame(STATIONS, TABLE_SCHEMAS["stations"])
        return checkpoint(
            filter_complete_rides(
                training_rides(frame(rows, TABLE_SCHEMAS["rides"]), stations_df)
            )
        )

    return build_usable_rides


def load_wide_feature_rows(runner) -> pd.DataFrame:
    rides = runner.sql_frame("comparison_rides")
    return rides.dropna(
        subset=["start_ts", "start_lat", "start_lon"], ignore_index=True
    )


def test_gaussian_glm_matches_ordinary_least_squares(tables):
    rides = tables.sql_frame("usable_rides")
    result = tables.result_frame("glm_gaussian")
    expected = brute_force.predict_least_squares(rides, rides)
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-10)
    np.testing.assert_allclose(result.predicted_seconds, np.expm1(expected), rtol=1e-9)


def test_gamma_glm_satisfies_likelihood_equations(tables):
    rides = tables.sql_frame("usable_rides")
    result = tables.result_frame("glm_gamma")
    x = np.c_[np.ones(len(rides)), brute_force.features(rides, wide=False)]
    linear_predictor = 1 / result.prediction.to_numpy()
    np.testing.assert_allclose(
        x @ np.linalg.lstsq(x, linear_predictor, rcond=1e-9)[0],
        linear_predictor,
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        (rides.label - result.prediction) @ x / len(x), 0, atol=1e-10
    )


def test_ridge_matches_closed_form_solution(tables):
    rides = load_wide_feature_rows(tables)
    expected = brute_force.predict_ridge(rides, rides)
    np.testing.assert_allclose(tables.result_frame("ridge").prediction, expected, 1e-9)


def test_lasso_matches_reference_coordinate_descent(tables):
    rides = load_wide_feature_rows(tables)
    x = brute_force.features(rides, wide=True).to_numpy()
    y = rides.label.to_numpy()
    expected = y.mean() + x @ brute_force.fit_lasso_coefficients(x, y, 0.1)
    assert expected.std() > 0.1
    np.testing.assert_allclose(
        tables.result_frame("lasso").prediction, expected, rtol=1e-9
    )


def test_cross_validation_scores_out_of_fold_predictions(tables):
    rides = load_wide_feature_rows(tables)
    scores = tables.result_frame("grid_search_cv")
    assert len(scores) == 21
    for fold, fold_scores in scores.groupby("fold"):
        train = rides[rides.ride_id % 7 != fold]
        validation = rides[rides.ride_id % 7 == fold]
        x = brute_force.features(train, wide=True).to_numpy()
        y = train.label.to_numpy()
        x_validation = brute_force.features(
            validation, wide=True, learned_on=train
        ).to_numpy()
        for row in fold_scores.itertuples():
            predicted = y.mean() + x_validation @ brute_force.fit_lasso_coefficients(
                x, y, row.alpha
            )
            assert row.n_rows == len(validation)
            assert row.fold_rmse == pytest.approx(
                brute_force.rmse(validation.label, predicted), 1e-8
            )
    np.testing.assert_allclose(
        scores.cv_rmse, scores.groupby("alpha").fold_rmse.transform("mean")
    )
    assert list(scores.is_best) == list(scores.cv_rmse == scores.cv_rmse.min())


def test_each_scorer_applies_its_metric_to_the_same_models(odd):
    rides = load_wide_feature_rows(odd)
    scores = odd.result_frame("search_by_scorer")
    assert (
        len(scores.drop_duplicates(["scorer", "family", "alpha", "fold"]))
        == len(scores)
        == 56
    )
    for fold, group_scores in scores[scores.family == "ridge"].groupby("fold"):
        train = rides[rides.ride_id % 7 != fold]
        validation = rides[rides.ride_id % 7 == fold]
        predicted = brute_force.predict_ridge(train, validation)
        assert dict(
            zip(group_scores.scorer, group_scores.fold_score, strict=True)
        ) == pytest.approx(
            {
                "rmse_seconds": brute_force.rmse(
                    np.expm1(validation.label), np.expm1(predicted)
                ),
                "r2": 1
                - brute_force.rmse(validation.label, predicted) ** 2
                / validation.label.var(ddof=0),
            }
        )
    for scorer, select_best in {"rmse_seconds": min, "r2": max}.items():
        group_scores = scores[scores.scorer == scorer]
        mean_scores = group_scores.groupby(["family", "alpha"]).fold_score.transform(
            "mean"
        )
        np.testing.assert_allclose(group_scores.cv_score, mean_scores)
        assert list(group_scores.is_best) == list(
            group_scores.cv_score == select_best(group_scores.cv_score)
        )


def test_backtest_trains_on_prior_years_only(tables):
    rides = tables.sql_frame("usable_rides")
    report = tables.result("backtest_duration_model")
    years = np.array([timestamp.year for timestamp in rides.start_ts])
    assert sorted(report["year"].to_pylist()) == sorted(set(years))[1:]
    for year, *counts, bias, rmse_log, rmse_seconds, baseline_rmse in to_row_multiset(
        report
    ):
        train = rides[years < year]
        holdout = rides[years == year]
        scored = holdout[holdout.member_type.isin(train.member_type)]
        member_means = scored.member_type.map(train.groupby("member_type").label.mean())
        assert counts == [len(train), len(scored), len(holdout) - len(scored)]
        assert baseline_rmse == pytest.approx(
            brute_force.rmse(scored.label, member_means)
        )
        if len(train) > 30:
            predicted = brute_force.predict_least_squares(train, scored)
            expected_rmse_seconds = brute_force.rmse(
                np.expm1(scored.label), np.expm1(predicted)
            )
            assert bias == pytest.approx((scored.label - predicted).mean())
            assert rmse_log == pytest.approx(brute_force.rmse(scored.label, predicted))
            assert rmse_seconds == pytest.approx(expected_rmse_seconds)


def test_best_params_lists_searched_and_default_settings(odd):
    params_by_name = {row["name"]: row for row in odd.result("best_params").to_pylist()}
    searched_params = {
        name for name in params_by_name if params_by_name[name]["searched"]
    }
    assert searched_params == {"family", "reg_param", "max_iter"}
    assert params_by_name["features"]["value"] == "compact" and {"tol", "link"} < set(
        params_by_name
    )


def test_score_ride_starts_returns_prediction_or_first_skip_reason(tables):
    train = tables.sql_frame("usable_rides")
    stations = tables.sql_frame("positions").dropna(subset=["station_id", "lat", "lon"])
    positions = stations.drop_duplicates("station_id").add_prefix("start_")
    starts = (
        pd.DataFrame(tables.raw("ride_starts"))
        .drop_duplicates()
        .sort_values("start_id")
    )
    starts = starts.merge(positions, "left", "start_station_id")
    skip_reasons = {
        "no_time": starts.start_ts.isna(),
        "no_station": starts.start_lat.isna(),
        "unseen_member_type": ~starts.member_type.isin(train.member_type),
    }
    expected_status = np.select(
        list(skip_reasons.values()), list(skip_reasons), "scored"
    )
    expected = np.full(len(starts), np.nan)
    is_scored = expected_status == "scored"
    expected[is_scored] = brute_force.predict_least_squares(train, starts[is_scored])

    result = tables.result_frame("score_ride_starts").sort_values("start_id")
    assert list(result.start_id) == list(starts.start_id) and list(
        result.status
    ) == list(expected_status)
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-9)
    np.testing.assert_allclose(result.predicted_seconds, np.expm1(expected), rtol=1e-8)
