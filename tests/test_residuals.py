"""Test the residual tables that have no SQL equivalent, including on degenerate input."""

from statistics import NormalDist

import numpy as np
import pytest

from spokeflow.operators import residuals
from tests.odd_tables import MONDAY_MORNING

SCORED_SCHEMA = (
    "model string, id int, start_ts timestamp_ntz, label double, prediction double"
)


def test_qq_plot_matches_numpy_reference(tables):
    sorted_residuals = np.sort(tables.sql_frame("residuals").residual)
    n = len(sorted_residuals)
    probabilities = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = [NormalDist().inv_cdf(p) for p in probabilities]
    fitted_line = np.polyval(
        np.polyfit(sorted_residuals, quantiles, 1), sorted_residuals
    )

    qq_plot = tables.result_frame("residual_qq").sort_values("position")
    expected = np.column_stack(
        [np.arange(1, n + 1), sorted_residuals, quantiles, fitted_line]
    )
    np.testing.assert_allclose(qq_plot, expected, atol=1e-9)


def test_approx_percentiles_are_within_rank_error_tolerance(tables):
    sorted_residuals = np.sort(tables.sql_frame("residuals").residual)
    approx_quantiles = tables.result_frame("approx_residual_quantiles").sort_values(
        "percentile"
    )
    n = len(sorted_residuals)
    p = np.arange(1, 100) / 100
    low, high = (
        sorted_residuals[np.clip(rank, 1, n).astype(int) - 1]
        for rank in (np.floor((p - 0.001) * n), np.ceil((p + 0.001) * n) + 1)
    )
    assert list(approx_quantiles.percentile) == list(range(1, 100)) and set(
        approx_quantiles.n_rows
    ) == {n}
    assert approx_quantiles.residual.between(low - 1e-9, high + 1e-9).all()
    assert approx_quantiles.residual.is_monotonic_increasing
    np.testing.assert_allclose(
        list(map(NormalDist().cdf, approx_quantiles.normal_quantile)), p
    )


def test_plots_are_grouped_by_model_and_omit_fit_for_single_row(frame):
    rising_rows = [("rising", n, MONDAY_MORNING, float(n), 0.0) for n in range(4)]
    scored_df = frame(
        [*rising_rows, ("single", 0, MONDAY_MORNING, 3.0, 0.0)], SCORED_SCHEMA
    )

    qq_rows = (
        residuals.build_normal_plot(scored_df, ["id"], ["model"])
        .orderBy("model", "position")
        .collect()
    )
    expected = [-0.998149, -0.291191, 0.291191, 0.998149, 0.0]
    assert [row.normal_quantile for row in qq_rows] == pytest.approx(expected, abs=1e-6)
    assert [row.fitted_quantile is None for row in qq_rows] == [False] * 4 + [True]

    indexed_df = residuals.index_by_start_time(scored_df, ["id"], ["model"])
    trend_rows = (
        residuals.build_run_sequence(indexed_df, ["model"])
        .orderBy("model", "position")
        .collect()
    )
    assert [row.trend for row in trend_rows] == pytest.approx(
        [0.0, 1.0, 2.0, 3.0, None]
    )


def test_empty_input_returns_overall_error_row_and_empty_histogram(frame):
    empty_df = frame([], SCORED_SCHEMA)
    assert residuals.build_error_report(empty_df, "model").collect() == [
        (None, 0, None, None, None)
    ]
    assert residuals.compute_residual_histogram(empty_df).isEmpty()
