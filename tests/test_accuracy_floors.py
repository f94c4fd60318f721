"""Minimum accuracy thresholds for the forest on a dataset of several thousand restaurants."""

import pytest

from staycurve.catalog import get_all_jobs
from tests.support import to_sorted_pandas, run_all

JOBS = [
    "train_churn_model",
    "forest_brier_curve",
    "backtest_skill",
    "feature_effect_curves",
    "model_promotion",
]


@pytest.fixture(scope="module")
def result(spark, medium_data):
    futures = run_all(
        lambda name: to_sorted_pandas(get_all_jobs()[name](spark, medium_data)), JOBS
    )
    return lambda name: futures[name].result()


def test_mean_brier_score_is_below_threshold(result):
    assert result("train_churn_model").mean_brier[0] < 0.16


def test_brier_score_improves_on_baseline(result):
    curve = result("forest_brier_curve")
    assert curve.brier.mean() <= 0.8 * curve.baseline_brier.mean()


def test_backtest_auc_meets_threshold(result):
    assert result("backtest_skill").auc[0] >= 0.55


def test_sessions_count_and_has_club_increase_predicted_survival(result):
    curves = result("feature_effect_curves").pivot(index="feature", columns="decile")
    survival_gain = curves.mean_survival[9] - curves.mean_survival[1]
    assert survival_gain.sessions_count >= 0.3 and survival_gain.has_club >= 0.02


def test_live_and_candidate_models_meet_c_index_threshold(result):
    assert (
        result("model_promotion")[["live_c_index", "candidate_c_index"]].min(axis=None)
        >= 0.70
    )
