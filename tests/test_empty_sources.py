"""Tests that jobs return no rows, or only their fixed set of rows, when all sources are empty."""

import pytest

from staycurve.catalog import get_all_jobs
from tests.support import run_selected

ROWS = {
    "approx_concordance": 152,
    "approx_feature_quartiles": 20,
    "baseline_brier_curve": 2998,
    "best_logrank_splits": 19,
    "churn_by_recent_usage": 0,
    "churn_reasons": 0,
    "churn_watchlist": 0,
    "cohort_sizes": 8,
    "cohort_study": 4,
    "concordance_index": 1,
    "feature_backfill": 0,
    "feature_effect_curves": 0,
    "feature_snapshot": 0,
    "hazard_ratios": 6,
    "holdout_prediction_sheet": 0,
    "incremental_feature_refresh": 0,
    "kaplan_meier": 0,
    "lifetime_profile": 1,
    "logrank_multi_group": 0,
    "model_promotion": 0,
    "monthly_churn_report": 0,
    "recent_revenue_total": 1,
    "score_holdout": 0,
    "scoring_drift": 19,
    "source_audit": 16,
    "stream_account_monitor": 0,
    "stream_recent_revenue": 0,
    "survival_forest_fit": 100,
    "survival_study": 57,
    "survival_tree": 1,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_data):
    jobs = get_all_jobs()
    return run_selected(request, lambda name: jobs[name](spark, empty_data).collect())


@pytest.mark.parametrize("name", ROWS)
def test_row_count(empty_results, name):
    assert len(empty_results[name].result()) == ROWS[name]


def test_revenue_total_is_zero_not_null(spark, empty_data):
    assert (
        get_all_jobs()["recent_revenue_total"](spark, empty_data).first().revenue == 0
    )
