"""Test survival curves, log-rank tests and Cox fits against published and brute-force values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from staycurve.functions.stats import chi_square_tail
from staycurve.operators.cohorts import Cohort, Comparison
from staycurve.operators.cox import fit_flag_hazard_ratios
from staycurve.operators.grids import TimeGrid
from staycurve.operators.life_tables import compute_survival_curves
from staycurve.operators.logrank import compare_cohorts, compare_flag_groups
from staycurve.plans.cohorts import (
    compact_survival_curves,
    hazard_ratios,
    logrank_multi_group,
)
from staycurve.schemas import PRODUCT_FLAGS
from staycurve.settings import HALF_DAY_GRID
from tests import brute_force
from tests.support import run_sql_definition, to_sorted_pandas, settings, to_spark

TREATED = Cohort("treated", "treated = 1")
PLACEBO = Cohort("placebo", "treated = 0")


@pytest.fixture(scope="module")
def trial(spark):
    """Weeks of remission in the 6-MP leukaemia trial (Freireich et al. 1963); + means censored."""
    arms = {
        1: "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
        0: "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
    }
    rows = [
        (arm, int(w.rstrip("+")), "+" not in w)
        for arm in arms
        for w in arms[arm].split()
    ]
    return to_spark(spark, pd.DataFrame(rows, columns=["treated", "time_us", "event"]))


def test_survival_curves_with_tied_event_and_censoring_times(spark):
    events = np.array([1, 1, 0, 1, 0, 1, 0, 1], dtype=bool)
    subjects = pd.DataFrame({"time_us": [1, 2, 2, 3, 4, 5, 6, 7], "event": events})
    curve = to_sorted_pandas(
        compute_survival_curves(to_spark(spark, subjects)), "time_us"
    )
    assert curve.at_risk.tolist() == [8, 8, 7, 5, 4, 3, 2, 1]
    np.testing.assert_allclose(
        curve.survival, [1, 7 / 8, 3 / 4, 3 / 5, 3 / 5, 2 / 5, 2 / 5, 0]
    )
    np.testing.assert_allclose(
        curve.uncensored, [1, 1, 5 / 6, 5 / 6, 5 / 8, 5 / 8, 5 / 16, 5 / 16]
    )
    hazards = [0, 1 / 8, 1 / 7, 1 / 5, 0, 1 / 3, 0, 1]
    np.testing.assert_allclose(curve.cumulative_hazard, np.cumsum(hazards))


def test_survival_curve_matches_published_values(trial):
    curve = to_sorted_pandas(
        compute_survival_curves(trial.where("treated = 1")).where("n_events > 0"),
        "time_us",
    )
    published = [0.8571, 0.8067, 0.7529, 0.6902, 0.6275, 0.5378, 0.4482]
    np.testing.assert_allclose(curve.survival, published, atol=5e-5)


def test_logrank_matches_published_values_and_handles_swapped_or_empty_arms(trial):
    comparisons = [
        Comparison("forward", TREATED, PLACEBO),
        Comparison("lonely", TREATED, Cohort("nobody", "false")),
        Comparison("swapped", PLACEBO, TREATED),
    ]
    forward, empty_arm, swapped = sorted(compare_cohorts(trial, comparisons).collect())
    assert (forward.observed_a, forward.significant) == (9, True)
    assert (forward.expected_a, forward.variance_a) == pytest.approx(
        (19.250501, 6.256961)
    )
    assert (forward.chi_square, forward.p_value) == pytest.approx(
        (16.792941, 4.168809e-05)
    )
    assert swapped.chi_square == pytest.approx(forward.chi_square)
    assert (empty_arm.n_b, empty_arm.chi_square, empty_arm.p_value) == (0, None, None)
    assert empty_arm.significant is False


def test_multi_group_logrank_matches_two_sample_test_and_is_null_for_one_group(trial):
    two_groups = compare_flag_groups(
        trial.withColumn("never", lit(0)), ["treated", "never"]
    ).collect()
    assert [row.degrees_of_freedom for row in two_groups] == [1, 1]
    assert two_groups[0].chi_square == pytest.approx(16.792941)
    (one_group,) = compare_flag_groups(
        trial.where("treated = 1"), ["treated"]
    ).collect()
    assert (one_group.degrees_of_freedom, one_group.chi_square, one_group.p_value) == (
        0,
        None,
        None,
    )


@pytest.mark.usefixtures("spread_out")
def test_four_group_logrank_matches_brute_force(spark, awkward_data):
    subjects = run_sql_definition("subjects", awkward_data).to_pandas()
    group_mask = (2 * subjects.has_club + subjects.has_ifood).to_numpy()[
        :, None
    ] == np.arange(4)
    excess_events, risk_shares, variance_factors = brute_force.logrank(
        subjects.time_us, subjects.event, group_mask
    )
    covariance = (
        np.diag(variance_factors @ risk_shares)
        - (risk_shares.T * variance_factors) @ risk_shares
    )
    statistic = excess_events[:3] @ np.linalg.solve(
        covariance[:3, :3], excess_events[:3]
    )
    root = math.sqrt(statistic / 2)
    p_value = math.erfc(root) + 2 * root * math.exp(-statistic / 2) / math.sqrt(math.pi)

    actual = to_sorted_pandas(
        logrank_multi_group(spark, awkward_data), "has_club", "has_ifood"
    )
    np.testing.assert_array_equal(actual.n_subjects, group_mask.sum(axis=0))
    np.testing.assert_allclose(actual.observed - actual.expected, excess_events)
    np.testing.assert_allclose(
        actual[["chi_square", "p_value"]], [[statistic, p_value]] * 4
    )


def test_chi_square_tail_is_accurate_for_large_statistics(spark):
    statistics = [0.0, 0.3, 3.84, 80.0, 1300.0, 1400.0, None]
    p_value_cols = [chi_square_tail(lit(value).cast("double")) for value in statistics]
    expected = [math.erfc(math.sqrt(value / 2)) for value in statistics[:-2]]
    *actual, underflow_result, null_result = spark.range(1).select(p_value_cols).first()
    np.testing.assert_allclose(actual, expected, rtol=1e-11)
    assert (underflow_result, null_result) == (0.0, None)


def fit_reference_cox(subjects, flags):
    design = subjects[list(flags)].to_numpy(float)
    coefficients = np.zeros(len(flags))
    times = subjects.time_us.to_numpy()
    for _ in range(12):
        gradient = -coefficients
        information = np.eye(len(flags))
        for time in np.unique(times[subjects.event]):
            risk_set = design[times >= time]
            event_rows = design[(times == time) & subjects.event]
            weights = np.exp(risk_set @ coefficients)
            mean = np.average(risk_set, axis=0, weights=weights)
            gradient = gradient + (event_rows - mean).sum(axis=0)
            information += len(event_rows) * np.cov(
                risk_set.T, aweights=weights, bias=True
            )
        coefficients = coefficients + np.linalg.solve(information, gradient)
    return np.c_[np.exp(coefficients), np.sqrt(np.diag(np.linalg.inv(information)))]


def test_hazard_ratios_match_brute_force(spark, awkward_data):
    expected = fit_reference_cox(
        run_sql_definition("subjects", awkward_data).to_pandas(), PRODUCT_FLAGS
    )
    actual = (
        to_sorted_pandas(hazard_ratios(spark, awkward_data))
        .set_index("flag")
        .loc[list(PRODUCT_FLAGS)]
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_cox_handles_ties_across_blocks_and_degenerate_flags(spark):
    rng = np.random.default_rng(3)
    risk_flag = rng.integers(0, 2, 9000)
    times = np.where(
        rng.random(9000) < 0.4, 30, rng.exponential(60 / np.exp(2 * risk_flag)) // 5 * 5
    )
    subjects = pd.DataFrame(
        {"time_us": times.astype(int), "event": rng.random(9000) < 0.7}
    )
    subjects = subjects.assign(
        a=risk_flag, a_again=risk_flag, always=1, b=rng.integers(0, 2, 9000)
    )
    flags = ["a", "a_again", "always", "b"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_sorted_pandas(
            fit_flag_hazard_ratios(to_spark(spark, subjects), flags)
        ).set_index("flag")
    np.testing.assert_allclose(actual, fit_reference_cox(subjects, flags), rtol=1e-8)
    assert actual.loc["always"].tolist() == [1, 1]


def test_compact_curves_stay_within_error_bound(spark, small_data):
    exact = (
        run_sql_definition("cohort_survival_curves", small_data)
        .to_pandas()
        .groupby("cohort")
    )
    compact = to_sorted_pandas(
        compact_survival_curves(spark, small_data, max_knots=21), "cohort", "knot"
    )
    assert compact.cohort.nunique() == 8
    for cohort, knots in compact.groupby("cohort"):
        curve = exact.get_group(cohort)
        assert knots.knot.tolist() == list(range(len(knots))) and len(knots) <= 21
        assert knots.time_us.iloc[0] == 0 and (np.diff(knots.time_us) > 0).all()
        forward_filled = knots.survival.to_numpy()[
            knots.time_us.searchsorted(curve.time_us, "right") - 1
        ]
        assert np.abs(forward_filled - curve.survival).max() < 1 / 20


def test_grids_are_half_open():
    assert (HALF_DAY_GRID.size, HALF_DAY_GRID.days[-1]) == (2998, 1499.5)
    assert TimeGrid.of_days(3, 3).size == TimeGrid.of_days(3, 1).size == 0
    assert HALF_DAY_GRID.within(TimeGrid.of_days(2.2, 4)).days == [2.5, 3, 3.5]
    assert HALF_DAY_GRID.within(TimeGrid.of_days(0, 1.6)).days == [1, 1.5]
