"""Tests for cross-validation, tuning, importance and calibration on data with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from staycurve.forest.importance import feature_importance, with_permuted_values
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.forest.validation import Folds
from staycurve.functions.times import DAY_US
from staycurve.operators.calibration import compute_calibration
from staycurve.schemas import KEY
from tests import brute_force
from tests.made_up import make_synthetic_subjects
from tests.support import assert_rows_equal, to_sorted_pandas, to_spark

FEATURES = ["noise_0", "strong", "weak", "constant"]
FOREST_SETTINGS = ForestSettings(n_trees=20, max_depth=4)


def cross_validate(spark, subjects, settings=FOREST_SETTINGS):
    folds = Folds(to_spark(spark, subjects), FEATURES, settings, n_folds=2)
    forests = folds.fit_all()
    return folds, forests, folds.predict(forests, risk=SurvivalForest.risk)


@pytest.fixture(scope="module")
def subjects():
    return make_synthetic_subjects(1501).assign(constant=1.0)


@pytest.fixture(scope="module")
def validated(spark, subjects):
    return cross_validate(spark, subjects)


def test_out_of_fold_c_index_is_close_to_true_risk_c_index(subjects, validated):
    folds, _, risks_df = validated
    scores = to_sorted_pandas(folds.scores(risks_df), "fold")
    expected = [
        brute_force.c_index(rows.time_us, rows.event, rows.risk)
        for _, rows in to_sorted_pandas(risks_df).groupby("fold")
    ]
    true_risk = 3 * subjects.strong + subjects.weak
    oracle_c_index = brute_force.c_index(subjects.time_us, subjects.event, true_risk)
    assert (scores.n_test.tolist(), scores.n_train.tolist()) == ([751, 750], [750, 751])
    np.testing.assert_allclose(scores.c_index, expected)
    assert scores.mean_c_index[0] == pytest.approx(np.mean(expected))
    assert scores.mean_c_index[0] > oracle_c_index - 0.025


def test_fold_labels_do_not_leak_into_own_predictions(spark, subjects, validated):
    before = to_sorted_pandas(validated[2], KEY)
    in_fold = before.fold == 1
    label_columns = ["time_us", "event"]
    permuted = subjects.copy()
    for column in label_columns:
        permuted.loc[in_fold, column] = (
            subjects.loc[in_fold, column].sample(frac=1, random_state=0).values
        )
    after = to_sorted_pandas(cross_validate(spark, permuted)[2], KEY)
    np.testing.assert_allclose(after.risk[in_fold], before.risk[in_fold], rtol=1e-12)
    assert not np.allclose(after.risk[~in_fold], before.risk[~in_fold])
    fold_rows = after[in_fold]
    assert (
        abs(
            brute_force.c_index(fold_rows.time_us, fold_rows.event, fold_rows.risk)
            - 0.5
        )
        < 0.05
    )


def test_tuning_scores_match_standalone_cross_validation(spark, subjects, validated):
    candidates = to_sorted_pandas(
        validated[0].tune([20, 3], [4, 1]), "n_trees", "max_depth"
    )
    folds, _, risks_df = cross_validate(
        spark, subjects, replace(FOREST_SETTINGS, n_trees=3, max_depth=1)
    )
    standalone_scores = to_sorted_pandas(folds.scores(risks_df)).c_index
    expected = [
        3,
        1,
        standalone_scores.mean(),
        standalone_scores.min(),
        standalone_scores.max(),
    ]
    assert candidates.iloc[0, :5].tolist() == pytest.approx(expected)
    assert np.flatnonzero(candidates.chosen).tolist() == [
        candidates.mean_c_index.idxmax()
    ]


@pytest.mark.usefixtures("spread_out")
def test_permutation_importance_matches_brute_force(spark, validated):
    folds, forests, _ = validated
    model, test_df = forests[2], folds.test(2)
    ranking = to_sorted_pandas(
        feature_importance(model, test_df, n_repeats=2, seed=1), "place"
    )

    rows = to_sorted_pandas(test_df, KEY).set_index(KEY, drop=False)
    pairs = to_sorted_pandas(
        with_permuted_values(test_df.select(KEY, test_df[KEY].alias("own")), 2, seed=1),
        KEY,
    )
    permutations = [repeat_pairs.donated for _, repeat_pairs in pairs.groupby("repeat")]
    assert all(sorted(ids) == rows.index.tolist() for ids in permutations)

    def compute_c_index(pdf):
        risk = to_sorted_pandas(
            to_spark(spark, pdf).select(KEY, model.risk().alias("risk")), KEY
        ).risk
        return brute_force.c_index(pdf.time_us, pdf.event, risk)

    baseline = compute_c_index(rows)
    for feature, importance, _, reported_baseline in ranking.itertuples(index=False):
        permuted = [
            rows.assign(**{feature: rows[feature][ids].values}) for ids in permutations
        ]
        assert importance == pytest.approx(
            baseline - np.mean([compute_c_index(pdf) for pdf in permuted])
        )
        assert reported_baseline == pytest.approx(baseline)
    assert ranking.feature[0] == "strong"
    assert ranking.set_index("feature").importance["constant"] == 0


@pytest.mark.usefixtures("spread_out")
def test_calibration_groups_by_rank_and_corrects_for_censoring(spark, subjects):
    predictions = subjects.assign(survival=(1 - subjects.strong).round(1))
    predictions = predictions.sort_values(["survival", KEY])
    expected = [
        (
            decile,
            len(rows),
            float(rows.survival.mean()),
            float(
                brute_force.kaplan_meier(rows.time_us, rows.event, [210 * DAY_US])[0]
            ),
        )
        for decile, rows in predictions.groupby(
            np.arange(len(predictions)) * 10 // len(predictions) + 1
        )
    ]
    assert_rows_equal(
        compute_calibration(to_spark(spark, predictions), days=210), expected
    )
