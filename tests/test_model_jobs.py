"""End-to-end tests for the model jobs: accuracy on the sample tables and written outputs."""

from datetime import timedelta
from inspect import signature

import numpy as np
import pandas as pd
import pytest

from staycurve.catalog import get_all_jobs
from staycurve.forest.settings import ForestSettings
from staycurve.functions.times import DAY_US
from staycurve.plans import scoring, validation
from staycurve.plans.study import survival_study
from staycurve.runtime import materialize
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import BACKTEST_CUTOFF
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import load_model
from tests import brute_force
from tests.made_up import make_edge_case_tables, write_sources
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_sql_definition,
    to_sorted_pandas,
    run_all,
)

SAMPLE_JOBS = [
    "churn_reasons",
    "churn_watchlist",
    "cross_validated_risk",
    "forest_brier_curve",
    "forest_calibration",
    "forest_tuning",
    "model_store_reload",
    "permutation_importance",
    "predict_risk",
    "predict_survival_curves",
    "score_feature_files",
    "survival_forest_fit",
    "train_churn_model",
]
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=6)


def compute_concordance(rows, risk):
    has_label = rows.survival_days >= 0
    return brute_force.c_index(
        rows.survival_days[has_label], rows.is_deleted[has_label], risk[has_label]
    )


def group_into_curves(points, key, time_column):
    curves = points.pivot(index=key, columns=time_column, values="survival")
    assert ((curves >= 0) & (curves <= 1)).all(axis=None) and (
        np.diff(curves) <= 0
    ).all()
    return curves


@pytest.fixture(scope="module")
def features(small_data):
    return (
        run_sql_definition("feature_table", small_data)
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def result(spark, small_data, outputs):
    """Return a lookup of job results on the sample tables. Jobs write to ``outputs/<name>``."""
    jobs = get_all_jobs()

    def run_job(name):
        writes_output = "output_dir" in signature(jobs[name]).parameters
        options = {"output_dir": str(outputs / name)} if writes_output else {}
        return materialize(jobs[name](spark, small_data, **options))

    futures = run_all(run_job, SAMPLE_JOBS)
    return lambda name, *sort_columns: to_sorted_pandas(
        futures[name].result(), *sort_columns
    )


def test_training_cross_validates_saves_model_and_reconciles_counts(
    spark, features, result, outputs
):
    output_dir = outputs / "train_churn_model"
    scores = result("train_churn_model", "fold")
    (run_dir,) = output_dir.glob("model/version=0/*")
    label_counts = pd.read_parquet(run_dir / "label_counts").set_index("status").n_rows
    brier_curve = pd.read_parquet(run_dir / "brier_curve")
    assert scores.fold.tolist() == [1, 2, 3, 4, 5]
    assert (
        label_counts.sum() == len(features) - 25
        and scores.n_test.sum() == label_counts["usable"]
    )
    assert scores.mean_c_index[0] == pytest.approx(scores.c_index.mean())
    assert scores.mean_c_index[0] >= 0.75
    assert scores.mean_brier[0] == pytest.approx(brier_curve.brier.mean())
    np.testing.assert_allclose(np.diff(np.sort(brier_curve.time_days)), 1)
    assert (
        load_model(Folder(spark, str(output_dir / "model"))).n_rows == scores.n_train[4]
    )


@pytest.mark.usefixtures("result")
def test_holdout_is_scored_without_source_tables(spark, features, outputs, tmp_path):
    options = {
        "training_dir": str(outputs / "train_churn_model"),
        "output_dir": str(tmp_path),
    }
    points = to_sorted_pandas(
        scoring.score_holdout(spark, "no sources here", **options)
    )
    curves = group_into_curves(points, KEY, "time_days")
    outcomes = points.drop_duplicates(KEY).set_index(KEY).sort_index()
    expected = features.loc[outcomes.index]
    assert len(curves) == 25
    assert set(curves.columns) <= set(features.drop(curves.index).survival_days)
    np.testing.assert_array_equal(outcomes.observed_days, expected.survival_days)
    assert outcomes.deleted.equals(
        expected.is_deleted.map({1: "Sim", 0: "Não"}).fillna("")
    )
    for name in ("scored_rows", "prepared_rows", "report", "curve_sheet"):
        assert sorted(pd.read_parquet(tmp_path / name)[KEY]) == curves.index.tolist()


def test_ingested_records_are_scored_and_exported(result, small_data, outputs):
    points = result("score_feature_files")
    curves = group_into_curves(points, "line_id", "time_days")
    records = (
        run_sql_definition("scoring_file_ingest", small_data)
        .to_pandas()
        .set_index("line_id")
        .sort_index()
    )
    sheet = pd.read_parquet(outputs / "score_feature_files/curve_sheet").sort_values(
        "line_id"
    )
    assert curves.index.equals(records.index) and curves.columns.tolist() == list(
        range(0, 1501, 30)
    )
    assert compute_concordance(records, 1 - curves[210]) >= 0.70
    np.testing.assert_array_equal(sheet["Day_210.0000000"], curves[210])
    assert (
        pd.read_parquet(outputs / "score_feature_files/rejected").reason.notna().all()
    )


def test_saved_model_is_evaluated_on_labelled_records(
    spark, result, small_data, outputs
):
    curves = group_into_curves(result("score_feature_files"), "line_id", "time_days")
    model_dir = str(outputs / "score_feature_files/model")
    scores = to_sorted_pandas(
        scoring.scoring_brier_curve(spark, small_data, model_dir=model_dir), "time_days"
    )
    labelled = (
        run_sql_definition("scoring_file_ingest", small_data)
        .to_pandas()
        .query("survival_days >= 0")
    )
    test = labelled.assign(
        time_us=(labelled.survival_days * DAY_US).round(),
        event=labelled.is_deleted == 1,
    )
    train = run_sql_definition("subjects", small_data).to_pandas()
    days = scores.time_days.to_numpy(int)
    expected = brute_force.brier(
        train, test, days * DAY_US, curves.loc[test.line_id, days].values
    )
    assert len(scores) > 40 and set(scores.n_subjects) == {len(test)}
    np.testing.assert_allclose(scores.brier, expected)


def test_node_counts_match_labelled_rows(result, small_data):
    nodes = result("survival_forest_fit", "tree", "node")
    imputed = run_sql_definition("mean_impute", small_data).to_pandas()
    feature_values = {feature: imputed[feature].to_numpy() for feature in FEATURES}
    assert nodes.tree.nunique() == 100 and nodes.depth.max() == 10
    pending = {(tree, 1): np.arange(len(imputed)) for tree in range(100)}
    for tree, node, depth, feature, threshold, n_rows, _ in nodes.itertuples(
        index=False
    ):
        indices = pending.pop((tree, node))
        assert (n_rows, depth) == (len(indices), node.bit_length() - 1) and n_rows >= 3
        if feature is not None:
            left_mask = feature_values[feature][indices] <= threshold
            pending[tree, 2 * node], pending[tree, 2 * node + 1] = (
                indices[left_mask],
                indices[~left_mask],
            )
    assert not pending


def test_predictions_are_concordant_and_unchanged_after_reload(result, features):
    risks = result("predict_risk", KEY).set_index(KEY)
    points = result("predict_survival_curves")
    curves = group_into_curves(points, KEY, "time_days")
    reloaded = result("model_store_reload", KEY)
    assert risks.index.equals(features.index) and curves.index.equals(features.index)
    assert compute_concordance(features, risks.risk) >= 0.78
    assert compute_concordance(features, 1 - curves[210]) >= 0.78
    assert reloaded.risk_after.equals(reloaded.risk_before)
    assert reloaded.survival_after.equals(reloaded.survival_before)
    np.testing.assert_allclose(reloaded.risk_after, risks.risk)
    np.testing.assert_allclose(reloaded.survival_after, curves[210])


def test_baseline_and_feature_contributions_sum_to_prediction(result, small_data):
    reasons = result("churn_reasons", KEY, "place")
    by_customer = reasons.groupby(KEY)
    curves = group_into_curves(result("predict_survival_curves"), KEY, "time_days")
    np.testing.assert_allclose(by_customer.survival_210.max(), curves[210])
    np.testing.assert_allclose(
        by_customer.baseline.max() + by_customer.contribution.sum(),
        curves[210],
        atol=1e-9,
    )
    assert reasons.equals(reasons.sort_values([KEY, "contribution", "feature"]))
    km_curve = (
        run_sql_definition("kaplan_meier", small_data)
        .to_pandas()
        .query("time_days <= 210")
    )
    assert reasons.baseline[0] == pytest.approx(km_curve.survival.min(), abs=0.02)
    assert (
        reasons.contribution.abs().groupby(reasons.feature).mean().idxmax()
        == "sessions_count"
    )


def test_watchlist_ranks_every_active_customer(result, features):
    watchlist = result("churn_watchlist", "place")
    active = features.query("survival_days >= 0 and is_deleted == 0")
    assert sorted(watchlist[KEY]) == active.index.tolist()
    assert watchlist.place.tolist() == list(range(1, len(active) + 1))
    assert watchlist.equals(
        watchlist.sort_values(["churn_probability", KEY], ascending=[False, True])
    )
    assert watchlist.survival_later.between(0, watchlist.survival_now).all()
    conditional_survival = watchlist.survival_later / watchlist.survival_now
    np.testing.assert_allclose(watchlist.churn_probability, 1 - conditional_survival)
    mrr = active.mrr[watchlist[KEY]].to_numpy()
    np.testing.assert_allclose(watchlist.mrr_at_risk, mrr * watchlist.churn_probability)


def test_cross_validated_c_index_matches_brute_force(result):
    risks = result("cross_validated_risk")
    c_index_by_fold = {
        fold: compute_concordance(rows, rows.risk)
        for fold, rows in risks.groupby("fold")
    }
    np.testing.assert_allclose(risks.fold_c_index, risks.fold.map(c_index_by_fold))
    np.testing.assert_allclose(
        risks.mean_c_index, np.mean(list(c_index_by_fold.values()))
    )
    assert len(c_index_by_fold) == 5 and risks.mean_c_index[0] >= 0.75


def test_forest_brier_score_beats_baseline(result, outputs):
    curve = result("forest_brier_curve")
    reported = pd.read_parquet(outputs / "forest_brier_curve/mean_brier")
    assert len(curve) == 2998 and curve.brier.isna().equals(curve.baseline_brier.isna())
    assert reported.mean_brier[0] == pytest.approx(curve.brier.mean())
    assert curve.brier.mean() < curve.baseline_brier.mean()


def test_sessions_count_is_most_important_feature(result):
    ranking = result("permutation_importance", "place")
    assert sorted(ranking.feature) == sorted(FEATURES)
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.feature[0] == "sessions_count" and ranking.importance[0] > 0.1


def test_predictions_are_calibrated(result):
    deciles = result("forest_calibration", "decile")
    assert deciles.decile.tolist() == list(range(1, 11))
    assert deciles.predicted.is_monotonic_increasing
    assert (deciles.predicted - deciles.observed).abs().mean() <= 0.15
    assert deciles.observed[9] - deciles.observed[0] >= 0.5


def test_tuning_selects_highest_c_index(result):
    candidates = result("forest_tuning")
    (chosen_c_index,) = candidates.mean_c_index[candidates.chosen]
    assert (
        len(candidates) == 6 and chosen_c_index == candidates.mean_c_index.max() >= 0.75
    )


def test_backtest_does_not_leak_future_data(spark, awkward_data, tmp_path):
    def is_after_cutoff(timestamp):
        return timestamp is not None and timestamp > BACKTEST_CUTOFF

    tables = make_edge_case_tables()
    deleted_at = {row[0]: row[-1] for row in tables["restaurants"]}
    tables["table_sessions"] = [
        row for row in tables["table_sessions"] if not is_after_cutoff(row[2])
    ]
    tables["restaurants"] = [
        (*row[:9], 0, *row[10:12], None if is_after_cutoff(row[12]) else row[12])
        for row in tables["restaurants"]
    ]
    forest_settings = ForestSettings(n_trees=6, min_split_rows=6)
    full, truncated = (
        to_sorted_pandas(
            validation.churn_backtest(spark, data_dir, forest=forest_settings), KEY
        )
        for data_dir in (awkward_data, write_sources(tmp_path, **tables))
    )
    horizon_end = BACKTEST_CUTOFF + timedelta(days=210)
    expected = [
        is_after_cutoff(deleted_at[key]) and deleted_at[key] <= horizon_end
        for key in full[KEY]
    ]
    assert full.churn_probability.nunique() > 1
    pd.testing.assert_frame_equal(
        full.drop(columns="cancelled"), truncated.drop(columns="cancelled")
    )
    assert full.cancelled.tolist() == expected and any(expected)

    probability = full.churn_probability
    cancelled = full.cancelled
    somers_d = np.mean(
        np.sign(
            probability[cancelled].to_numpy()[:, None]
            - probability[~cancelled].to_numpy()
        )
    )
    metrics = (
        probability.mean(),
        cancelled.mean(),
        ((probability - cancelled) ** 2).mean(),
        (1 + somers_d) / 2,
    )
    skill_df = validation.backtest_skill(spark, awkward_data, forest=forest_settings)
    assert_rows_equal(skill_df, [(len(full), *metrics)])


def test_study_writes_outputs_and_restarts_from_snapshot(spark, awkward_data, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    study_df = survival_study(
        spark, awkward_data, forest=SMALL_FOREST_SETTINGS, output_dir=str(first_dir)
    )
    metrics = {(row.metric, row.item): row.result for row in study_df.collect()}
    assert len(metrics) == 57 and metrics["holdout_rows", ""] == 25
    for row in run_sql_definition("missing_profile", awkward_data).to_pylist():
        assert metrics["missing", row["feature"]] == row["missing"]
        assert metrics["rows", ""] == row["n_rows"]
    for row in run_sql_definition("cohort_study", awkward_data).to_pylist():
        assert metrics["p_value", row["comparison"]] == pytest.approx(row["p_value"])

    output_names = {path.name for path in first_dir.iterdir()}
    assert output_names >= {"snapshots", "holdout", "outliers", "brier_curve"}
    curves_df = spark.read.parquet(str(first_dir / "cohort_curves")).drop("comparison")
    assert_matches_sql_definition(curves_df, "cohort_survival_curves", awkward_data)
    chains_df = spark.read.parquet(str(first_dir / "club_chains"))
    assert_matches_sql_definition(chains_df, "club_multistore_report", awkward_data)

    options = {
        "snapshot": "1-1-2025AT0:0",
        "forest": SMALL_FOREST_SETTINGS,
        "output_dir": str(second_dir),
    }
    assert_rows_equal(
        survival_study(spark, str(first_dir / "snapshots"), **options),
        study_df.collect(),
    )
