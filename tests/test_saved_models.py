"""Tests for jobs that use a saved model, and for the persisted state after a failure."""

import csv
import json
from datetime import date, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest

from staycurve.catalog import get_all_jobs
from staycurve.forest import model as forest_model
from staycurve.forest.settings import ForestSettings
from staycurve.plans import operations, scoring, training
from staycurve.plans.inputs import Inputs
from staycurve.plans.validation import churn_backtest
from staycurve.runtime import materialize
from staycurve.schemas import KEY
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import get_latest_version, load_model
from tests import brute_force
from tests.made_up import make_edge_case_tables
from tests.support import assert_rows_equal, to_sorted_pandas, run_all

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=6, min_split_rows=6)

PREDICTION_JOBS = [
    "churn_reasons",
    "churn_watchlist",
    "feature_effect_curves",
    "predict_risk",
    "predict_survival_curves",
]
SCALING_JOBS = ["prepare_scoring_rows", "scoring_drift"]


def interrupt(*_, **__):
    raise InterruptedError


def results(spark, data, names, **options):
    futures = run_all(
        lambda name: materialize(get_all_jobs()[name](spark, data, **options)), names
    )
    return {name: future.result() for name, future in futures.items()}


@pytest.fixture(scope="module")
def model_dir(spark, awkward_data, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    get_all_jobs()["survival_forest_fit"](
        spark, awkward_data, forest=SMALL_FOREST_SETTINGS, store_dir=str(store_dir)
    )
    return str(store_dir / "model")


def test_loaded_model_gives_same_results_without_refitting(
    spark, awkward_data, model_dir, monkeypatch
):
    run_jobs = partial(results, spark, awkward_data)
    expected = run_jobs(PREDICTION_JOBS, forest=SMALL_FOREST_SETTINGS) | run_jobs(
        SCALING_JOBS
    )
    monkeypatch.setattr(forest_model, "grow_trees", interrupt)
    monkeypatch.setattr(scoring.FeatureScaler, "fit", interrupt)
    for name, actual_df in run_jobs(list(expected), model_dir=model_dir).items():
        assert_rows_equal(actual_df, expected[name].collect())


def test_files_are_scaled_without_source_tables(
    spark, awkward_data, model_dir, tmp_path
):
    lines = [line for _, _, line in make_edge_case_tables()["scoring_lines"]]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    from_table = results(spark, awkward_data, SCALING_JOBS, model_dir=model_dir)
    from_files = results(
        spark, "no sources", SCALING_JOBS, model_dir=model_dir, files=str(tmp_path)
    )
    for name in SCALING_JOBS:
        assert_rows_equal(
            from_files[name].drop("line_id"), from_table[name].drop("line_id").collect()
        )


def test_curves_are_independent_of_max_leaf_values(
    spark, awkward_data, model_dir, monkeypatch
):
    names = ["predict_survival_curves", "score_feature_files"]
    expected = results(spark, awkward_data, names, model_dir=model_dir)
    monkeypatch.setattr(forest_model, "MAX_LEAF_VALUES", 600)
    assert load_model(Folder(spark, model_dir)).max_grid_size < 20
    for name, chunked_df in results(
        spark, awkward_data, names, model_dir=model_dir
    ).items():
        assert sorted(chunked_df.collect()) == sorted(expected[name].collect())


def test_training_commits_atomically(
    spark, awkward_data, tiny_data, tmp_path, monkeypatch
):
    training_dir = str(tmp_path / "trained")
    train = partial(training.train_churn_model, forest=SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(training, "train_churn_model", train)

    def run_interrupted_training():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(training, "forest_brier", interrupt)
            train(spark, tiny_data, output_dir=training_dir)

    run_interrupted_training()
    assert list(tmp_path.glob("**/holdout"))
    recovered_df = scoring.score_holdout(spark, awkward_data, training_dir=training_dir)
    assert recovered_df.select(KEY).distinct().count() == 25
    run_interrupted_training()

    options = {
        "training_dir": training_dir,
        "output_dir": str(tmp_path),
        "columns_per_file": 7,
    }
    cells = to_sorted_pandas(
        scoring.holdout_prediction_sheet(spark, "no sources", **options),
        KEY,
        "position",
    )
    points = to_sorted_pandas(recovered_df, KEY, "time_us")
    shared_columns = [KEY, "fantasy_name", "survival", "observed_days", "deleted"]
    pd.testing.assert_frame_equal(
        cells[shared_columns], points[shared_columns], check_exact=True
    )
    assert cells.label.tolist() == [f"Day_{days:.7f}" for days in points.time_days]
    assert (cells.position == points.groupby(KEY).cumcount() + 1).all()

    (sheet_path,) = tmp_path.glob("sheet/from_column=8/*.txt")
    with sheet_path.open(newline="", encoding="utf-8") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == ["fantasy_name", KEY, *cells.label[7:14]]
    assert [row[0] for row in rows] == cells.fantasy_name[cells.position == 1].fillna(
        ""
    ).tolist()


def test_monthly_runs_are_persisted_compared_and_replaced_atomically(
    spark, awkward_data, tmp_path, monkeypatch
):
    rescore = partial(
        operations.monthly_rescoring, spark, awkward_data, store_dir=str(tmp_path)
    )
    predictions = to_sorted_pandas(
        rescore(as_of=datetime(2024, 7, 9), n_months=2, forest=SMALL_FOREST_SETTINGS),
        "as_of",
        "place",
    )
    june, july = (run.set_index(KEY) for _, run in predictions.groupby("as_of"))
    backtest = to_sorted_pandas(
        churn_backtest(spark, awkward_data, forest=SMALL_FOREST_SETTINGS), KEY
    ).set_index(KEY)
    pd.testing.assert_series_equal(
        june.churn_probability.sort_index(), backtest.churn_probability
    )
    expected_change = july.churn_probability - june.churn_probability.reindex(
        july.index
    )
    np.testing.assert_array_equal(july.probability_change, expected_change)
    assert june.probability_change.isna().all() and predictions.risk.notna().all()
    assert july.place.tolist() == list(range(1, len(july) + 1))
    assert july.churn_probability.is_monotonic_decreasing

    monkeypatch.setattr(forest_model, "grow_trees", interrupt)
    saved_model_dir = str(tmp_path / "model")
    rerun = partial(
        rescore, as_of=datetime(2024, 7, 1), n_months=1, model_dir=saved_model_dir
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(rerun(), "place").set_index(KEY), july
    )
    monkeypatch.setattr(operations.VersionStore, "commit", interrupt)
    with pytest.raises(InterruptedError):
        rerun(as_of=datetime(2024, 8, 1), n_months=2)
    history = operations.PredictionHistory(Folder(spark, str(tmp_path / "predictions")))
    assert history.dates() == [date(2024, 6, 1), date(2024, 7, 1)]
    stored = to_sorted_pandas(history.read(date(2024, 7, 1)))
    assert (
        len(stored) == len(july) and stored.model.str.contains("model/version=0").all()
    )


def test_only_a_better_model_is_promoted(spark, small_data, tmp_path):
    model_folder = Folder(spark, str(tmp_path / "model"))
    baseline_settings = ForestSettings(n_trees=1, max_depth=0)
    operations.save_model(
        Inputs(spark, small_data).model(None, baseline_settings), model_folder
    )
    promote = partial(
        operations.model_promotion,
        forest=SMALL_FOREST_SETTINGS,
        store_dir=str(tmp_path),
    )
    first_run, second_run = (
        to_sorted_pandas(promote(spark, small_data), KEY) for _ in range(2)
    )
    eval_rows = first_run[first_run.fold == 5]
    expected = brute_force.c_index(
        eval_rows.survival_days, eval_rows.is_deleted, eval_rows.candidate_risk
    )
    assert (first_run.live_c_index[0], first_run.candidate_c_index[0]) == (
        0.5,
        pytest.approx(expected),
    )
    assert first_run.promoted.all() and first_run.served_risk.equals(
        first_run.candidate_risk
    )
    assert not second_run.promoted.any() and second_run.served_risk.equals(
        first_run.served_risk
    )
    assert (
        get_latest_version(model_folder) == 1
        and load_model(model_folder, 0).settings == baseline_settings
    )
    decision_paths = sorted(tmp_path.glob("candidates/*/*/decision.json"))
    assert [json.loads(path.read_text())["promoted"] for path in decision_paths] == [
        True,
        False,
    ]
