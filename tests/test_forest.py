"""Tests comparing trees, curves and predictions with brute force on the same bootstrap samples."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from staycurve.forest import tiles
from staycurve.forest.draws import bootstrap_weights, shuffled_features
from staycurve.forest.explanation import feature_contributions, partial_dependence
from staycurve.forest.leaves import node_counts
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.forest.training_set import TrainingSet
from staycurve.forest.validation import forest_brier
from staycurve.functions.times import DAY_US
from staycurve.operators.grids import TimeGrid
from staycurve.schemas import KEY
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import ModelError, load_model, save_model
from tests import brute_force
from tests.made_up import make_synthetic_subjects
from tests.support import assert_rows_equal, to_sorted_pandas, to_spark

FEATURES = ["strong", "weak", "noise_0", "noise_1", "constant", "empty"]
FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=5)
TIME_GRID = TimeGrid.of_days(0, 1600, 7.5)


class ReferenceForest:
    """Computes a forest's expected predictions per leaf from its trees and training rows."""

    def __init__(self, training, trees):
        rows = to_sorted_pandas(training.rows)
        self.trees = trees
        self.values = np.stack(rows["values"])
        self.times = rows.time_us.to_numpy()
        self.events = rows.event.to_numpy()
        self.weights = [
            bootstrap_weights(rows.draw.to_numpy(), tree) for tree in range(len(trees))
        ]

    def members(self, tree, values, node=1, rows=None):
        """Yield each node of a tree with the indices of the rows in ``values`` that reach it."""
        rows = np.arange(len(values)) if rows is None else rows
        yield node, rows
        if (feature := self.trees.feature[tree, node]) >= 0:
            left_mask = values[rows, feature] <= self.trees.threshold[tree, node]
            yield from self.members(tree, values, 2 * node, rows[left_mask])
            yield from self.members(tree, values, 2 * node + 1, rows[~left_mask])

    def mean_over_trees(self, values, leaf_fn):
        per_tree = [[None] * len(values) for _ in self.weights]
        for tree, weights in enumerate(self.weights):
            train_indices_by_node = dict(self.members(tree, self.values))
            for node, rows in self.members(tree, values):
                if self.trees.feature[tree, node] < 0:
                    indices = train_indices_by_node[node]
                    result = leaf_fn(
                        self.times[indices], self.events[indices], weights[indices]
                    )
                    for row in rows:
                        per_tree[tree][row] = result
        return np.mean(per_tree, axis=0)

    def survival(self, values, times):
        return self.mean_over_trees(
            values, lambda t, e, w: brute_force.kaplan_meier(t, e, times, w)
        )

    def risk(self, values):
        def sum_cumulative_hazard(times, events, weights):
            knots, hazards = brute_force.hazard_steps(times, events, weights)
            return sum(
                hazards[knots <= time].sum()
                for time in np.unique(self.times[self.events])
            )

        return self.mean_over_trees(values, sum_cumulative_hazard)


@pytest.fixture(scope="module")
def subjects():
    return make_synthetic_subjects(4500).assign(constant=1.0, empty=np.nan)


@pytest.fixture(scope="module")
def training(spark, subjects):
    return TrainingSet.of(to_spark(spark, subjects), FEATURES, FOREST_SETTINGS)


@pytest.fixture(scope="module")
def model(training):
    return SurvivalForest.grow(training)[FOREST_SETTINGS.max_depth]


@pytest.fixture(scope="module")
def oracle(training, model):
    return ReferenceForest(training, model.trees)


@pytest.fixture(scope="module")
def unseen():
    rows = make_synthetic_subjects(150, seed=9).assign(constant=2.0, empty=5.0)
    rows.loc[:4, "time_us"] = [0, 1, 40 * DAY_US - 1, 40 * DAY_US, 9000 * DAY_US]
    rows.loc[5, FEATURES] = np.nan
    return rows


@pytest.fixture(scope="module")
def unseen_values(subjects, unseen):
    return unseen[FEATURES].fillna(subjects[FEATURES].mean()).to_numpy()


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 60)


def test_bootstrap_weights_are_poisson_and_independent():
    first, second = (bootstrap_weights(np.arange(200_000), tree) for tree in (0, 1))
    frequencies = np.bincount(first)[:4] / len(first)
    np.testing.assert_allclose(frequencies, np.exp(-1) / [1, 1, 2, 6], atol=0.004)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_every_node_uses_best_split_among_sampled_features(training, model, oracle):
    time_bins = training.time_edges.searchsorted(oracle.times, "right")
    for tree, weights in enumerate(oracle.weights):
        for node, rows in oracle.members(tree, oracle.values):
            in_bag = rows[weights[rows] > 0]
            features = shuffled_features(
                FOREST_SETTINGS.seed, tree, np.array([node]), len(FEATURES)
            )[0, :2]
            candidates = [
                (f, threshold) for f in features for threshold in training.thresholds[f]
            ]
            scores = np.array([-np.inf])
            if candidates and len(in_bag) >= 20 and node < 2**FOREST_SETTINGS.max_depth:
                left_masks = np.column_stack(
                    [oracle.values[in_bag, f] <= t for f, t in candidates]
                )
                outcomes = time_bins[in_bag], oracle.events[in_bag]
                scores = brute_force.split_scores(
                    *outcomes, left_masks, weights[in_bag]
                )
            chosen_split = (
                model.trees.feature[tree, node],
                model.trees.threshold[tree, node],
            )
            if scores.max() == -np.inf:
                assert chosen_split[0] < 0
            else:
                assert scores[candidates.index(chosen_split)] == pytest.approx(
                    scores.max()
                )
    assert model.trees.is_leaf.sum() > 10 * FOREST_SETTINGS.n_trees


@pytest.mark.usefixtures("spread_out")
def test_forest_is_independent_of_task_size_and_partitioning(spark, subjects, model):
    shuffled_df = to_spark(spark, subjects.sample(frac=1, random_state=1)).repartition(
        5
    )
    retrained = SurvivalForest.fit(
        shuffled_df, FEATURES, replace(FOREST_SETTINGS, task_rows=150)
    )
    assert retrained.nodes().equals(model.nodes())
    assert_rows_equal(retrained.leaf_curves, model.leaf_curves.collect())
    np.testing.assert_allclose(retrained.leaf_risks(), model.leaf_risks())


def test_truncated_forest_matches_forest_fit_with_smaller_settings(
    spark, subjects, training
):
    truncated = SurvivalForest.grow(training, depths=[2])[2].first_trees(3)
    retrained = SurvivalForest.fit(
        to_spark(spark, subjects), FEATURES, truncated.settings
    )
    assert truncated.settings == ForestSettings(n_trees=3, max_depth=2)
    assert truncated.nodes().equals(retrained.nodes())
    np.testing.assert_allclose(truncated.leaf_risks(), retrained.leaf_risks())


def test_node_counts_include_out_of_bag_rows(training, model, oracle):
    expected = [
        (tree, node, len(rows), int(oracle.events[rows].sum()))
        for tree in range(FOREST_SETTINGS.n_trees)
        for node, rows in oracle.members(tree, oracle.values)
    ]
    assert_rows_equal(node_counts(training, model.trees), expected)


def test_risk_and_survival_columns_match_reference(
    spark, model, oracle, unseen, unseen_values
):
    columns = {
        "risk": model.risk(),
        "day_0": model.survival_at(0),
        "day_90": model.survival_at(90),
    }
    scored_df = to_spark(spark, unseen).withColumns(columns)
    actual = to_sorted_pandas(tiles.predict_curves(model, scored_df, TIME_GRID), KEY)
    expected = oracle.survival(unseen_values, TIME_GRID.times_us)
    np.testing.assert_allclose(actual.risk, oracle.risk(unseen_values))
    np.testing.assert_allclose(np.stack(actual.survival), expected, atol=1e-12)
    np.testing.assert_allclose(actual[["day_0", "day_90"]], expected[:, [0, 12]])


def test_feature_contributions_match_decision_paths(
    spark, model, oracle, unseen, unseen_values
):
    expected = np.zeros(unseen_values.shape)
    for tree, weights in enumerate(oracle.weights):
        survival = {
            node: brute_force.kaplan_meier(
                oracle.times[indices],
                oracle.events[indices],
                [90 * DAY_US],
                weights[indices],
            )[0]
            for node, indices in oracle.members(tree, oracle.values)
        }
        for node, rows in list(oracle.members(tree, unseen_values))[1:]:
            expected[rows, model.trees.feature[tree, node // 2]] += (
                survival[node] - survival[node // 2]
            )
    contributions = to_sorted_pandas(
        feature_contributions(model, to_spark(spark, unseen), days=90)
    )
    actual = contributions.pivot(index=KEY, columns="feature", values="contribution")[
        FEATURES
    ]
    np.testing.assert_allclose(actual, expected / FOREST_SETTINGS.n_trees, atol=1e-12)
    small_task_model = replace(model, settings=replace(FOREST_SETTINGS, task_rows=300))
    np.testing.assert_allclose(
        small_task_model.node_survival(90), model.node_survival(90)
    )


def test_partial_dependence_matches_brute_force(
    spark, model, oracle, unseen, unseen_values
):
    actual = to_sorted_pandas(
        partial_dependence(model, to_spark(spark, unseen.assign(empty=np.nan)), days=90)
    )
    assert (
        len(actual) == 66
        and actual[actual.feature == "empty"].mean_survival.isna().all()
    )
    for feature, decile, value, mean in actual.dropna().itertuples(index=False):
        modified_values = unseen_values.copy()
        column = FEATURES.index(feature)
        assert value == pytest.approx(
            np.sort(modified_values[:, column])[max(15 * decile - 1, 0)]
        )
        modified_values[:, column] = value
        assert mean == pytest.approx(
            oracle.survival(modified_values, [90 * DAY_US]).mean()
        )


@pytest.mark.parametrize(
    ("rare", "common"),
    [([0.0], 1.0), ([1.0], 0.0), ([2023.0], 2024.0), (np.arange(100.0), 500.0)],
    ids=["flag", "inverse", "close_values", "heavy_top_value"],
)
def test_skewed_feature_separates_rows_with_rare_values(spark, rare, common):
    rows = make_synthetic_subjects(4000).assign(lopsided=common)
    rows.loc[:99, "lopsided"] = np.resize(rare, 100)
    rows.loc[:99, ["time_us", "event"]] = [DAY_US, True]
    df = to_spark(spark, rows)
    model = SurvivalForest.fit(df, ["lopsided"], FOREST_SETTINGS)
    survival = to_sorted_pandas(
        df.withColumn("survival", model.survival_at(30)), KEY
    ).survival
    assert survival[:100].max() < 0.01 and survival[100:].min() > 0.8


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize("grid", [TIME_GRID, None], ids=["grid", "all_durations"])
def test_curve_points_match_reference(
    spark, model, oracle, unseen, unseen_values, grid
):
    times = np.unique(oracle.times) if grid is None else grid.times_us
    points = tiles.predict_points(model, to_spark(spark, unseen).drop("time_us"), grid)
    actual = to_sorted_pandas(points.select(KEY, "time_us", "survival"), KEY, "time_us")
    survival = actual.survival.to_numpy().reshape(len(unseen), -1)
    np.testing.assert_array_equal(actual.time_us, np.tile(times, len(unseen)))
    np.testing.assert_allclose(
        survival, oracle.survival(unseen_values, times), atol=1e-12
    )
    assert (
        (np.diff(survival) <= 0).all() and survival.min() >= 0 and survival.max() <= 1
    )


@pytest.mark.usefixtures("small_tiles")
def test_survival_at_per_row_times_matches_reference(
    spark, model, oracle, unseen, unseen_values
):
    rows = unseen.assign(time_us=unseen.time_us.where(unseen.index < 70, 30 * DAY_US))
    actual = to_sorted_pandas(
        tiles.predict_at_own_times(model, to_spark(spark, rows)), KEY
    )
    expected = np.diag(oracle.survival(unseen_values, rows.time_us))
    np.testing.assert_allclose(actual.survival, expected, atol=1e-12)


@pytest.mark.usefixtures("small_tiles")
def test_brier_score_matches_brute_force(
    spark, subjects, model, oracle, unseen, unseen_values
):
    actual = to_sorted_pandas(
        forest_brier(model, to_spark(spark, unseen), TIME_GRID), "time_us"
    )
    times = TIME_GRID.times_us
    baseline = brute_force.kaplan_meier(subjects.time_us, subjects.event, times)
    predicted = oracle.survival(unseen_values, times)
    for scores, survival in (
        (actual.brier, predicted),
        (actual.baseline_brier, baseline),
    ):
        np.testing.assert_allclose(
            scores, brute_force.brier(subjects, unseen, times, survival)
        )


def test_tile_predictions_respect_slice_size(spark, monkeypatch, model, unseen):
    def summarize_slice(rows, times, survival):
        return pa.table({"n_values": [survival.size], "total": [survival.sum()]})

    def collect_slice_stats():
        schema = "n_values bigint, total double"
        return to_sorted_pandas(
            tiles.map_curves(
                model, to_spark(spark, unseen), TIME_GRID, summarize_slice, schema
            )
        )

    default_slices = collect_slice_stats()
    monkeypatch.setattr(tiles, "SLICE_VALUES", 500)
    small_slices = collect_slice_stats()
    assert (
        small_slices.n_values.max()
        <= 500 + TIME_GRID.size
        < default_slices.n_values.max()
    )
    assert small_slices.n_values.sum() == len(unseen) * TIME_GRID.size
    assert small_slices.total.sum() == pytest.approx(
        default_slices.total.sum(), rel=1e-12
    )


def test_latest_saved_model_loads_with_identical_predictions(
    spark, model, unseen, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    save_model(model.first_trees(2), folder)
    save_model(model, folder)
    loaded_model = load_model(folder)
    df = to_spark(spark, unseen)
    expected, actual = (
        sorted(
            tiles.predict_curves(
                m, df.withColumn("risk", m.risk()), TIME_GRID
            ).collect()
        )
        for m in (model, loaded_model)
    )
    assert actual == expected
    assert (loaded_model.settings, loaded_model.scaler) == (
        model.settings,
        model.scaler,
    )


def test_loading_missing_or_incomplete_model_raises(spark, model, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(ModelError, match="No model"):
        load_model(folder)
    save_model(model, folder)
    next(tmp_path.glob("**/leaf_curves/*.parquet")).unlink()
    with pytest.raises(ModelError, match="leaf_curves"):
        load_model(folder)


def test_rejects_max_depth_too_large_for_a_task():
    with pytest.raises(ValueError, match="max_depth"):
        ForestSettings(max_depth=25)
