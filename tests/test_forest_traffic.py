"""Tests that forest training and evaluation keep shuffle volume low per row and tree."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from staycurve.forest import leaves, tiles
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.forest.trees import Trees
from staycurve.forest.validation import forest_brier
from staycurve.functions.arrays import matrix_to_lists
from staycurve.functions.times import DAY_US
from staycurve.operators.grids import TimeGrid
from staycurve.schemas import KEY
from tests.made_up import make_synthetic_subjects
from tests.support import assert_rows_equal, to_spark

N_ROWS = 20_000
NO_EDGES = np.empty(0, np.int64)


def make_training_batch(values):
    rng = np.random.default_rng(0)
    return pa.record_batch(
        {
            "draw": np.arange(len(values)),
            "time_us": rng.integers(100 * DAY_US, size=len(values)),
            "event": rng.random(len(values)) < 0.5,
            "values": matrix_to_lists(values),
        }
    )


@pytest.fixture(scope="module")
def model(spark):
    subjects = to_spark(spark, make_synthetic_subjects(2000))
    return SurvivalForest.fit(
        subjects, ["strong", "weak"], ForestSettings(n_trees=3, max_depth=6)
    )


@pytest.fixture
def tilings(monkeypatch):
    """Record the shard count per period and the curve steps of each tiled prediction."""
    calls, original_tiling = [], tiles._Tiling

    def make_tiling_spy(starts, n_shards, key):
        def run(rows, steps, *args):
            calls.append((n_shards, steps))
            return original_tiling(starts, n_shards, key).run(rows, steps, *args)

        return SimpleNamespace(run=run)

    monkeypatch.setattr(tiles, "_Tiling", make_tiling_spy)
    return calls


def test_outcome_payloads_share_durations_across_trees():
    batch = make_training_batch(np.zeros((N_ROWS, 1)))
    trees = Trees.unsplit(10, 1)
    shuffle_bytes = sum(
        payloads.nbytes
        for payloads in leaves._build_outcome_payloads([batch], trees, NO_EDGES, 1)
    )
    assert shuffle_bytes < 1.5 * N_ROWS * len(trees)


def test_long_time_grid_does_not_replicate_curves(spark, monkeypatch, model, tilings):
    monkeypatch.setattr(tiles, "TILE_VALUES", 1000)
    forest_brier(
        model,
        to_spark(spark, make_synthetic_subjects(300, seed=9)),
        TimeGrid.of_days(0, 900),
    )
    ((n_shards, _),) = tilings
    assert set(n_shards.values()) == {1}


def test_small_input_shuffles_only_matching_leaf_curves(spark, model, tilings):
    rows = make_synthetic_subjects(300, seed=9)[[KEY, "strong", "weak"]]
    single_row_points, all_points = (
        tiles.predict_points(model, to_spark(spark, r)) for r in (rows[:1], rows)
    )
    (_, steps), _ = tilings
    assert steps.filter("leaf_id >= 0").select("leaf_id").distinct().count() <= len(
        model.trees
    )
    assert_rows_equal(
        single_row_points, all_points.filter(f"{KEY} = {rows[KEY][0]}").collect()
    )
