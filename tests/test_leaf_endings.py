"""Tests that leaf risks and node values take a single pass over the bootstrap sample."""

from dataclasses import replace

import numpy as np
import pytest

from staycurve.forest import leaves
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import ForestSettings
from staycurve.forest.training_set import TrainingSet
from tests.made_up import make_synthetic_subjects
from tests.support import to_spark

UNPARTITIONED_SETTINGS = ForestSettings(n_trees=7, max_depth=4)
TIME_PARTITIONED_SETTINGS = replace(UNPARTITIONED_SETTINGS, task_rows=400)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(
        to_spark(spark, make_synthetic_subjects(1500)),
        ["strong", "weak"],
        UNPARTITIONED_SETTINGS,
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Record each payload DataFrame that is shuffled."""
    payload_dfs, original_deliver = [], leaves.deliver

    def record_shuffle(df, *args, **kwargs):
        if "parcel" in df.columns:
            payload_dfs.append(df)
        return original_deliver(df, *args, **kwargs)

    monkeypatch.setattr(leaves, "deliver", record_shuffle)
    return payload_dfs


def test_leaf_risks_for_all_depths_share_one_shuffle(training, shuffled):
    forests = SurvivalForest.grow(
        replace(training, settings=TIME_PARTITIONED_SETTINGS), depths=[0, 2]
    )
    risks_by_depth = {depth: forest.leaf_risks() for depth, forest in forests.items()}
    assert len(shuffled) == 1
    for depth, forest in SurvivalForest.grow(training, depths=[0, 2]).items():
        np.testing.assert_allclose(
            risks_by_depth[depth], forest.leaf_risks(), rtol=1e-12
        )


def test_internal_nodes_add_negligible_shuffle_bytes(training, shuffled):
    forest = SurvivalForest.of(training)
    leaf_survival = forest.leaf_survival(9000)
    node_survival = forest.node_survival(9000)
    leaf_bytes, node_bytes = (
        df.selectExpr("sum(length(parcel))").first()[0] for df in shuffled
    )
    assert node_bytes <= 1.05 * leaf_bytes
    np.testing.assert_allclose(
        node_survival[forest.trees.is_leaf], leaf_survival[forest.trees.is_leaf]
    )


def test_leaf_curves_are_lazy_and_cached(training, shuffled):
    forest = SurvivalForest.of(replace(training, settings=TIME_PARTITIONED_SETTINGS))
    assert not shuffled
    assert forest.leaf_curves is forest.leaf_curves
