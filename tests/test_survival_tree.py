"""Test the deterministic survival tree against a recursive brute-force reference."""

import math

import numpy as np
import pytest

from staycurve.operators.splits import grow_tree
from staycurve.plans.baselines import survival_tree
from staycurve.schemas import FEATURES
from tests import brute_force
from tests.made_up import make_synthetic_subjects
from tests.support import assert_rows_equal, run_sql_definition, to_spark


def fit_reference_tree(subjects, features, max_depth=10):
    quantile_indices = [math.ceil(k * len(subjects) / 32) - 1 for k in range(1, 32)]
    candidates = [
        (feature, threshold)
        for feature in features
        for threshold in np.unique(
            np.sort(subjects[feature])[quantile_indices]
        ).tolist()
    ]
    left_mask = np.column_stack(
        [
            subjects[name] <= value + 1e-9 * max(1, abs(value))
            for name, value in candidates
        ]
    )
    times = subjects.time_us.to_numpy()
    events = subjects.event.to_numpy()

    def build_subtree(node_id, depth, rows):
        counts = len(rows), int(events[rows].sum())
        scores = brute_force.split_scores(times[rows], events[rows], left_mask[rows])
        if len(rows) < 20 or depth == max_depth or scores.max() == -np.inf:
            return [(node_id, depth, None, None, *counts)]
        best_split = np.argmax(scores >= scores.max() - 1e-9)
        return [
            (node_id, depth, *candidates[best_split], *counts),
            *build_subtree(2 * node_id, depth + 1, rows[left_mask[rows, best_split]]),
            *build_subtree(
                2 * node_id + 1, depth + 1, rows[~left_mask[rows, best_split]]
            ),
        ]

    return build_subtree(1, 0, np.arange(len(subjects)))


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_survival_tree_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = run_sql_definition("subjects", data_dir).select(
        ["restaurant_id", "time_us", "event"]
    )
    subjects = (
        run_sql_definition("mean_impute", data_dir)
        .join(labels, "restaurant_id")
        .to_pandas()
    )
    assert_rows_equal(
        survival_tree(spark, data_dir), fit_reference_tree(subjects, FEATURES)
    )


def test_splits_match_reference_when_nodes_exceed_task_row_limit(spark):
    subjects = make_synthetic_subjects(6000).fillna(4)
    features = ["noise_0", "strong", "weak"]
    tree = grow_tree(to_spark(spark, subjects), features, max_depth=3, task_rows=900)
    assert_rows_equal(tree, fit_reference_tree(subjects, features, max_depth=3))


def test_large_node_without_events_is_leaf(spark):
    subjects_df = to_spark(spark, make_synthetic_subjects(100).assign(event=False))
    assert_rows_equal(
        grow_tree(subjects_df, ["strong"], task_rows=10), [(1, 0, None, None, 100, 0)]
    )
