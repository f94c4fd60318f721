"""The fitted survival forest model and its shuffle-free predictions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, least, lit

from staycurve.forest.growth import grow_trees
from staycurve.forest.leaves import LeafOutcomes
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.training_set import TrainingRows, TrainingSet
from staycurve.forest.trees import NO_SPLIT, Trees
from staycurve.functions.arrays import columns_to_numpy, lists_to_matrix
from staycurve.functions.times import DAY_US
from staycurve.operators.grids import TimeGrid
from staycurve.operators.scaling import FeatureScaler
from staycurve.runtime import materialize
from staycurve.schemas import FEATURES, KEY

# Maximum number of leaf values (leaves x grid points) a task processes at once: 64 MB. Longer
# grids are split into periods.
MAX_LEAF_VALUES = 2**23


@dataclass(frozen=True)
class SurvivalForest(TrainingRows):
    """A fitted forest with its training rows and feature means and scales.

    Standardization is monotonic, so it does not affect the splits. Thresholds are therefore
    stored in each feature's original units, which keeps them interpretable, and rows only need
    imputation before tree traversal.
    """

    trees: Trees
    curves: Callable[[], DataFrame]
    """Returns :attr:`leaf_curves`, computed lazily on first use."""
    leaf_risks: Callable[[], np.ndarray]
    """Returns risk scores by tree and leaf, computed lazily on first use."""

    @classmethod
    def fit(
        cls,
        subjects: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: ForestSettings = DEFAULT_FOREST,
        scaler: FeatureScaler | None = None,
        key: str = KEY,
    ) -> SurvivalForest:
        """Train on ``subjects``. The result is deterministic and independent of partitioning."""
        return cls.of(TrainingSet.of(subjects, features, settings, scaler, key))

    @classmethod
    def of(cls, training_set: TrainingSet) -> SurvivalForest:
        """Train a forest on a prepared training set."""
        return cls.grow(training_set)[training_set.settings.max_depth]

    @classmethod
    def grow(
        cls, training_set: TrainingSet, depths: Sequence[int] = ()
    ) -> dict[int, SurvivalForest]:
        """Train a forest and return it with copies truncated to ``depths``, keyed by depth."""
        trees = grow_trees(training_set)
        shared_args = (
            training_set.rows,
            training_set.n_rows,
            training_set.scaler,
            training_set.timeline,
        )

        outcomes = LeafOutcomes(training_set, trees)
        all_depths = sorted({*depths, training_set.settings.max_depth})
        get_node_risks = cache(lambda: outcomes.risks(all_depths))

        def build_forest(depth: int) -> SurvivalForest:
            pruned = trees.cut_back(len(trees), depth)
            pruned_outcomes = (
                outcomes
                if pruned.width == trees.width
                else LeafOutcomes(training_set, pruned)
            )

            def get_leaf_risks() -> np.ndarray:
                return np.where(
                    pruned.is_leaf, get_node_risks()[:, : pruned.width], 0.0
                )

            settings = replace(training_set.settings, max_depth=depth)
            return cls(
                *shared_args,
                settings,
                pruned,
                cache(pruned_outcomes.curves),
                get_leaf_risks,
            )

        return {depth: build_forest(depth) for depth in all_depths}

    @property
    def leaf_curves(self) -> DataFrame:
        """Leaf survival curves, kept distributed because their size grows with the data."""
        return self.curves()

    def materialized(self) -> SurvivalForest:
        """Return a copy with leaf curves and risk scores computed eagerly for reuse."""
        curves = materialize(self.leaf_curves)
        self.leaf_risks()
        return replace(self, curves=lambda: curves)

    def first_trees(self, n_trees: int) -> SurvivalForest:
        """Return a forest of the first ``n_trees`` trees, equivalent to training only that many."""
        return replace(
            self,
            settings=replace(self.settings, n_trees=n_trees),
            trees=self.trees.cut_back(n_trees, self.settings.max_depth),
            curves=lambda: self.leaf_curves.filter(col("tree") < n_trees),
            leaf_risks=lambda: self.leaf_risks()[:n_trees],
        )

    def nodes(self) -> pa.Table:
        """Return one row per tree and node. ``feature`` and ``threshold`` are null for leaves."""
        tree, node = np.array(np.nonzero(self.trees.is_node), dtype=np.int32)
        feature_idx = self.trees.feature[tree, node]
        is_leaf = feature_idx == NO_SPLIT
        return pa.table(
            {
                "tree": tree,
                "node": node,
                "depth": np.log2(node).astype(np.int32),
                "feature": pa.array(self.scaler.features).take(
                    pa.array(feature_idx, mask=is_leaf)
                ),
                "threshold": pa.array(self.trees.threshold[tree, node], mask=is_leaf),
            }
        )

    def risk(self) -> Column:
        """Return each row's mean cumulative hazard, summed over the training event times.

        A higher score predicts an earlier event.
        """
        return self._mean_over_trees(self.leaf_risks())

    def survival_at(self, days: float) -> Column:
        """Return each row's survival probability at ``days``, averaged over the trees."""
        return self._mean_over_trees(self.leaf_survival(days))

    def leaf_survival(self, days: float) -> np.ndarray:
        """Return survival at ``days`` by tree and leaf, collecting one value per leaf."""
        return _survival_by_node(self.leaf_curves, self.trees, round(days * DAY_US))

    def node_survival(self, days: float) -> np.ndarray:
        """Return survival at ``days`` for each leaf and internal node, from its in-bag rows."""
        time_us = round(days * DAY_US)
        # Censor at the horizon: later outcomes are irrelevant, and tied rows aggregate early.
        censored_cols = {"time_us": least("time_us", lit(time_us))}
        censored_cols["event"] = col("event") & (col("time_us") <= time_us)
        training_rows = replace(self, rows=self.rows.withColumns(censored_cols))
        return LeafOutcomes(training_rows, self.trees).final_survival()

    def leaves(self) -> Column:
        """Return each row's leaf in every tree, packed as ``trees.node_type`` integers."""
        trees = self.trees
        n_features = len(self.scaler.features)

        def assign_leaves(features: pa.Array) -> pa.Array:
            values = lists_to_matrix(features, n_features)
            leaf_nodes = np.empty((len(values), len(trees)), trees.node_type)
            for tree in range(len(trees)):
                leaf_nodes[:, tree] = trees.route(tree, values)
            return pa.array(map(np.ndarray.tobytes, leaf_nodes), pa.binary())

        return arrow_udf(assign_leaves, "binary")(self.scaler.filled_array())

    @property
    def durations(self) -> DataFrame:
        """The distinct training durations, in ``time_us``."""
        return self.timeline.filter("n_events + n_censored > 0").select("time_us")

    @property
    def max_grid_size(self) -> int:
        """The maximum number of grid points for which all leaf values fit in one task."""
        return max(MAX_LEAF_VALUES // int(self.trees.is_leaf.sum()), 1)

    def steps(self, grid: TimeGrid | None = None) -> DataFrame:
        """Return the leaf curve steps, keyed by ``leaf_id``.

        With a grid, keep only steps that cover a grid point and replace times with grid indices.
        """
        steps = self.leaf_curves
        if grid is not None:
            start, end = grid.steps_between(col("time_us"), col("until_us"))
            steps = steps.filter(start < end).withColumns(
                {"time_us": start, "until_us": end}
            )
        leaf_id = col("tree") * self.trees.width + col("leaf")
        return steps.select(leaf_id.alias("leaf_id"), "time_us", "until_us", "survival")

    def _mean_over_trees(self, leaf_values: np.ndarray) -> Column:
        trees = self.trees
        n_features = len(self.scaler.features)

        def average(features: pa.Array) -> pa.Array:
            values = lists_to_matrix(features, n_features)
            total = sum(
                leaf_values[tree, trees.route(tree, values)]
                for tree in range(len(trees))
            )
            return pa.array(total / len(trees))

        return arrow_udf(average, "double")(self.scaler.filled_array())


def evaluate_leaf_survival(
    step_leaves: np.ndarray,
    step_times: np.ndarray,
    step_survival: np.ndarray,
    leaf_ids: np.ndarray,
    times: np.ndarray,
) -> np.ndarray:
    """Evaluate the survival curves of ``leaf_ids`` at ``times``. Both must be sorted ascending."""
    survival = np.ones((len(leaf_ids), len(times) + 1))
    flat_idx = leaf_ids.searchsorted(step_leaves) * survival.shape[
        1
    ] + times.searchsorted(step_times)
    np.minimum.at(survival.ravel(), flat_idx, np.ascontiguousarray(step_survival))
    return np.minimum.accumulate(survival[:, :-1], axis=1)


def _survival_by_node(curves: DataFrame, trees: Trees, time_us: int) -> np.ndarray:
    active_steps = curves.filter(
        f"time_us <= {time_us} AND (until_us > {time_us}) IS NOT FALSE"
    )
    columns = "tree", "leaf", "survival"
    tree, node, survival = columns_to_numpy(
        active_steps.select(*columns).toArrow(), *columns
    )
    values = np.ones(trees.feature.shape)
    values[tree, node] = survival
    return values
