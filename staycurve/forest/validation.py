"""Out-of-sample evaluation of survival forests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.tiles import map_curves
from staycurve.forest.training_set import TrainingSet
from staycurve.functions.arrays import columns_to_numpy
from staycurve.operators.brier import brier_score, with_censoring_weights
from staycurve.operators.concordance import concordance
from staycurve.operators.curves import evaluate_on_grid
from staycurve.operators.grids import TimeGrid
from staycurve.operators.sampling import N_FOLDS, assign_folds
from staycurve.operators.scaling import FeatureScaler
from staycurve.runtime import run_concurrently, materialize, create_local_frame
from staycurve.schemas import FEATURES, KEY

_LOSS_COLUMNS = (
    "event_loss",
    "survivor_loss",
    "event_weight",
    "n_survivors",
    "n_subjects",
)


class Folds:
    """Subjects split into cross-validation folds.

    Each fold's forest is fitted on the other folds only. This includes its bins and, unless a
    shared ``scaler`` is given, its feature scaling. Folds are prepared together and trained
    concurrently.
    """

    def __init__(
        self,
        subjects: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: ForestSettings = DEFAULT_FOREST,
        n_folds: int = N_FOLDS,
        scaler: FeatureScaler | None = None,
    ) -> None:
        self.rows = materialize(assign_folds(subjects, n_folds))
        self.n_rows = self.rows.count()
        self.features = features
        self.settings = settings
        self.scaler = scaler
        self.numbers = range(1, n_folds + 1)
        self.last = n_folds

    def training(self, fold: int) -> DataFrame:
        """Return the training split: all subjects outside ``fold``."""
        return self.rows.filter(col("fold") != fold)

    def test(self, fold: int) -> DataFrame:
        """Return the test split: the subjects in ``fold``."""
        return self.rows.filter(col("fold") == fold)

    def n_test(self, fold: int) -> int:
        """Return the number of subjects assigned to ``fold``."""
        return len(range(fold - 1, self.n_rows, len(self.numbers)))

    def fit(self, fold: int) -> SurvivalForest:
        """Fit a forest with ``fold`` held out."""
        return SurvivalForest.of(self._prepare([fold], self.settings)[fold])

    def fit_all(self) -> dict[int, SurvivalForest]:
        """Fit one forest per fold, keyed by the held-out fold."""
        train_sets = self._prepare(self.numbers, self.settings)
        return dict(
            zip(
                self.numbers,
                self._each(lambda fold: SurvivalForest.of(train_sets[fold])),
            )
        )

    def predict(
        self,
        forests: Mapping[int, SurvivalForest],
        **columns: Callable[[SurvivalForest], Column],
    ) -> DataFrame:
        """Return all subjects with their out-of-fold predictions."""

        def predict_fold(fold: int) -> DataFrame:
            predictions = {
                name: build_expr(forests[fold]) for name, build_expr in columns.items()
            }
            return self.test(fold).withColumns(predictions).drop(*self.features)

        return materialize(reduce(DataFrame.union, self._each(predict_fold)))

    def scores(self, risks_df: DataFrame) -> DataFrame:
        """Return each fold's split sizes and ``c_index``, plus the unweighted mean across folds."""
        concordance_df = concordance(
            risks_df, ["fold"], sizes=(self.n_test(1), self.n_rows)
        )
        score_rows = concordance_df.select("fold", "c_index").collect()
        c_indexes = {
            row.fold: row.c_index for row in score_rows if row.c_index is not None
        }
        mean = fmean(c_indexes.values()) if c_indexes else None
        rows = [
            (
                fold,
                self.n_rows - self.n_test(fold),
                self.n_test(fold),
                c_indexes.get(fold),
                mean,
            )
            for fold in self.numbers
        ]
        schema = "fold int, n_train bigint, n_test bigint, c_index double, mean_c_index double"
        return create_local_frame(self.rows.sparkSession, rows, schema)

    def tune(self, tree_counts: Sequence[int], depths: Sequence[int]) -> DataFrame:
        """Cross-validate a grid of tree counts and depths, and mark the best as ``chosen``.

        Smaller and shallower forests are subsets of the largest, so each fold trains only that one.
        Ties are broken by fewer trees, then by smaller depth.
        """
        max_settings = replace(
            self.settings, n_trees=max(tree_counts), max_depth=max(depths)
        )
        grid = [
            (n_trees, depth)
            for n_trees in sorted(tree_counts)
            for depth in sorted(depths)
        ]
        train_sets = self._prepare(self.numbers, max_settings)

        def predict_fold_risks(fold: int) -> DataFrame:
            forests = SurvivalForest.grow(train_sets[fold], depths)
            risk_columns = [
                forests[depth].first_trees(n_trees).risk() for n_trees, depth in grid
            ]
            exploded_risks = posexplode(array(*risk_columns)).alias("option", "risk")
            return self.test(fold).select("fold", "time_us", "event", exploded_risks)

        sizes = (self.n_test(1), self.n_rows * len(grid))
        risks_df = reduce(DataFrame.union, self._each(predict_fold_risks))
        concordance_df = concordance(risks_df, ["option", "fold"], sizes=sizes)
        score_rows = concordance_df.select("option", "c_index").dropna().collect()
        summaries = [
            _mean_min_max([row.c_index for row in score_rows if row.option == option])
            for option in range(len(grid))
        ]
        best_index = np.argmax(
            [-1 if mean is None else mean for mean, _, _ in summaries]
        )
        return create_local_frame(
            self.rows.sparkSession,
            [
                (*grid[i], *summary, i == best_index)
                for i, summary in enumerate(summaries)
            ],
            "n_trees int, max_depth int, mean_c_index double, min_c_index double, "
            "max_c_index double, chosen boolean",
        )

    def _prepare(
        self, folds: Sequence[int], settings: ForestSettings
    ) -> dict[int, TrainingSet]:
        return TrainingSet.without_each(
            self.rows, folds, self.features, settings, self.scaler
        )

    def _each(self, func: Callable[[int], object]) -> list:
        return run_concurrently(
            self.rows.sparkSession, *(partial(func, fold) for fold in self.numbers)
        )


def forest_brier(
    model: SurvivalForest, test_df: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Compute the model and baseline Brier scores on ``test_df`` at each grid time.

    The baseline is the overall training survival curve. Losses are pre-aggregated per tile, so
    individual predictions are never materialized or shuffled.
    """
    input_df = test_df.select(KEY, "time_us", "event", *model.scaler.features)
    weighted_df = materialize(with_censoring_weights(input_df, model.timeline))
    schema = "time_us bigint, " + ", ".join(f"{name} double" for name in _LOSS_COLUMNS)
    losses_df = (
        map_curves(model, weighted_df, grid, _tile_losses, schema, sums_rows=True)
        .groupBy("time_us")
        .agg(*(F.sum(name).alias(name) for name in _LOSS_COLUMNS))
    )
    event_loss, survivor_loss, event_weight, n_survivors, n_subjects = map(
        col, _LOSS_COLUMNS
    )
    survival = col("survival")
    baseline = brier_score(
        survival**2 * event_weight, (1 - survival) ** 2 * n_survivors, n_subjects
    )
    return losses_df.join(evaluate_on_grid(model.timeline, grid), "time_us").select(
        "time_us",
        brier_score(event_loss, survivor_loss, n_subjects).alias("brier"),
        baseline.alias("baseline_brier"),
    )


def _tile_losses(
    subjects: pa.Table, times: np.ndarray, survival: np.ndarray
) -> pa.Table:
    durations, weights = columns_to_numpy(subjects, "time_us", "weight")
    is_survivor = durations[:, None] > times
    partial_sums = [
        weights @ (survival**2 * ~is_survivor),
        ((1 - survival) ** 2 * is_survivor).sum(axis=0),
        weights @ ~is_survivor,
        is_survivor.sum(axis=0, dtype=float),
        np.full(len(times), float(len(durations))),
    ]
    return pa.table([times, *partial_sums], ["time_us", *_LOSS_COLUMNS])


def _mean_min_max(
    values: Sequence[float],
) -> tuple[float | None, float | None, float | None]:
    return (fmean(values), min(values), max(values)) if values else (None, None, None)
