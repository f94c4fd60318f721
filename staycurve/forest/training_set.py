"""Forest training data, prepared once and reused across all training passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, expr, lit

from staycurve.forest.settings import ForestSettings
from staycurve.forest.timeline import build_timeline
from staycurve.functions.stats import draw
from staycurve.operators.binning import QuantileCuts, group_cuts_by_column
from staycurve.operators.quantiles import compute_bin_edges, unpivot_features
from staycurve.operators.scaling import FeatureScaler, fit_fold_scalers
from staycurve.runtime import run_concurrently, materialize, choose_task_count
from staycurve.schemas import KEY

# Approximate maximum training rows per partition. Tasks process them one chunk at a time.
PARTITION_ROWS = 500_000
CHUNK_ROWS = 30_000


@dataclass(frozen=True)
class TrainingRows:
    """Materialized training rows and their timeline.

    ``rows`` has the columns ``draw``, ``time_us``, ``event`` and ``values`` (imputed features).
    """

    rows: DataFrame
    n_rows: int
    scaler: FeatureScaler
    timeline: DataFrame
    """The life table. ``event_times_left`` counts the event times at or after each duration."""
    settings: ForestSettings


@dataclass(frozen=True)
class TrainingSet(TrainingRows):
    """Training rows with the bin boundaries used by the split search."""

    thresholds: list[np.ndarray]
    """Candidate split thresholds for each feature, in its original units."""
    time_edges: np.ndarray
    """Event time quantiles, used as the lower edges of the split search's time bins."""

    @classmethod
    def of(
        cls,
        subjects: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        scaler: FeatureScaler | None = None,
        key: str = KEY,
    ) -> TrainingSet:
        """Build a training set. ``subjects`` is scanned repeatedly, so it should be cheap to read.

        Means and scales are fitted on it, unless a ``scaler`` for the same features is given.
        """
        single_fold_df = subjects.withColumn("fold", lit(1))
        return cls.without_each(single_fold_df, [0], features, settings, scaler, key)[0]

    @classmethod
    def without_each(
        cls,
        subjects: DataFrame,
        folds: Sequence[int],
        features: Sequence[str],
        settings: ForestSettings,
        scaler: FeatureScaler | None = None,
        key: str = KEY,
    ) -> dict[int, TrainingSet]:
        """Build a training set for each of ``folds``, holding out the subjects in that ``fold``.

        The sets share every pass and one materialized copy of the rows, but each computes its
        means, bins and timeline from its own training subjects only.
        """
        spark = subjects.sparkSession
        exploded_df = subjects.withColumns(
            {
                "left_out": explode(array_remove(lit(list(folds)), col("fold"))),
                "event_us": expr("IF(event, time_us, NULL)"),
            }
        )
        unpivoted_df = unpivot_features(
            exploded_df, [*features, "event_us"], keep=["left_out"]
        )

        def materialize_rows() -> tuple[DataFrame, dict[int, int]]:
            fold_sizes = dict(subjects.groupBy("fold").count().collect())
            bootstrap_draw = draw("bootstrap", settings.seed, key).alias("draw")
            rows = subjects.select(
                bootstrap_draw, "time_us", "event", "fold", *features
            )
            n_tasks = choose_task_count(
                spark, sum(fold_sizes.values()), fewest=2_000, most=PARTITION_ROWS
            )
            # Cluster rows by time so each chunk emits output for only a few periods and time bins.
            partitioned_df = rows.repartitionByRange(n_tasks, "time_us", "draw")
            return (
                materialize(partitioned_df.sortWithinPartitions("time_us")),
                fold_sizes,
            )

        (rows, fold_sizes), scalers, bin_edges, timelines = run_concurrently(
            spark,
            materialize_rows,
            lambda: {} if scaler else fit_fold_scalers(subjects, features, folds),
            compute_bin_edges(
                unpivoted_df, settings.n_bins, ["left_out", "feature"]
            ).toArrow,
            lambda: build_timeline(exploded_df, ["left_out"]),
        )

        def build_training_set(fold: int) -> TrainingSet:
            fold_scaler = scalers.get(fold, scaler)
            fold_edges = bin_edges.filter(pc.field("left_out") == fold)
            imputed = fold_scaler.filled_array().alias("values")
            return cls(
                rows=rows.filter(col("fold") != fold).select(
                    "draw", "time_us", "event", imputed
                ),
                n_rows=sum(fold_sizes.values()) - fold_sizes.get(fold, 0),
                scaler=fold_scaler,
                timeline=timelines.filter(col("left_out") == fold).drop("left_out"),
                settings=settings,
                thresholds=list(
                    map(_split_thresholds, group_cuts_by_column(fold_edges, features))
                ),
                time_edges=group_cuts_by_column(
                    fold_edges.filter(fold_edges["is_quantile"]), ["event_us"]
                )[0].values,
            )

        return {fold: build_training_set(fold) for fold in folds}


def _split_thresholds(cuts: QuantileCuts) -> np.ndarray:
    """Return the midpoint between each quantile and the next value.

    A minimum margin avoids splitting values that differ only by rounding error.
    """
    midpoints = cuts.values / 2 + cuts.next_values / 2
    thresholds = np.maximum(midpoints, cuts.values + 1e-9 * np.abs(cuts.values))
    return np.unique(thresholds[np.isfinite(thresholds)])
