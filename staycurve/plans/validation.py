"""Jobs that evaluate the survival forest on out-of-sample data."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit

from staycurve.catalog import job
from staycurve.forest.importance import N_REPEATS, feature_importance
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.validation import Folds, forest_brier
from staycurve.functions.times import moment
from staycurve.operators.brier import reindex_to_grid
from staycurve.operators.calibration import compute_calibration, evaluate_forecasts
from staycurve.operators.grids import build_followup_grid
from staycurve.plans.forecasts import compute_forest_outlook
from staycurve.plans.inputs import Inputs
from staycurve.runtime import materialize
from staycurve.schemas import POINT_IN_TIME_FEATURES, KEY
from staycurve.settings import AS_OF, BACKTEST_CUTOFF, HALF_DAY_GRID, HORIZON_DAYS
from staycurve.sources.folders import resolve_output_folder


@job
def cross_validated_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute out-of-fold risk scores for labelled restaurants and the C-index of each fold."""
    folds = Folds(Inputs(spark, data_dir, as_of).training_rows, settings=forest)
    predictions = folds.predict(folds.fit_all(), risk=SurvivalForest.risk)
    return predictions.join(broadcast(folds.scores(predictions)), "fold").select(
        KEY,
        "survival_days",
        "is_deleted",
        "fold",
        "risk",
        col("c_index").alias("fold_c_index"),
        "mean_c_index",
    )


@job
def forest_brier_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the forest and baseline Brier scores over time on the last fold.

    The baseline is the overall survival curve. Writes the scores to ``brier_curve`` and their
    unweighted means to ``mean_brier``.
    """
    output = resolve_output_folder(spark, output_dir)
    folds = Folds(Inputs(spark, data_dir, as_of).training_rows, settings=forest)
    curve = output.write_table(
        "brier_curve", compute_half_day_brier(folds, folds.fit(folds.last))
    )
    means = (avg(name).alias(f"mean_{name}") for name in ("brier", "baseline_brier"))
    output.write_table("mean_brier", curve.agg(*means))
    return curve


@job
def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_repeats: int = N_REPEATS,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Rank features by the drop in the last fold's C-index when each is permuted."""
    folds = Folds(Inputs(spark, data_dir, as_of).training_rows, settings=forest)
    return feature_importance(folds.fit(folds.last), folds.test(folds.last), n_repeats)


@job
def forest_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    horizon_days: float = HORIZON_DAYS,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compare out-of-fold survival predictions with observed survival by decile."""
    folds = Folds(Inputs(spark, data_dir, as_of).training_rows, settings=forest)
    forests = folds.fit_all()
    predictions = folds.predict(
        forests, survival=lambda model: model.survival_at(horizon_days)
    )
    return compute_calibration(predictions, horizon_days).withColumnRenamed(
        "group", "decile"
    )


@job
def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    tree_counts: Sequence[int] = (25, 100),
    depths: Sequence[int] = (2, 5, 10),
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Tune the number of trees and tree depth by cross-validated C-index."""
    folds = Folds(Inputs(spark, data_dir, as_of).training_rows, settings=forest)
    return folds.tune(tree_counts, depths)


@job
def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = BACKTEST_CUTOFF,
    horizon_days: float = HORIZON_DAYS,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Forecast churn from data as of ``cutoff`` and join the outcomes observed over the horizon."""
    inputs = Inputs(spark, data_dir)
    subjects = inputs.past_subjects(cutoff)
    model = SurvivalForest.fit(subjects, POINT_IN_TIME_FEATURES, forest)
    outlook = compute_forest_outlook(model, subjects, horizon_days)

    churned_by_horizon = col("deleted_at") <= moment(
        cutoff + timedelta(days=horizon_days)
    )
    outcomes = inputs.restaurants.select(
        col("id").alias(KEY),
        coalesce(churned_by_horizon, lit(False)).alias("cancelled"),
    )
    return outlook.join(outcomes, KEY).select(
        KEY, "age_days", "churn_probability", "cancelled"
    )


@job
def backtest_skill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = BACKTEST_CUTOFF,
    horizon_days: float = HORIZON_DAYS,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute summary metrics from the backtest to assess the churn watchlist's reliability."""
    options = {"cutoff": cutoff, "horizon_days": horizon_days, "forest": forest}
    return evaluate_forecasts(materialize(churn_backtest(spark, data_dir, **options)))


def compute_half_day_brier(folds: Folds, model: SurvivalForest) -> DataFrame:
    """Return the last fold's Brier curve, null outside the shared train/test follow-up period."""
    test_df = folds.test(folds.last)
    grid = HALF_DAY_GRID.within(
        build_followup_grid(folds.training(folds.last), test_df)
    )
    scores = forest_brier(model, test_df, grid)
    return reindex_to_grid(scores, HALF_DAY_GRID, ["brier", "baseline_brier"])
