"""Jobs that evaluate simple baseline models for comparison with the survival forest."""

from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from staycurve.catalog import job
from staycurve.operators.brier import compute_group_model_brier, reindex_to_grid
from staycurve.operators.cohorts import COHORTS, tag_cohorts, with_segment
from staycurve.operators.concordance import concordance
from staycurve.operators.grids import build_followup_grid
from staycurve.operators.profiling import reindex_to_features
from staycurve.operators.scaling import FeatureScaler
from staycurve.operators.screening import screen_features_approx, screen_features_exact
from staycurve.operators.splits import MAX_DEPTH, best_splits, grow_tree
from staycurve.plans.inputs import Inputs
from staycurve.runtime import materialize, create_local_frame
from staycurve.schemas import FEATURES, PRODUCT_FLAGS
from staycurve.settings import AS_OF, HALF_DAY_GRID


@job
def concordance_index(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the C-index of a baseline in which fewer lifetime sessions means higher risk."""
    risk = -col("sessions_count").cast("double")
    scored_df = Inputs(spark, data_dir, as_of).subjects.select(
        "time_us", "event", risk.alias("risk")
    )
    return concordance(materialize(scored_df)).drop("n_rows")


@job
def feature_concordance(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each feature's univariate C-index; below 0.5, higher values mean later churn."""
    results = screen_features_exact(
        Inputs(spark, data_dir, as_of).training_rows, FEATURES
    )
    metrics = results.select("feature", "n_rows", "comparable", "c_index")
    return reindex_to_features(metrics, FEATURES).fillna(0, ["n_rows", "comparable"])


@job
def approx_concordance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    max_error: float = 0.005
) -> DataFrame:
    """Estimate the C-index per feature and cohort, to within ``max_error``."""
    members = tag_cohorts(Inputs(spark, data_dir, as_of).training_rows)
    results = screen_features_approx(members, FEATURES, ["cohort"], max_error)
    pairs = create_local_frame(
        spark, product(COHORTS, FEATURES), "cohort string, feature string"
    )
    return pairs.join(results, ["cohort", "feature"], "left").fillna(0, ["n_rows"])


@job
def baseline_brier_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the Brier score over time, using each segment's survival curve as the prediction."""
    subjects = with_segment(_load_subjects_with_flags(Inputs(spark, data_dir, as_of)))
    grid = HALF_DAY_GRID.within(build_followup_grid(subjects))
    scores = compute_group_model_brier(subjects, {"segment": col("segment")}, grid)
    return reindex_to_grid(scores, HALF_DAY_GRID, ["brier"])


@job
def flag_mean_brier(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean daily Brier score of survival curves stratified by each product flag."""
    subjects = _load_subjects_with_flags(Inputs(spark, data_dir, as_of))
    models = {"none": lit(0)} | {flag: col(flag) for flag in PRODUCT_FLAGS}
    grid = build_followup_grid(subjects)
    scores = compute_group_model_brier(subjects, models, grid)
    mean_scores = scores.groupBy("model").agg(avg("brier").alias("mean_brier"))
    models_df = create_local_frame(
        spark, product(models, [grid.size]), "model string, grid_points bigint"
    )
    return models_df.join(mean_scores, "model", "left")


@job
def best_logrank_splits(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the split threshold with the highest log-rank score for each feature."""
    return best_splits(_impute_training_rows(Inputs(spark, data_dir, as_of)), FEATURES)


@job
def survival_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Fit a single deterministic, interpretable survival tree."""
    return grow_tree(
        _impute_training_rows(Inputs(spark, data_dir, as_of)), FEATURES, max_depth
    )


def _load_subjects_with_flags(inputs: Inputs) -> DataFrame:
    return materialize(inputs.subjects.select("time_us", "event", *PRODUCT_FLAGS))


def _impute_training_rows(inputs: Inputs) -> DataFrame:
    return FeatureScaler.fit(inputs.training_rows, FEATURES).fill(inputs.training_rows)
