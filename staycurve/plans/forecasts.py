"""Jobs that fit the survival forest on all labelled restaurants and generate predictions.

If ``model_dir`` is provided, jobs load the saved forest instead of fitting a new one.

Features describe the end of a customer's observed lifetime, while survival time is measured from
sign-up. This leakage makes scores on these rows optimistic; use ``churn_backtest`` to measure
actual forecast performance.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from staycurve.catalog import job
from staycurve.forest.leaves import node_counts
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.tiles import predict_at_own_times, predict_points
from staycurve.forest.training_set import TrainingSet
from staycurve.functions.times import to_days
from staycurve.operators.ordered import with_row_number
from staycurve.operators.outlook import compute_churn_outlook
from staycurve.plans.inputs import Inputs
from staycurve.runtime import repartition_to_cores
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF, HORIZON_DAYS, MONTHLY_GRID
from staycurve.sources.folders import resolve_output_folder
from staycurve.sources.model_store import load_model, save_model


@job
def survival_forest_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    store_dir: str | None = None,
) -> DataFrame:
    """Train the forest, save it with its leaf curves as ``model``, and return its nodes."""
    training_set = TrainingSet.of(
        Inputs(spark, data_dir, as_of).training_rows, FEATURES, forest
    )
    model = SurvivalForest.of(training_set)
    save_model(model, resolve_output_folder(spark, store_dir) / "model")
    nodes = spark.createDataFrame(model.nodes())
    nodes_with_counts = nodes.join(
        node_counts(training_set, model.trees), ["tree", "node"], "left"
    )
    return nodes_with_counts.fillna(0, ["n_rows", "n_events"])


@job
def predict_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a risk score for each restaurant; higher scores indicate earlier churn."""
    inputs = Inputs(spark, data_dir, as_of)
    model = inputs.model(model_dir, forest)
    features_df = repartition_to_cores(inputs.features, KEY)
    return features_df.select(
        KEY, "survival_days", "is_deleted", model.risk().alias("risk")
    )


@job
def predict_survival_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each restaurant's survival probability at 30-day intervals."""
    inputs = Inputs(spark, data_dir, as_of)
    model = inputs.model(model_dir, forest)
    features_df = repartition_to_cores(inputs.features, KEY)
    predictions = predict_points(
        model, features_df.select(KEY, *model.scaler.features), MONTHLY_GRID
    )
    return predictions.select(
        KEY, to_days("time_us").cast("int").alias("time_days"), "survival"
    )


@job
def churn_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    horizon_days: float = HORIZON_DAYS,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank active customers by churn probability within ``horizon_days``, with MRR at risk."""
    inputs = Inputs(spark, data_dir, as_of)
    model = inputs.model(model_dir, forest)
    outlook = compute_forest_outlook(
        model, inputs.training_rows, horizon_days, keep=["mrr"]
    ).select(
        KEY,
        "age_days",
        "mrr",
        "survival_now",
        "survival_later",
        "churn_probability",
        (col("mrr") * col("churn_probability")).alias("mrr_at_risk"),
    )
    return with_row_number(outlook, [desc("churn_probability"), KEY], "place")


@job
def model_store_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    store_dir: str | None = None,
) -> DataFrame:
    """Save a fitted forest as ``model`` and return its predictions before and after reloading."""
    inputs = Inputs(spark, data_dir, as_of)
    model_folder = resolve_output_folder(spark, store_dir) / "model"
    fitted_model = SurvivalForest.fit(inputs.training_rows, settings=forest)
    save_model(fitted_model, model_folder)
    loaded_model = load_model(model_folder)
    return repartition_to_cores(inputs.features, KEY).select(
        KEY,
        fitted_model.risk().alias("risk_before"),
        loaded_model.risk().alias("risk_after"),
        fitted_model.survival_at(HORIZON_DAYS).alias("survival_before"),
        loaded_model.survival_at(HORIZON_DAYS).alias("survival_after"),
    )


def compute_forest_outlook(
    model: SurvivalForest,
    subjects: DataFrame,
    horizon_days: float,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run ``compute_churn_outlook`` using each active subject's predicted survival curve."""
    return compute_churn_outlook(
        subjects, partial(predict_at_own_times, model), horizon_days, [KEY, *keep]
    )
