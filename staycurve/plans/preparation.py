"""Preprocessing jobs for training data: labelling, splitting, imputation and scaling."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycurve.catalog import job
from staycurve.operators.labels import label_status
from staycurve.operators.sampling import FOLD_SEED, N_FOLDS, assign_folds, mark_holdout
from staycurve.operators.scaling import (
    FeatureScaler,
    fit_fold_scalers,
    standardize_by_fold,
)
from staycurve.plans.inputs import Inputs
from staycurve.runtime import run_concurrently
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF, HOLDOUT_ROWS, TRAINING_HOLDOUT_SEED
from staycurve.sources.feature_csv import write_feature_csv
from staycurve.sources.folders import Folder, resolve_output_folder


@job
def survival_labels(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each row's event indicator and duration, with a status explaining invalid labels."""
    features = Inputs(spark, data_dir, as_of).build_features()
    return features.select(
        KEY,
        (col("is_deleted") == 1).alias("event"),
        col("survival_days").alias("time_days"),
        label_status().alias("status"),
    )


@job
def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    size: int = HOLDOUT_ROWS,
    seed: int = TRAINING_HOLDOUT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a random sample of feature rows to ``holdout`` (CSV) and the rest to ``training``."""
    output = resolve_output_folder(spark, output_dir)
    flagged = mark_holdout(Inputs(spark, data_dir, as_of).features, size, seed)
    run_concurrently(
        spark,
        lambda: write_feature_csv(flagged.filter("held_out"), output, "holdout"),
        lambda: output.write_table(
            "training", flagged.filter("NOT held_out").drop("held_out")
        ),
    )
    return flagged.select(KEY, "survival_days", "is_deleted", "held_out")


@job
def kfold_assign(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_folds: int = N_FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Randomly assign labelled restaurants to equal-sized cross-validation folds."""
    return assign_folds(
        Inputs(spark, data_dir, as_of).subjects.select(KEY), n_folds, seed
    )


@job
def mean_impute(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Mean-impute missing features in the labelled rows and save the means as ``scaler``."""
    train_df = Inputs(spark, data_dir, as_of).training_rows.select(KEY, *FEATURES)
    return fit_and_save_scaler(train_df, resolve_output_folder(spark, output_dir)).fill(
        train_df
    )


@job
def standardize_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and scale training features to zero mean and unit variance, saving ``scaler``."""
    train_df = Inputs(spark, data_dir, as_of).training_rows.select(KEY, *FEATURES)
    return fit_and_save_scaler(
        train_df, resolve_output_folder(spark, output_dir)
    ).standardize(train_df)


@job
def fold_preprocessing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize each fold with a scaler fitted on the other folds, saving ``fold_scalers``."""
    train_df = assign_folds(
        Inputs(spark, data_dir, as_of).training_rows.select(KEY, *FEATURES)
    )
    scalers = fit_fold_scalers(train_df, FEATURES, range(1, N_FOLDS + 1))
    scaler_stats = (
        scaler.to_frame(spark).select(lit(fold).alias("fold"), "*")
        for fold, scaler in scalers.items()
    )
    resolve_output_folder(spark, output_dir).write_table(
        "fold_scalers", reduce(DataFrame.union, scaler_stats)
    )
    return standardize_by_fold(train_df, scalers).select(KEY, "fold", *FEATURES)


def fit_and_save_scaler(train_df: DataFrame, output: Folder) -> FeatureScaler:
    """Fit a scaler on ``train_df``, save it, and reload it as a downstream job would."""
    scaler_stats = FeatureScaler.fit(train_df, FEATURES).to_frame(output.spark)
    return FeatureScaler.from_frame(output.write_table("scaler", scaler_stats))
