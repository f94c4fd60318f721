"""End-to-end training job: build features, then train, evaluate and save the model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from staycurve.catalog import job
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.validation import Folds, forest_brier
from staycurve.functions.times import to_days
from staycurve.operators.grids import build_followup_grid
from staycurve.operators.labels import label_counts, to_labelled_subjects
from staycurve.operators.sampling import split_holdout
from staycurve.operators.scaling import FeatureScaler
from staycurve.plans.inputs import Inputs
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF, HOLDOUT_ROWS, TRAINING_HOLDOUT_SEED
from staycurve.sources.feature_csv import read_feature_csv, write_feature_csv
from staycurve.sources.folders import Folder, resolve_output_folder
from staycurve.sources.model_store import (
    has_model,
    get_latest_version,
    load_model,
    save_model,
)
from staycurve.sources.versions import VersionStore


@job
def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    output_dir: str | None = None,
) -> DataFrame:
    """Split off a holdout set, cross-validate on the rest, and save the last fold's model.

    All folds share a scaler fitted on the full training set. Writes a new version of ``model``,
    whose folder also contains ``holdout`` (CSV), ``label_counts`` and the last fold's daily
    ``brier_curve``. These outputs are committed atomically. Returns the C-index of each fold.
    """
    output = resolve_output_folder(spark, output_dir)
    features = Inputs(spark, data_dir, as_of).features
    holdout_df, train_df = split_holdout(features, HOLDOUT_ROWS, TRAINING_HOLDOUT_SEED)
    subjects = to_labelled_subjects(train_df).select(KEY, "time_us", "event", *FEATURES)
    folds = Folds(
        subjects, settings=forest, scaler=FeatureScaler.fit(subjects, FEATURES)
    )
    forests = folds.fit_all()
    model = forests[folds.last].materialized()
    test_df = folds.test(folds.last)

    def write_brier_curve(version_folder: Folder) -> float | None:
        scores = forest_brier(
            model, test_df, build_followup_grid(folds.training(folds.last), test_df)
        )
        curve = scores.select(
            to_days("time_us").alias("time_days"), "brier", "baseline_brier"
        )
        return (
            version_folder.write_table("brier_curve", curve)
            .agg(avg("brier"))
            .first()[0]
        )

    scores, mean_brier, *_ = save_model(
        model,
        output / "model",
        lambda _: folds.scores(folds.predict(forests, risk=SurvivalForest.risk)),
        write_brier_curve,
        lambda version_folder: write_feature_csv(holdout_df, version_folder, "holdout"),
        lambda version_folder: version_folder.write_table(
            "label_counts", label_counts(train_df)
        ),
    )
    return scores.withColumn("mean_brier", lit(mean_brier).cast("double"))


def get_or_create_training_run(
    inputs: Inputs, training_dir: str | None
) -> tuple[SurvivalForest, DataFrame]:
    """Return the model and holdout set of the latest complete run, training first if needed."""
    output = resolve_output_folder(inputs.spark, training_dir)
    model_folder = output / "model"
    versions = VersionStore(output / "model")
    if not (
        has_model(model_folder)
        and (versions.folder(get_latest_version(model_folder)) / "holdout").exists()
    ):
        train_churn_model(
            inputs.spark, inputs.location, as_of=inputs.as_of, output_dir=output.path
        )
    version = get_latest_version(model_folder)
    return load_model(model_folder, version), read_feature_csv(
        versions.folder(version), "holdout"
    )
