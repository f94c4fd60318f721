"""Jobs that validate input records and score them with a saved model.

Records are read from the ``scoring_lines`` source table, or from the CSV files at ``files`` if that
path is given.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staycurve.catalog import job
from staycurve.forest.model import SurvivalForest
from staycurve.forest.tiles import predict_curves, predict_points
from staycurve.functions.text import yes_no_or_blank
from staycurve.functions.times import to_days
from staycurve.operators.brier import compute_prediction_brier
from staycurve.operators.grids import build_followup_grid
from staycurve.operators.labels import to_labelled_subjects
from staycurve.operators.ordered import with_row_number
from staycurve.operators.profiling import count_missing_values
from staycurve.operators.reports import select_scoring_records
from staycurve.operators.scaling import FeatureScaler
from staycurve.operators.sheets import unpivot_sheet, pivot_to_sheet
from staycurve.plans.inputs import Inputs
from staycurve.plans.preparation import fit_and_save_scaler
from staycurve.plans.training import get_or_create_training_run
from staycurve.runtime import run_concurrently, materialize
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF, MONTHLY_GRID
from staycurve.sources.curve_sheet import read_sheet, write_sheet
from staycurve.sources.folders import Folder, resolve_output_folder
from staycurve.sources.model_store import has_model, load_model, save_model
from staycurve.sources.scoring_lines import select_rejected_lines, select_valid_records


@job
def scoring_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Split input lines into typed ``records`` and ``rejected`` lines with a rejection reason."""
    return _ingest(
        Inputs(spark, data_dir, files=files), resolve_output_folder(spark, output_dir)
    )


@job
def scoring_report(
    spark: SparkSession, data_dir: str, *, files: str | None = None
) -> DataFrame:
    """Report each valid input record with human-readable labels and formatted amounts."""
    records = select_valid_records(Inputs(spark, data_dir, files=files).lines)
    return select_scoring_records(records, keep=["line_id"])


@job
def prepare_scoring_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Impute and standardize the input records using training statistics.

    Uses the scaler of the model in ``model_dir`` if given. Otherwise fits and saves ``scaler``.
    """
    inputs = Inputs(spark, data_dir, as_of, files=files)
    if model_dir is None:
        scaler = fit_and_save_scaler(
            inputs.training_rows, resolve_output_folder(spark, output_dir)
        )
    else:
        scaler = load_model(Folder(spark, model_dir)).scaler
    return scaler.standardize(
        select_valid_records(inputs.lines).select("line_id", KEY, *scaler.features)
    )


@job
def scoring_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Measure input drift as the shift in each feature's mean, in training standard deviations.

    Training statistics come from the model in ``model_dir`` if given, or from the labelled rows.
    """
    inputs = Inputs(spark, data_dir, as_of, files=files)
    if model_dir is None:
        scaler = FeatureScaler.fit(inputs.training_rows, FEATURES)
    else:
        scaler = load_model(Folder(spark, model_dir)).scaler
    train_stats = scaler.to_frame(spark)
    scoring_stats = count_missing_values(select_valid_records(inputs.lines), FEATURES)
    shift = (col("scoring_mean") - col("train_mean")) / col("train_scale")
    return (
        train_stats.selectExpr("feature", "mean AS train_mean", "scale AS train_scale")
        .join(scoring_stats.withColumnRenamed("mean", "scoring_mean"), "feature")
        .withColumn("shift", shift)
    )


@job
def score_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    training_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict full survival curves for the holdout set and return them with observed outcomes.

    ``training_dir`` holds the output of ``train_churn_model``, which runs first if that is missing.
    Writes ``curves``, a ``curve_sheet`` with one column per 30-day step, the raw ``scored_rows``,
    the standardized ``prepared_rows`` and a ``report``.
    """
    model, holdout_df = get_or_create_training_run(
        Inputs(spark, data_dir, as_of), training_dir
    )
    curves = predict_points(model, holdout_df).select(
        KEY,
        "fantasy_name",
        "time_us",
        to_days("time_us").alias("time_days"),
        "survival",
        *_outcome_columns(),
    )
    standardized = model.scaler.standardize(
        holdout_df.select(KEY, *model.scaler.features)
    )
    monthly_curves = predict_curves(model, holdout_df, MONTHLY_GRID).select(
        "fantasy_name", KEY, "survival"
    )
    return resolve_output_folder(spark, output_dir).write_tables(
        curves=curves,
        curve_sheet=pivot_to_sheet(monthly_curves, MONTHLY_GRID.days),
        scored_rows=holdout_df,
        prepared_rows=standardized,
        report=select_scoring_records(holdout_df),
    )["curves"]


@job
def holdout_prediction_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    columns_per_file: int = 1000,
    training_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export full holdout survival curves with one column per time point, and read them back.

    See ``score_holdout`` for ``training_dir``. Writes ``scored_rows`` and ``sheet``. The sheet is
    split across CSV files to stay within spreadsheet column limits.
    """
    model, holdout_df = get_or_create_training_run(
        Inputs(spark, data_dir, as_of), training_dir
    )
    output = resolve_output_folder(spark, output_dir)
    points = predict_points(
        model, holdout_df.select(KEY, "fantasy_name", *model.scaler.features)
    )
    positions = with_row_number(model.durations, ["time_us"], "position")
    write_sheet(
        points.join(positions, "time_us"), output.fresh("sheet"), columns_per_file
    )
    cells = read_sheet(output / "sheet")
    return cells.join(output.write_table("scored_rows", holdout_df), KEY).select(
        KEY, "fantasy_name", *cells.drop(KEY).columns, *_outcome_columns()
    )


@job
def score_feature_files(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a survival curve in 30-day steps for each valid input record.

    Uses the model in ``model_dir`` if given. Otherwise trains and saves one. Writes ``curve_sheet``
    with one column per time point, the scored ``records`` and the ``rejected`` lines.
    """
    inputs = Inputs(spark, data_dir, as_of, files=files)
    output = resolve_output_folder(spark, output_dir)
    model, records = run_concurrently(
        spark,
        lambda: load_or_train_model(inputs, model_dir, output),
        lambda: _ingest(inputs, output),
    )
    features = records.select("fantasy_name", KEY, "line_id", *model.scaler.features)
    sheet = pivot_to_sheet(
        predict_curves(model, features, MONTHLY_GRID, key="line_id"), MONTHLY_GRID.days
    )
    return unpivot_sheet(output.write_table("curve_sheet", sheet)).select(
        "line_id", KEY, "fantasy_name", col("time_days").cast("int"), "survival"
    )


@job
def scoring_brier_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the labelled input records.

    Returns the Brier score in 30-day steps over the follow-up period shared by those records and
    the model's training data.
    """
    inputs = Inputs(spark, data_dir, as_of, files=files)
    model = load_or_train_model(
        inputs, model_dir, resolve_output_folder(spark, output_dir)
    )
    subjects = materialize(
        to_labelled_subjects(select_valid_records(inputs.lines)).drop("fantasy_name")
    )
    grid = MONTHLY_GRID.within(build_followup_grid(subjects, model.durations))
    points = predict_points(model, subjects.drop("time_us"), grid, key="line_id")
    scores = compute_prediction_brier(
        points, subjects, model.timeline, grid, key="line_id"
    )
    return scores.select(to_days("time_us").alias("time_days"), "n_subjects", "brier")


def load_or_train_model(
    inputs: Inputs, model_dir: str | None, output: Folder
) -> SurvivalForest:
    """Load the model from ``model_dir`` if given, else from ``output`` (training it if missing)."""
    if model_dir is not None:
        return load_model(Folder(inputs.spark, model_dir))
    if not has_model(output / "model"):
        save_model(SurvivalForest.fit(inputs.training_rows), output / "model")
    return load_model(output / "model")


def _outcome_columns() -> list[Column]:
    observed_days = col("survival_days").alias("observed_days")
    return [observed_days, yes_no_or_blank("is_deleted").alias("deleted")]


def _ingest(inputs: Inputs, output: Folder) -> DataFrame:
    parsed = materialize(inputs.lines)
    tables = output.write_tables(
        records=select_valid_records(parsed), rejected=select_rejected_lines(parsed)
    )
    return tables["records"]
