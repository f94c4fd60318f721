"""Recurring production jobs: monthly batch scoring and model promotion."""

import json
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from staycurve.catalog import job
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.validation import Folds
from staycurve.functions.times import month_starts
from staycurve.operators.ordered import with_row_number
from staycurve.operators.screening import screen_features_exact
from staycurve.plans.forecasts import compute_forest_outlook
from staycurve.plans.inputs import Inputs
from staycurve.runtime import run_concurrently, materialize
from staycurve.schemas import POINT_IN_TIME_FEATURES, KEY
from staycurve.settings import AS_OF, BACKTEST_CUTOFF, HORIZON_DAYS
from staycurve.sources.folders import Folder, resolve_output_folder
from staycurve.sources.model_store import (
    has_model,
    get_latest_version,
    load_model,
    save_model,
)
from staycurve.sources.versions import VersionStore


@job
def monthly_rescoring(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_months: int = 8,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score active customers at the last ``n_months`` month starts and report score changes.

    Uses the model in ``model_dir`` if given. Otherwise uses the store's ``model``, training it on
    data as of the earliest scoring date if it does not exist. For scheduled runs, pass
    ``model_dir`` and ``n_months=1``. Results are written to ``predictions``.
    """
    inputs = Inputs(spark, data_dir)
    store = resolve_output_folder(spark, store_dir)
    months = month_starts(as_of, n_months)
    model_folder = store / "model" if model_dir is None else Folder(spark, model_dir)
    if model_dir is None and not has_model(model_folder):
        train_df = inputs.past_subjects(months[0])
        save_model(
            SurvivalForest.fit(train_df, POINT_IN_TIME_FEATURES, forest), model_folder
        )
    history = PredictionHistory(store / "predictions")
    run_concurrently(
        spark,
        *(
            partial(score_month, inputs, model_folder, month, history)
            for month in months
        ),
    )
    return history.with_changes([month.date() for month in months]).select(
        "as_of",
        KEY,
        "age_days",
        "risk",
        "churn_probability",
        "probability_change",
        "place",
    )


class PredictionHistory:
    """Versioned predictions by scoring date. A rerun supersedes a run only once committed."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def dates(self) -> list[date]:
        """Return the dates that have a committed run, in order."""
        run_dates = map(date.fromisoformat, self._folder.names())
        return [
            run_date for run_date in run_dates if self._versions(run_date).committed()
        ]

    def write(self, run_date: date, predictions: DataFrame) -> None:
        """Write the predictions for ``run_date`` as a new version."""
        versions = self._versions(run_date)
        with versions.attempt(versions.next_number()) as (folder, _):
            predictions.withColumn("as_of", lit(run_date)).write.parquet(folder.path)

    def read(self, run_date: date) -> DataFrame:
        """Read the latest committed predictions for ``run_date``."""
        versions = self._versions(run_date)
        return self._folder.spark.read.parquet(
            versions.folder(versions.committed()[-1]).path
        )

    def with_changes(self, days: Sequence[date]) -> DataFrame:
        """Union the runs for ``days``, adding ``probability_change`` since the prior stored run."""
        run_dates = self.dates()

        def compare_with_previous(run_date: date) -> DataFrame:
            current = self.read(run_date)
            index = run_dates.index(run_date)
            previous = self.read(run_dates[index - 1]) if index else current.limit(0)
            previous_scores = previous.select(
                KEY, col("churn_probability").alias("before")
            )
            change = col("churn_probability") - col("before")
            # Force a sort-merge join: each two-column projection looks small enough to broadcast,
            # but the broadcasts add up across runs.
            joined = current.join(previous_scores.hint("merge"), KEY, "left")
            return joined.withColumn("probability_change", change)

        return reduce(DataFrame.union, map(compare_with_previous, days)).drop("before")

    def _versions(self, run_date: date) -> VersionStore:
        return VersionStore(self._folder / run_date.isoformat())


def score_month(
    inputs: Inputs, saved: Folder, as_of: datetime, history: PredictionHistory
) -> None:
    """Score customers active at ``as_of`` with the latest saved model and write to ``history``."""
    version = get_latest_version(saved)
    model = load_model(saved, version)
    subjects = inputs.past_subjects(as_of)
    active = subjects.filter("NOT event").withColumn("risk", model.risk())
    outlook = materialize(
        compute_forest_outlook(model, active, HORIZON_DAYS, keep=["risk"])
    )
    ranked = with_row_number(outlook, [desc("churn_probability"), KEY], "place")
    model_path = lit(VersionStore(saved).folder(version).path)
    history.write(as_of.date(), ranked.withColumn("model", model_path))


@job
def model_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    first_model_as_of: datetime = BACKTEST_CUTOFF,
    forest: ForestSettings = DEFAULT_FOREST,
    store_dir: str | None = None,
) -> DataFrame:
    """Train a candidate forest and promote it to ``model`` if it outperforms the live model.

    Both are evaluated by C-index on the last fold, which the candidate is not trained on. If the
    store has no model, an initial one is trained as of ``first_model_as_of``, also excluding that
    fold. Every candidate is saved under ``candidates`` with its ``decision.json``, and superseded
    models can still be loaded by version.
    """
    inputs = Inputs(spark, data_dir, as_of)
    store = resolve_output_folder(spark, store_dir)
    folds = Folds(inputs.training_rows, settings=forest)
    model_folder = store / "model"

    def load_or_train_live_model() -> SurvivalForest:
        if not has_model(model_folder):
            past_subjects = inputs.past_subjects(first_model_as_of)
            train_df = materialize(
                past_subjects.join(folds.test(folds.last), KEY, "left_anti")
            )
            save_model(SurvivalForest.fit(train_df, settings=forest), model_folder)
        return load_model(model_folder)

    live, candidate = run_concurrently(
        spark, load_or_train_live_model, lambda: folds.fit(folds.last).materialized()
    )
    risk_columns = {"live_risk": live.risk(), "candidate_risk": candidate.risk()}
    scored = materialize(folds.rows.withColumns(risk_columns))
    metrics = screen_features_exact(
        scored.filter(col("fold") == folds.last), list(risk_columns)
    )
    live_score, candidate_score = map(
        dict(metrics.select("feature", "c_index").collect()).get, risk_columns
    )
    c_indexes = {"live_c_index": live_score, "candidate_c_index": candidate_score}
    promoted = (
        None not in (live_score, candidate_score) and candidate_score > live_score
    )

    decision = json.dumps(
        c_indexes
        | {"live_version": get_latest_version(model_folder), "promoted": promoted}
    )
    for folder in [store / "candidates", *([model_folder] if promoted else [])]:
        save_model(
            candidate,
            folder,
            lambda version_folder: version_folder.publish_text(
                "decision.json", decision
            ),
        )
    return scored.select(
        KEY,
        "survival_days",
        "is_deleted",
        "fold",
        *risk_columns,
        load_model(model_folder).risk().alias("served_risk"),
        *(lit(value).cast("double").alias(name) for name, value in c_indexes.items()),
        lit(promoted).alias("promoted"),
    )
