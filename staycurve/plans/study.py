"""Exploratory analysis of one feature table: profiling, cross-validation and cohort tests."""

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from staycurve.catalog import job
from staycurve.forest.importance import feature_importance
from staycurve.forest.model import SurvivalForest
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.forest.validation import Folds
from staycurve.operators.labels import to_labelled_subjects
from staycurve.operators.logrank import compare_cohorts
from staycurve.operators.profiling import (
    with_lifetime_box_stats,
    summarize_lifetime_box_stats,
    count_missing_values,
)
from staycurve.operators.reports import (
    select_club_chain_records,
    select_outlier_records,
)
from staycurve.operators.sampling import split_holdout
from staycurve.plans.cohorts import compute_arm_curves
from staycurve.plans.inputs import Inputs
from staycurve.plans.validation import compute_half_day_brier
from staycurve.runtime import run_concurrently, materialize, create_local_frame
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF, HOLDOUT_ROWS, STUDY_HOLDOUT_SEED
from staycurve.sources.feature_csv import (
    read_snapshot,
    write_feature_csv,
    write_snapshot,
)
from staycurve.sources.folders import Folder, resolve_output_folder

_Metrics = list[tuple[str, str, float | None]]


@job
def survival_study(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    snapshot: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full study and return one row per ``metric`` and ``item``.

    If a ``snapshot`` timestamp is given, features are read from that snapshot and ``data_dir`` is
    the snapshot directory. Otherwise the feature table is built and saved under ``snapshots``.
    Also writes ``holdout`` (CSV), ``outliers``, ``brier_curve``, ``cohort_curves`` and
    ``club_chains``.
    """
    output = resolve_output_folder(spark, output_dir)
    if snapshot is None:
        features = Inputs(spark, data_dir, as_of).features
        write_snapshot(features, output / "snapshots", as_of)
    else:
        features = materialize(read_snapshot(Folder(spark, data_dir), snapshot))
    metric_groups = run_concurrently(
        spark,
        lambda: _run_profiling(features, output),
        lambda: _run_modelling(features, forest, output),
        lambda: _run_cohort_comparisons(features, output),
    )
    return create_local_frame(
        spark, chain(*metric_groups), "metric string, item string, result double"
    )


def _run_profiling(features: DataFrame, output: Folder) -> _Metrics:
    holdout_df, remaining_df = split_holdout(features, HOLDOUT_ROWS, STUDY_HOLDOUT_SEED)
    write_feature_csv(holdout_df, output, "holdout")
    lifetimes = with_lifetime_box_stats(remaining_df)
    output.write_table("outliers", select_outlier_records(lifetimes))
    lifetime_stats = summarize_lifetime_box_stats(lifetimes).first()
    n_rows = features.count()
    missing_counts = count_missing_values(features, FEATURES).collect()
    return [
        ("rows", "", n_rows),
        ("holdout_rows", "", n_rows - lifetime_stats.n_rows),
        ("median_days", "", lifetime_stats.median),
        ("outliers", "", lifetime_stats.outliers),
        *(("missing", row.feature, row.missing) for row in missing_counts),
    ]


def _run_modelling(
    features: DataFrame, settings: ForestSettings, output: Folder
) -> _Metrics:
    folds = Folds(
        to_labelled_subjects(features).select(KEY, "time_us", "event", *FEATURES),
        settings=settings,
    )
    forests = folds.fit_all()
    last_forest = forests[folds.last].materialized()
    scores, importance, brier_curve = run_concurrently(
        output.spark,
        lambda: folds.scores(
            folds.predict(forests, risk=SurvivalForest.risk)
        ).collect(),
        lambda: feature_importance(last_forest, folds.test(folds.last)).collect(),
        lambda: output.write_table(
            "brier_curve", compute_half_day_brier(folds, last_forest)
        ),
    )
    return [
        *(("c_index", str(row.fold), row.c_index) for row in scores),
        ("mean_c_index", "", scores[0].mean_c_index),
        *(("importance", row.feature, row.importance) for row in importance),
        ("mean_brier", "", brier_curve.agg(avg("brier")).first()[0]),
    ]


def _run_cohort_comparisons(features: DataFrame, output: Folder) -> _Metrics:
    subjects = to_labelled_subjects(features)
    output.write_tables(
        cohort_curves=compute_arm_curves(subjects),
        club_chains=select_club_chain_records(features),
    )
    return [
        (metric, result.comparison, result[metric])
        for result in compare_cohorts(subjects).collect()
        for metric in ("chi_square", "p_value")
    ]
