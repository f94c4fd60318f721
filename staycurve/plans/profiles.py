"""Profiling jobs for source tables, features and customer lifetimes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_first

from staycurve.catalog import job
from staycurve.operators.accounts import lifetime_us
from staycurve.operators.activity import last_year_sessions
from staycurve.operators.audit import audit_sources
from staycurve.operators.ordered import with_row_number
from staycurve.operators.profiling import (
    compute_box_plot_stats,
    with_lifetime_box_stats,
    summarize_lifetime_box_stats,
    count_missing_values,
    compute_approx_profile,
)
from staycurve.operators.quantiles import approx_price_quartiles
from staycurve.operators.reports import select_outlier_records
from staycurve.operators.usage import compute_rolling_activity
from staycurve.plans.inputs import Inputs
from staycurve.runtime import materialize
from staycurve.schemas import FEATURES, KEY
from staycurve.settings import AS_OF
from staycurve.sources.folders import resolve_output_folder


@job
def source_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count source rows with missing or invalid IDs, timestamps and prices."""
    sources = Inputs(spark, data_dir).open("restaurants", "users", "sessions", "bills")
    return audit_sources(*sources, as_of)


@job
def missing_profile(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count missing values for each model feature in the feature table."""
    counts = count_missing_values(
        Inputs(spark, data_dir, as_of).build_features(), FEATURES
    )
    n_rows = col("n_values") + col("missing")
    return counts.select("feature", "missing", n_rows.alias("n_rows"))


@job
def lifetime_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics for customer lifetime and write the ``outliers`` table."""
    lifetimes = _load_lifetimes_with_box_stats(Inputs(spark, data_dir, as_of))
    resolve_output_folder(spark, output_dir).write_table(
        "outliers", select_outlier_records(lifetimes)
    )
    return summarize_lifetime_box_stats(lifetimes)


@job
def lifetime_outliers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return restaurants whose lifetime falls outside the box plot fences."""
    return select_outlier_records(
        _load_lifetimes_with_box_stats(Inputs(spark, data_dir, as_of))
    )


@job
def lifetime_ranking(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank all restaurants by lifetime in descending order, nulls first."""
    lifetimes = Inputs(spark, data_dir, as_of).accounts.select(
        KEY, "fantasy_name", "survival_days", lifetime_us(as_of).alias("time_us")
    )
    return with_row_number(lifetimes, [desc_nulls_first("time_us"), KEY], "place").drop(
        "time_us"
    )


@job
def feature_box_profile(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute exact box plot statistics per feature for churned and active restaurants."""
    return compute_box_plot_stats(
        Inputs(spark, data_dir, as_of).training_rows, FEATURES, "is_deleted"
    )


@job
def approx_feature_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of lifetime and every feature in a single pass."""
    features = Inputs(spark, data_dir, as_of).build_features()
    return compute_approx_profile(features, ["survival_days", *FEATURES], rank_error)


@job
def approx_ticket_quartiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.01
) -> DataFrame:
    """Compute approximate quartiles of each restaurant's session totals over the last year.

    Quartiles are robust to data entry errors.
    """
    inputs = Inputs(spark, data_dir)
    return (
        last_year_sessions(inputs.sessions, inputs.anchors)
        .groupBy(KEY)
        .agg(
            count("*").alias("n_sessions"), *approx_price_quartiles("cents", rank_error)
        )
    )


@job
def approx_active_restaurants(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct restaurants with a paid session in the trailing ``days``, for each date."""
    return compute_rolling_activity(Inputs(spark, data_dir).sessions, days)


def _load_lifetimes_with_box_stats(inputs: Inputs) -> DataFrame:
    lifetimes = inputs.build_features().select(
        KEY, "fantasy_name", "survival_days", "is_deleted"
    )
    return with_lifetime_box_stats(materialize(lifetimes))
