"""Jobs that estimate customer retention: overall, by sign-up month and by segment.

A segment is one of the 32 combinations of five products.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, broadcast, coalesce, col, lit

from staycurve.catalog import job
from staycurve.functions.times import DAY_US, to_days
from staycurve.operators.accounts import signup_month
from staycurve.operators.brier import with_censoring_weights
from staycurve.operators.cohorts import with_segment
from staycurve.operators.curves import summarize_lifetimes, look_up, evaluate_on_grid
from staycurve.operators.grids import TimeGrid
from staycurve.operators.life_tables import (
    build_kaplan_meier_table,
    compute_survival_curves,
)
from staycurve.operators.outlook import compute_churn_outlook
from staycurve.operators.reports import with_outcomes
from staycurve.operators.sheets import (
    collect_curve_arrays,
    explode_curve_arrays,
    unpivot_sheet,
    pivot_to_sheet,
)
from staycurve.plans.inputs import Inputs
from staycurve.runtime import materialize
from staycurve.schemas import KEY
from staycurve.settings import AS_OF, HORIZON_DAYS, MONTHLY_GRID
from staycurve.sources.folders import resolve_output_folder


@job
def kaplan_meier(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve across all customers."""
    return build_kaplan_meier_table(Inputs(spark, data_dir, as_of).subjects)


@job
def censoring_survival(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each customer's inverse probability of censoring weight (IPCW) for error metrics."""
    subjects = materialize(
        Inputs(spark, data_dir, as_of).subjects.select(KEY, "time_us", "event")
    )
    return with_censoring_weights(subjects, compute_survival_curves(subjects)).select(
        KEY, to_days("time_us").alias("time_days"), "event", "uncensored", "weight"
    )


@job
def signup_cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, step_days: int = 30
) -> DataFrame:
    """Build the retention triangle: survival by monthly sign-up cohort at each observed age."""
    group_cols = ["signup_month"]
    subjects = Inputs(spark, data_dir, as_of).subjects.withColumn(
        "signup_month", signup_month()
    )
    age_grid = TimeGrid.endless(step_days * DAY_US)
    return evaluate_on_grid(
        compute_survival_curves(subjects, group_cols), age_grid, extend=False
    ).select(
        *group_cols,
        (col("step") * step_days).cast("int").alias("age_days"),
        (col("n_ended") + col("at_risk")).alias("n_subjects"),
        "at_risk",
        "survival",
    )


@job
def segment_cumulative_hazard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each segment's Nelson-Aalen cumulative hazard of churn at every event time."""
    curves = compute_survival_curves(
        with_segment(Inputs(spark, data_dir, as_of).subjects), ["segment"]
    )
    time_days = to_days("time_us").alias("time_days")
    return curves.filter(col("n_events") > 0).select(
        "segment", "time_us", time_days, "at_risk", "n_events", "cumulative_hazard"
    )


@job
def segment_lifetimes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    limit_days: float = 1500,
) -> DataFrame:
    """Compute each segment's median lifetime and restricted mean lifetime up to ``limit_days``."""
    subjects = with_segment(Inputs(spark, data_dir, as_of).subjects)
    return summarize_lifetimes(subjects, ["segment"], limit_days)


@job
def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    horizon_days: float = HORIZON_DAYS,
) -> DataFrame:
    """Estimate each active customer's churn probability and MRR at risk from its segment curve."""
    subjects = with_segment(Inputs(spark, data_dir, as_of).subjects)
    subjects = materialize(subjects.select(KEY, "segment", "mrr", "time_us", "event"))
    curves = compute_survival_curves(subjects, ["segment"])
    survival_at = partial(
        look_up, curves=curves, value="survival", key=KEY, by=["segment"]
    )
    outlook = compute_churn_outlook(
        subjects, survival_at, horizon_days, keep=[KEY, "segment", "mrr"]
    )
    mrr_at_risk = (col("mrr") * col("churn_probability")).alias("mrr_at_risk")
    return outlook.select(KEY, "segment", "age_days", "churn_probability", mrr_at_risk)


@job
def wide_curve_export(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each customer's segment curve to ``curve_sheet`` and read it back in long format."""
    subjects = with_segment(Inputs(spark, data_dir, as_of).subjects)
    curves = subjects.join(_compute_segment_curves(subjects), "segment")
    sheet = pivot_to_sheet(
        curves.select("fantasy_name", KEY, "survival"), MONTHLY_GRID.days
    )
    points = unpivot_sheet(
        resolve_output_folder(spark, output_dir).write_table("curve_sheet", sheet)
    )
    return points.select(KEY, "fantasy_name", "label", "time_days", "survival")


@job
def curve_overlay(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each restaurant's segment curve with its observed outcome for plotting."""
    inputs = Inputs(spark, data_dir, as_of)
    restaurants = with_segment(inputs.accounts).select(KEY, "fantasy_name", "segment")
    default_survival = array_repeat(lit(1.0), MONTHLY_GRID.size)
    curves = (
        with_outcomes(restaurants, inputs.subjects)
        .join(_compute_segment_curves(with_segment(inputs.subjects)), "segment", "left")
        .withColumn("survival", coalesce("survival", default_survival))
    )
    return explode_curve_arrays(curves, MONTHLY_GRID.days).select(
        KEY,
        "fantasy_name",
        col("time_days").cast("int"),
        "survival",
        "observed_days",
        "deleted",
    )


def _compute_segment_curves(subjects: DataFrame) -> DataFrame:
    """Return a monthly survival array per segment, with a broadcast hint (at most 32 rows)."""
    points = evaluate_on_grid(
        compute_survival_curves(subjects, ["segment"]), MONTHLY_GRID
    )
    return broadcast(collect_curve_arrays(points, ["segment"]))
