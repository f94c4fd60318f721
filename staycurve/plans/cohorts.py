"""Jobs that compare the survival of club, marketplace and chain customers with other customers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if

from staycurve.catalog import job
from staycurve.functions.times import to_days
from staycurve.operators.accounts import lifetime_us, signup_month
from staycurve.operators.cohorts import COHORTS, tag_cohorts
from staycurve.operators.cox import fit_flag_hazard_ratios
from staycurve.operators.curves import (
    count_at_risk_by_day,
    downsample_curves,
    compute_confidence_bands,
    evaluate_on_grid,
)
from staycurve.operators.grids import compute_followup_overlap
from staycurve.operators.labels import is_labelled, label_counts, to_labelled_subjects
from staycurve.operators.life_tables import (
    build_kaplan_meier_table,
    compute_survival_curves,
)
from staycurve.operators.logrank import (
    SIGNIFICANCE_LEVEL,
    compare_cohorts,
    compare_flag_groups,
)
from staycurve.operators.reports import select_club_chain_records
from staycurve.plans.inputs import Inputs
from staycurve.runtime import run_concurrently, materialize, create_local_frame
from staycurve.schemas import KEY, PRODUCT_FLAGS
from staycurve.settings import AS_OF, HALF_DAY_GRID, MONTHLY_GRID
from staycurve.sources.folders import resolve_output_folder


@job
def cohort_study(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    alpha: float = SIGNIFICANCE_LEVEL,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the four log-rank comparisons and flag statistically significant differences.

    Also writes ``cohort_curves`` for both arms, and ``label_counts``, which reports how many
    customers were excluded because they have no valid lifetime.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    customers = materialize(
        Inputs(spark, data_dir, as_of).customers.drop("fantasy_name")
    )
    subjects = to_labelled_subjects(customers, lifetime_us(as_of))
    test_results, *_ = run_concurrently(
        spark,
        lambda: compare_cohorts(subjects, alpha=alpha),
        lambda: output_folder.write_table(
            "cohort_curves", compute_arm_curves(subjects)
        ),
        lambda: output_folder.write_table("label_counts", label_counts(customers)),
    )
    return test_results


@job
def cohort_membership(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List the customers in each cohort so results can be traced to individual restaurants."""
    members = tag_cohorts(Inputs(spark, data_dir, as_of).customers)
    return members.select("cohort", KEY, "fantasy_name", "survival_days", "is_deleted")


@job
def cohort_sizes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count members, labelled subjects and churn events per cohort."""
    counts = (
        tag_cohorts(Inputs(spark, data_dir, as_of).customers)
        .groupBy("cohort")
        .agg(
            count("*").alias("n_members"),
            count_if(is_labelled()).alias("n_subjects"),
            count_if(is_labelled() & (col("is_deleted") == 1)).alias("n_events"),
        )
    )
    cohorts_df = create_local_frame(spark, zip(COHORTS), "cohort string")
    return cohorts_df.join(counts, "cohort", "left").fillna(0)


@job
def cohort_survival_curves(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of each cohort."""
    return build_kaplan_meier_table(
        tag_cohorts(Inputs(spark, data_dir, as_of).subjects), ["cohort"]
    )


@job
def cohort_curves_on_grid(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate cohort survival curves on a shared half-day grid for pointwise comparison."""
    curves = compute_survival_curves(
        tag_cohorts(Inputs(spark, data_dir, as_of).subjects), ["cohort"]
    )
    return evaluate_on_grid(curves, HALF_DAY_GRID).select(
        "cohort", to_days("time_us").alias("time_days"), "at_risk", "survival"
    )


@job
def cohort_confidence_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute cohort confidence bands every 30 days to show uncertainty from small risk sets."""
    members = tag_cohorts(Inputs(spark, data_dir, as_of).subjects)
    return compute_confidence_bands(
        members, MONTHLY_GRID, ["cohort"], confidence
    ).select(
        "cohort",
        to_days("time_us").alias("time_days"),
        "at_risk",
        "survival",
        "lower",
        "upper",
    )


@job
def compact_survival_curves(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, max_knots: int = 256
) -> DataFrame:
    """Downsample each cohort's survival curve for plotting, with a known error bound."""
    curves = compute_survival_curves(
        tag_cohorts(Inputs(spark, data_dir, as_of).subjects), ["cohort"]
    )
    return downsample_curves(curves, ["cohort"], max_knots)


@job
def followup_overlap_grid(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count subjects at risk in both arms of each comparison, per day of overlapping follow-up."""
    subjects = Inputs(spark, data_dir, as_of).subjects
    arms = tag_cohorts(materialize(subjects.select("time_us", *PRODUCT_FLAGS)))
    overlaps = broadcast(
        compute_followup_overlap(arms, "in_a", ["comparison"])
    )  # One row per comparison.
    arm_filters = {"at_risk_a": col("in_a"), "at_risk_b": ~col("in_a")}
    return count_at_risk_by_day(arms, overlaps, arm_filters, ["comparison"]).select(
        "comparison",
        col("step").cast("int"),
        to_days("time_us").alias("time_days"),
        *arm_filters,
    )


@job
def stratified_logrank(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the four log-rank comparisons stratified by sign-up month to control for vintage."""
    subjects = Inputs(spark, data_dir, as_of).subjects.withColumn(
        "signup_month", signup_month()
    )
    return compare_cohorts(subjects, strata=["signup_month"], alpha=alpha).drop(
        "n_a", "n_b"
    )


@job
def logrank_multi_group(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a single log-rank test across the four combinations of club and marketplace flags."""
    return compare_flag_groups(
        Inputs(spark, data_dir, as_of).subjects, ["has_club", "has_ifood"]
    )


@job
def hazard_ratios(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each product's churn hazard ratio by Cox regression, adjusted for the others."""
    return fit_flag_hazard_ratios(
        Inputs(spark, data_dir, as_of).subjects, PRODUCT_FLAGS
    )


@job
def club_multistore_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """List chain restaurants in the loyalty club and write their count to the ``listed`` table."""
    records = materialize(
        select_club_chain_records(Inputs(spark, data_dir, as_of).customers)
    )
    count_df = records.agg(count("*").alias("n_restaurants"))
    resolve_output_folder(spark, output_dir).write_table("listed", count_df)
    return records


def compute_arm_curves(subjects: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves for both arms of each comparison."""
    return build_kaplan_meier_table(tag_cohorts(subjects), ["comparison", "cohort"])
