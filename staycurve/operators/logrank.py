"""Log-rank tests for differences in survival between groups (Mantel 1966)."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit, try_divide

from staycurve.functions.stats import chi_square_tail, ratio_or_zero
from staycurve.operators.cohorts import COMPARISONS, Comparison, tag_cohorts
from staycurve.operators.ordered import OrderedFrame, suffix_sum
from staycurve.runtime import create_local_frame

SIGNIFICANCE_LEVEL = 0.05
MAX_FLAGS = 4


def compare_cohorts(
    subjects: DataFrame,
    comparisons: Sequence[Comparison] = COMPARISONS,
    strata: Sequence[str] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a two-sample log-rank test for each comparison at significance level ``alpha``.

    If ``strata`` is given, risk sets are computed within each stratum. The statistic and its
    p-value are null if the variance is 0, for example when an arm is empty.
    """
    arms = [col("in_a"), ~col("in_a")]
    sums = _compute_logrank_sums(
        tag_cohorts(subjects, comparisons), arms, ["comparison"], strata
    )
    comparison_names = create_local_frame(
        subjects.sparkSession,
        [(comparison.name,) for comparison in comparisons],
        "comparison string",
    )
    excess_events = col("observed_a") - col("expected_a")
    return (
        comparison_names.join(sums, "comparison", "left")
        .select(
            "comparison",
            col("n_0").alias("n_a"),
            col("n_1").alias("n_b"),
            col("observed_0").alias("observed_a"),
            col("expected_0").alias("expected_a"),
            col("covariance_0_0").alias("variance_a"),
        )
        .fillna(0)
        .withColumn(
            "chi_square", try_divide(excess_events * excess_events, col("variance_a"))
        )
        .withColumn("p_value", chi_square_tail(col("chi_square")))
        .withColumn("significant", coalesce(col("p_value") < alpha, lit(False)))
    )


def compare_flag_groups(subjects: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Run a k-sample log-rank test on binary flags, returning one row per observed combination."""
    if not 0 < len(flags) <= MAX_FLAGS:
        raise ValueError(f"Compare the combinations of 1 to {MAX_FLAGS} flags.")
    groups = list(product((0, 1), repeat=len(flags)))
    arms = [array(*flags) == lit(list(values)) for values in groups]
    sums = _compute_logrank_sums(subjects, arms, by=(), strata=()).first()

    nonempty_arms = [arm for arm in range(len(groups)) if sums[f"n_{arm}"]]
    excess_events = np.array(
        [sums[f"observed_{arm}"] - sums[f"expected_{arm}"] for arm in nonempty_arms]
    )
    covariance = np.array(
        [
            [sums[f"covariance_{min(g, h)}_{max(g, h)}"] for h in nonempty_arms]
            for g in nonempty_arms
        ]
    )
    statistic = None
    if covariance.any():
        inverse_covariance = np.linalg.pinv(covariance, rcond=1e-12, hermitian=True)
        statistic = max(float(excess_events @ inverse_covariance @ excess_events), 0.0)

    degrees_of_freedom = max(len(nonempty_arms) - 1, 0)
    rows = [
        (
            *groups[g],
            sums[f"n_{g}"],
            sums[f"observed_{g}"],
            sums[f"expected_{g}"],
            statistic,
        )
        for g in nonempty_arms
    ]
    schema = "".join(f"{flag} int, " for flag in flags) + (
        "n_subjects bigint, observed bigint, expected double, chi_square double"
    )
    return create_local_frame(subjects.sparkSession, rows, schema).withColumns(
        {
            "degrees_of_freedom": lit(degrees_of_freedom),
            "p_value": chi_square_tail(col("chi_square"), degrees_of_freedom),
        }
    )


def _compute_logrank_sums(
    subjects: DataFrame,
    arms: Sequence[Column],
    by: Sequence[str],
    strata: Sequence[str],
) -> DataFrame:
    """Compute each arm's size, observed and expected event counts, and covariances per group."""
    arm_indices = range(len(arms))
    counts = subjects.groupBy(*by, *strata, "time_us").agg(
        *(count_if(arms[g]).alias(f"ending_{g}") for g in arm_indices),
        *(count_if(arms[g] & col("event")).alias(f"events_{g}") for g in arm_indices),
    )
    risk_sets = OrderedFrame.of(counts, ["time_us"], [*by, *strata]).scan(
        **{f"at_risk_{g}": suffix_sum(col(f"ending_{g}")) for g in arm_indices}
    )
    at_risk = sum(col(f"at_risk_{g}") for g in arm_indices)
    events = sum(col(f"events_{g}") for g in arm_indices)
    variance_factor = events * ratio_or_zero(at_risk - events, at_risk - 1)
    at_risk_fractions = [col(f"at_risk_{g}") / at_risk for g in arm_indices]
    return risk_sets.frame.groupBy(*by).agg(
        *(F.sum(f"ending_{g}").alias(f"n_{g}") for g in arm_indices),
        *(F.sum(f"events_{g}").alias(f"observed_{g}") for g in arm_indices),
        *(
            F.sum(events * at_risk_fractions[g]).alias(f"expected_{g}")
            for g in arm_indices
        ),
        *(
            F.sum(
                variance_factor
                * at_risk_fractions[g]
                * (int(g == h) - at_risk_fractions[h])
            ).alias(f"covariance_{g}_{h}")
            for g, h in combinations_with_replacement(arm_indices, 2)
        ),
    )
