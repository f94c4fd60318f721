"""Descriptive statistics: missing values, box plots and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from staycurve.operators.quantiles import (
    QUARTILES,
    unpivot_features,
    compute_quartiles,
    approx_quartiles,
)
from staycurve.runtime import create_local_frame

IQR_MULTIPLIER = 1.5
DAYS_PER_YEAR = 365

# Computed features can equal an IQR fence up to rounding error; such values are not outliers.
_FENCE_TOLERANCE = 1e-7


def count_missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_values``, ``missing`` and the ``mean`` of non-missing values for each feature."""
    counts_df = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("value").alias("n_values"),
            count_if(col("value").isNull()).alias("missing"),
            avg("value").alias("mean"),
        )
    )
    return reindex_to_features(counts_df, features).fillna(0, ["n_values", "missing"])


def compute_approx_profile(
    df: DataFrame, features: Sequence[str], rank_error: float
) -> DataFrame:
    """Profile features in one pass: exact count and range, and quartiles within ``rank_error``."""
    stats_df = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("value").alias("n_values"),
            F.min("value").alias("minimum"),
            *approx_quartiles("value", rank_error),
            F.max("value").alias("maximum"),
        )
    )
    return reindex_to_features(stats_df, features).fillna(0, ["n_values"])


def compute_box_plot_stats(
    df: DataFrame, features: Sequence[str], flag_col: str
) -> DataFrame:
    """Compute exact box plot statistics and ``outliers`` counts per feature and 0/1 flag value."""
    values_df = unpivot_features(
        df.filter(col(flag_col).isin(0, 1)), features, keep=[flag_col]
    )
    group_cols = ["feature", flag_col]
    stats_df = broadcast(
        _with_fences(compute_quartiles(values_df, group_cols))
    )  # Two rows per feature at most.
    is_outlier = ~col("value").between(
        col("lower_fence") - _FENCE_TOLERANCE, col("upper_fence") + _FENCE_TOLERANCE
    )
    return (
        values_df.join(stats_df, group_cols)
        .groupBy(*group_cols, "n_values", "mean", *QUARTILES)
        .agg(count_if(is_outlier).alias("outliers"))
    )


def with_lifetime_box_stats(df: DataFrame) -> DataFrame:
    """Add the box plot statistics of ``survival_days`` and an ``is_outlier`` flag to every row.

    A missing lifetime counts as 0 in the statistics but is never flagged as an outlier.
    """
    days = col("survival_days")
    stats_df = _with_fences(
        compute_quartiles(df.select(coalesce(days, lit(0.0)).alias("value")))
    )
    stats = stats_df.drop("n_values").first().asDict()
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in stats.items()}
    ).withColumn("is_outlier", ~days.between(col("lower_fence"), col("upper_fence")))


def summarize_lifetime_box_stats(box_stats_df: DataFrame) -> DataFrame:
    """Aggregate :func:`with_lifetime_box_stats` to one row of quartiles, whiskers and outliers."""
    days = coalesce(col("survival_days"), lit(0.0))
    inlier_days = when(days.between(col("lower_fence"), col("upper_fence")), days)
    outlier_days = when(col("is_outlier"), days)
    return box_stats_df.agg(
        count("*").alias("n_rows"),
        *(
            F.max(name).alias(name)
            for name in (*QUARTILES, "mean", "lower_fence", "upper_fence")
        ),
        F.min(inlier_days).alias("lower_whisker"),
        F.max(inlier_days).alias("upper_whisker"),
        count(outlier_days).alias("outliers"),
        avg(outlier_days).alias("outlier_mean_days"),
        (avg(outlier_days) / DAYS_PER_YEAR).alias("outlier_mean_years"),
    )


def reindex_to_features(stats_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add null rows for features missing from a DataFrame with at most one row per feature."""
    features_df = create_local_frame(
        stats_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(broadcast(stats_df), "feature", "left")


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles_df.withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )
