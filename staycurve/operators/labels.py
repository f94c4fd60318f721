"""Survival labels.

The survival operators work on *subjects*: rows with a non-negative duration in microseconds,
``time_us``, and a boolean ``event`` that is false if the duration is censored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from staycurve.functions.times import to_micros


def is_labelled() -> Column:
    """Return a predicate for feature rows that have a valid survival label."""
    return col("is_deleted").isNotNull() & (col("survival_days") >= 0)


def label_status() -> Column:
    """Return ``usable``, or the first reason why a feature row's label is invalid."""
    return (
        when(col("is_deleted").isNull(), "no_account")
        .when(col("survival_days").isNull(), "no_start")
        .when(col("survival_days") < 0, "negative")
        .otherwise("usable")
    )


def label_counts(features: DataFrame) -> DataFrame:
    """Count feature rows by label status."""
    return features.groupBy(label_status().alias("status")).agg(
        count("*").alias("n_rows")
    )


def to_labelled_subjects(
    features: DataFrame, time_us: Column | None = None
) -> DataFrame:
    """Convert rows with valid labels to subjects. The duration defaults to ``survival_days``."""
    duration = to_micros(col("survival_days")) if time_us is None else time_us
    return features.filter(is_labelled()).withColumns(
        {"time_us": duration, "event": col("is_deleted") == 1}
    )
