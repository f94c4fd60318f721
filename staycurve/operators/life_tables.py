"""Kaplan-Meier, Nelson-Aalen and censoring curves, for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from staycurve.functions.stats import ratio_or_zero
from staycurve.functions.times import to_days
from staycurve.operators.ordered import (
    OrderedFrame,
    Scan,
    following,
    running_product,
    running_sum,
    exclusive_prefix_sum,
    suffix_sum,
)


def count_outcomes(
    subjects: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Compute ``n_events`` and ``n_censored`` per group and duration, always including time 0."""
    weight = lit(1) if weight is None else weight
    observation = struct("time_us", weight.cast("bigint").alias("n"))
    origin = expr("named_struct('time_us', 0L, 'n', 0L)")
    return (
        subjects.select(*by, "event", inline(array(observation, origin)))
        .groupBy(*by, "time_us")
        .agg(
            F.sum(when(col("event"), col("n")).otherwise(0)).alias("n_events"),
            F.sum(when(col("event"), 0).otherwise(col("n"))).alias("n_censored"),
        )
    )


def build_life_table(
    outcome_counts: DataFrame, by: Sequence[str] = (), **extra_scans: Scan
) -> OrderedFrame:
    """Add risk set sizes, curves and any ``extra_scans`` to the output of :func:`count_outcomes`.

    * ``at_risk``: the number of subjects with a duration of at least ``time_us``.
    * ``n_ended``: the number of subjects with a shorter duration.
    * ``survival``: the Kaplan-Meier estimate.
    * ``cumulative_hazard``: the Nelson-Aalen estimate.
    * ``uncensored``: the probability of remaining uncensored. Events precede censoring in a tie.
    * ``until_us``: the next row's time, which ends this row's interval; null on the last row.
    """
    events = col("n_events")
    censored = col("n_censored")
    at_risk = col("at_risk")
    return (
        OrderedFrame.of(outcome_counts, ["time_us"], by)
        .scan(
            at_risk=suffix_sum(events + censored),
            n_ended=exclusive_prefix_sum(events + censored),
        )
        .scan(
            survival=running_product(1 - events / at_risk),
            cumulative_hazard=running_sum(events / at_risk),
            uncensored=running_product(1 - ratio_or_zero(censored, at_risk - events)),
            until_us=following(col("time_us")),
            **extra_scans,
        )
    )


def compute_survival_curves(subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the life table for each group of subjects. See :func:`build_life_table`."""
    return build_life_table(count_outcomes(subjects, by), by).frame


def build_kaplan_meier_table(subjects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a report table with each group's survival curve and its underlying counts."""
    time_days = to_days("time_us").alias("time_days")
    return compute_survival_curves(subjects, by).select(
        *by, "time_us", time_days, "at_risk", "n_events", "n_censored", "survival"
    )
