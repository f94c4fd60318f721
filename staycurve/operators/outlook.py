"""Conditional probability that an active customer churns within a time horizon."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, max_by, min_by

from staycurve.functions.stats import ratio_or_zero
from staycurve.functions.times import DAY_US, to_days


def compute_churn_outlook(
    subjects_df: DataFrame,
    predict_survival: Callable[[DataFrame], DataFrame],
    horizon_days: float,
    keep: Sequence[str],
) -> DataFrame:
    """Compute each censored subject's age, current and horizon survival, and churn probability.

    ``predict_survival`` is the model: it adds ``survival`` evaluated at each row's ``time_us``.
    ``keep`` lists the passthrough columns, which must include the subject key.
    ``churn_probability`` is 1 for a subject whose survival is already 0.
    """
    time = col("time_us")
    survival = col("survival")
    eval_points_df = (
        subjects_df.filter(~col("event"))
        .withColumn("age_days", to_days(time))
        .withColumn(
            "time_us", explode(array(time, time + round(horizon_days * DAY_US)))
        )
    )
    conditional_survival = ratio_or_zero(col("survival_later"), col("survival_now"))
    return (
        predict_survival(eval_points_df)
        .groupBy(*keep, "age_days")
        .agg(
            min_by(survival, time).alias("survival_now"),
            max_by(survival, time).alias("survival_later"),
        )
        .withColumn("churn_probability", 1 - conditional_survival)
    )
