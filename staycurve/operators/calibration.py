"""Calibration and evaluation of predictions against observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from staycurve.functions.times import DAY_US, floor_steps
from staycurve.operators.concordance import concordance
from staycurve.operators.life_tables import compute_survival_curves
from staycurve.operators.ordered import OrderedFrame, exclusive_prefix_sum, suffix_sum
from staycurve.schemas import KEY


def compute_calibration(
    subjects: DataFrame, days: float, n_groups: int = 10, key: str = KEY
) -> DataFrame:
    """Bin subjects into equal-sized groups by predicted ``survival`` at ``days``, riskiest first.

    Returns the mean prediction and the Kaplan-Meier estimate at that time for each ``group``.
    """
    survival = col("survival")
    row_index = col("before")
    ranked = OrderedFrame.of(
        subjects.select(key, "time_us", "event", survival), [survival, key]
    ).scan(before=exclusive_prefix_sum(lit(1)), onwards=suffix_sum(lit(1)))
    group = floor_steps(row_index * n_groups, row_index + col("onwards")) + 1
    grouped = ranked.frame.withColumn("group", group.cast("int"))

    # Clamp each mean to its group's range so rounding cannot push it below the previous group's.
    clamped_mean = least(greatest(avg(survival), F.min(survival)), F.max(survival))
    predicted = grouped.groupBy("group").agg(
        count("*").alias("n_rows"), clamped_mean.alias("predicted")
    )
    observed = (
        compute_survival_curves(grouped, ["group"])
        .filter(col("time_us") <= round(days * DAY_US))
        .groupBy("group")
        .agg(F.min(survival).alias("observed"))
    )
    return predicted.join(observed, "group")


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of metrics scoring ``churn_probability`` against the boolean ``cancelled``.

    ``auc`` is the fraction of (cancelled, retained) customer pairs in which the cancelled customer
    had the higher probability, with ties counting half.
    """
    probability = col("churn_probability")
    label = col("cancelled").cast("double")
    concordance_input = forecasts.selectExpr(
        "0L time_us", "cancelled event", "churn_probability risk"
    )
    auc = concordance(concordance_input).select("c_index").first().c_index
    return forecasts.agg(
        count("*").alias("n_restaurants"),
        avg(probability).alias("predicted_rate"),
        avg(label).alias("observed_rate"),
        avg((probability - label) ** 2).alias("brier"),
        lit(auc).cast("double").alias("auc"),
    )
