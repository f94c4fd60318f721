"""The censoring-weighted (IPCW) Brier score of predicted survival curves (Graf et al. 1999).

At time t, the loss is ``S(t)**2 / G(T)`` for a subject with an event at T <= t, and
``(1 - S(t))**2 / G(t)`` for one that survives beyond t, where G is the probability of remaining
uncensored. The loss is 0 for all other subjects and wherever G is 0. Models report two *losses*
per time: ``event_loss``, the sum of the first term, and ``survivor_loss``, the sum of the second
before dividing by G(t), which is the same for all survivors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from staycurve.functions.stats import ratio_or_zero
from staycurve.functions.times import to_days
from staycurve.operators.curves import look_up, evaluate_on_grid
from staycurve.operators.grids import TimeGrid
from staycurve.operators.life_tables import (
    build_life_table,
    compute_survival_curves,
    count_outcomes,
)
from staycurve.operators.ordered import running_sum
from staycurve.runtime import materialize
from staycurve.schemas import KEY


def with_censoring_weights(
    subjects: DataFrame, life_table: DataFrame, key: str = KEY
) -> DataFrame:
    """Add ``uncensored`` (G at the subject's duration) and ``weight`` (1/G for an event).

    G comes from ``life_table``, the ungrouped life table of the training subjects.
    """
    weight = ratio_or_zero(col("event").cast("double"), col("uncensored"))
    return look_up(subjects, life_table, "uncensored", key).withColumn("weight", weight)


def brier_score(
    event_loss: Column, survivor_loss: Column, n_subjects: Column
) -> Column:
    """Return the Brier score at one time point. Expects G(t) in the ``uncensored`` column."""
    return (event_loss + ratio_or_zero(survivor_loss, col("uncensored"))) / n_subjects


def compute_prediction_brier(
    predictions: DataFrame,
    subjects: DataFrame,
    life_table: DataFrame,
    grid: TimeGrid,
    key: str = KEY,
) -> DataFrame:
    """Compute Brier scores from any model's predicted ``survival`` per subject and grid time.

    ``life_table`` is built from the model's training subjects. The result has ``time_us``,
    ``n_subjects`` and ``brier``.
    """
    weighted = with_censoring_weights(
        subjects.select(key, "time_us", "event"), life_table, key
    )
    outcomes = weighted.select(key, col("time_us").alias("duration_us"), "weight")
    survival = col("survival")
    is_survivor = col("duration_us") > col("time_us")
    losses = (
        predictions.join(
            outcomes.hint("merge"), key
        )  # Spark underestimates the size of exploded predictions.
        .groupBy("time_us")
        .agg(
            F.sum(when(is_survivor, 0).otherwise(survival**2 * col("weight"))).alias(
                "event_loss"
            ),
            F.sum(when(is_survivor, (1 - survival) ** 2).otherwise(0)).alias(
                "survivor_loss"
            ),
            count("*").alias("n_subjects"),
        )
    )
    return _with_brier_score(losses, life_table, grid).select(
        "time_us", "n_subjects", "brier"
    )


def compute_group_model_brier(
    subjects: DataFrame, models: Mapping[str, Column], grid: TimeGrid
) -> DataFrame:
    """Compute Brier scores for models that predict the Kaplan-Meier curve of each subject's group.

    ``models`` maps a model name to its grouping column. Subjects in a group share S(t), so their
    losses are derived from two running totals, avoiding a cross join of subjects and grid times.
    The result has ``model``, ``time_us`` and ``brier``.
    """
    overall_curve = materialize(compute_survival_curves(subjects))
    groups = [
        struct(lit(name).alias("model"), column.cast("string").alias("group"))
        for name, column in models.items()
    ]
    group_cols = ["model", "group"]
    counts = count_outcomes(
        subjects.select("time_us", "event", inline(array(*groups))), group_cols
    ).join(
        overall_curve.select("time_us", col("uncensored").alias("overall_uncensored")),
        "time_us",
    )
    weight = ratio_or_zero(col("n_events"), col("overall_uncensored"))
    curves = build_life_table(
        counts, group_cols, event_weight=running_sum(weight)
    ).frame
    survival = col("survival")
    losses = (
        evaluate_on_grid(curves, grid)
        .groupBy("model", "time_us")
        .agg(
            F.sum(survival * survival * col("event_weight")).alias("event_loss"),
            F.sum((1 - survival) * (1 - survival) * col("n_beyond")).alias(
                "survivor_loss"
            ),
            F.sum(col("n_ended") + col("at_risk")).alias("n_subjects"),
        )
    )
    return _with_brier_score(losses, overall_curve, grid).select(
        "model", "time_us", "brier"
    )


def reindex_to_grid(
    scores: DataFrame, grid: TimeGrid, columns: Sequence[str]
) -> DataFrame:
    """Return one row per grid time, in ``time_days``, with nulls for missing scores."""
    reindexed = grid.frame(scores.sparkSession).join(scores, "time_us", "left")
    return reindexed.select(to_days("time_us").alias("time_days"), *columns)


def _with_brier_score(
    losses: DataFrame, life_table: DataFrame, grid: TimeGrid
) -> DataFrame:
    censoring_curve = evaluate_on_grid(life_table, grid).select("time_us", "uncensored")
    score = brier_score(col("event_loss"), col("survivor_loss"), col("n_subjects"))
    return losses.join(censoring_curve, "time_us").withColumn("brier", score)
