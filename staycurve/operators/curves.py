"""Evaluate, summarize and downsample the step curves of a life table.

A curve is constant from one row's ``time_us`` to the next, and after its last row.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    ln,
    row_number,
    sequence,
    sqrt,
    when,
)

from staycurve.functions.stats import ratio_or_zero
from staycurve.functions.times import DAY_US, ceil_steps, to_days, floor_steps
from staycurve.operators.grids import TimeGrid
from staycurve.operators.life_tables import (
    build_life_table,
    compute_survival_curves,
    count_outcomes,
)
from staycurve.operators.ordered import OrderedFrame, latest, running_sum

# Floating-point error can push a product that should be exactly 0.5 slightly above it.
_MEDIAN_THRESHOLD = 0.5 + 1e-10


def evaluate_on_grid(
    curves: DataFrame, grid: TimeGrid, *, extend: bool = True
) -> DataFrame:
    """Evaluate each group's life table at each grid time, indexed by ``step``.

    ``at_risk`` counts the subjects with durations at or above the grid time, and ``n_beyond``
    those strictly above it. Without ``extend``, a group's rows end at its longest duration. Each
    row is exploded into the grid times that its interval covers, which avoids a shuffle.
    """
    time, until = col("time_us"), col("until_us")
    start_step, stop_step = grid.steps_between(
        time, until if extend else coalesce(until, time + 1)
    )
    grid_time = col("step") * grid.step_us + grid.start_us
    n_beyond = expr("at_risk - n_events - n_censored")
    at_risk = when(time == grid_time, col("at_risk")).otherwise(n_beyond)
    return (
        curves.filter(start_step < stop_step)
        .withColumn("step", explode(sequence(start_step, stop_step - 1)))
        .withColumns(
            {
                "time_us": grid_time,
                "at_risk": at_risk,
                "n_beyond": n_beyond,
                "n_ended": col("n_ended") + col("at_risk") - at_risk,
            }
        )
        .drop("until_us", "n_events", "n_censored")
    )


def count_at_risk_by_day(
    subjects: DataFrame,
    time_ranges: DataFrame,
    arms: dict[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Count the subjects at risk in each arm on every day of their group's time range.

    ``time_ranges`` gives each group's ``start_us`` and ``stop_us``. Subjects are pre-aggregated by
    day, so each window partition holds one row per day.
    """
    start = col("start_us")
    last_step = ceil_steps(col("stop_us") - start, DAY_US) - 1
    last_at_risk_step = least(floor_steps(col("time_us") - start, DAY_US), last_step)
    daily_exits = (
        subjects.join(time_ranges, list(by))
        .filter(col("time_us") >= start)
        .groupBy(*by, last_at_risk_step.alias("step"))
        .agg(*(count_if(condition).alias(name) for name, condition in arms.items()))
    )
    days = time_ranges.select(
        *by, start, explode(sequence(lit(0), last_step)).alias("step")
    )
    descending_window = Window.partitionBy(*by).orderBy(desc("step"))
    return days.join(daily_exits, [*by, "step"], "left").select(
        *by,
        "step",
        (start + col("step") * DAY_US).alias("time_us"),
        *(
            coalesce(F.sum(name).over(descending_window), lit(0)).alias(name)
            for name in arms
        ),
    )


def look_up(
    probes: DataFrame, curves: DataFrame, value: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """As-of join each probe row to its group's curve ``value`` on ``time_us``.

    Probe and curve rows are sorted together. ``key`` breaks ties so that probes with the same time
    can be spread across partitions.
    """
    knots = curves.select(
        *by, "time_us", col(value).alias("_knot"), lit(False).alias("_probe")
    )
    combined = probes.withColumn("_probe", lit(True)).unionByName(
        knots, allowMissingColumns=True
    )
    ordered = OrderedFrame.of(combined, ["time_us", "_probe", key], by)
    forward_filled = ordered.scan(**{value: latest(col("_knot"))}).frame
    return forward_filled.filter("_probe").drop("_probe", "_knot")


def summarize_lifetimes(
    subjects: DataFrame, by: Sequence[str], horizon_days: float
) -> DataFrame:
    """Compute each group's median survival time and its restricted mean up to ``horizon_days``."""
    time = col("time_us")
    horizon = lit(round(horizon_days * DAY_US))
    curves = compute_survival_curves(subjects, by)
    interval_width = least(col("until_us"), horizon) - least(time, horizon)
    return curves.groupBy(*by).agg(
        F.max("at_risk").alias("n_subjects"),
        F.sum("n_events").alias("n_events"),
        to_days(F.min(when(col("survival") <= _MEDIAN_THRESHOLD, time))).alias(
            "median_days"
        ),
        to_days(F.sum(col("survival") * interval_width)).alias("restricted_mean_days"),
    )


def compute_confidence_bands(
    subjects: DataFrame, grid: TimeGrid, by: Sequence[str], confidence: float
) -> DataFrame:
    """Compute survival per group on a grid, with pointwise ``lower``/``upper`` confidence limits.

    Greenwood's variance is applied on the log(-log) scale, which keeps the limits within [0, 1].
    Where survival is exactly 0 or 1, both limits equal it.
    """
    events = col("n_events")
    at_risk = col("at_risk")
    survival = col("survival")
    greenwood = running_sum(ratio_or_zero(events / at_risk, at_risk - events))
    points = evaluate_on_grid(
        build_life_table(count_outcomes(subjects, by), by, greenwood=greenwood).frame,
        grid,
    )
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    exponent = exp(z_critical * ratio_or_zero(sqrt("greenwood"), -ln(survival)))
    return points.withColumns(
        {"lower": survival**exponent, "upper": survival ** (1 / exponent)}
    )


def downsample_curves(
    curves: DataFrame, by: Sequence[str], max_knots: int = 256
) -> DataFrame:
    """Downsample each survival curve to at most ``max_knots`` rows.

    Survival values are split into equal-width bins and the earliest row in each bin is kept, so
    the absolute error is less than ``1 / (max_knots - 1)``.
    """
    survival_bin = floor((1 - col("survival")) * (max_knots - 1))
    knot_index = row_number().over(Window.partitionBy(*by).orderBy("time_us")) - 1
    return (
        curves.groupBy(*by, survival_bin)
        .agg(F.min("time_us").alias("time_us"), F.max("survival").alias("survival"))
        .select(*by, knot_index.alias("knot"), "time_us", "survival")
    )
