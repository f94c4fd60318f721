"""Product usage over calendar time: daily totals, active restaurants and inactivity gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    unix_date,
)

from staycurve.functions.times import DAY_US, interval, micros_between, moment, to_days
from staycurve.operators.activity import DAY_START_HOURS, paid_sessions
from staycurve.operators.totals import (
    sum_columns,
    estimate_aggregation_tasks,
    sum_by_key,
)
from staycurve.schemas import KEY, MONEY_TOTAL_TYPE, PRICE

INACTIVITY_DAYS = 21

# 2**14 registers give distinct counts a standard error below 1%.
_SKETCH_BITS = 14


def daily_activity(sessions: DataFrame) -> DataFrame:
    """Aggregate paid session counts and revenue per restaurant and business day."""
    business_day = (col("created_at") - interval(hours=DAY_START_HOURS)).cast("date")
    columns = {
        "business_day": business_day,
        "n_sessions": lit(1),
        "revenue": col(PRICE),
    }
    paid_df = paid_sessions(sessions).withColumns(columns).select(KEY, *columns)
    group_keys = [KEY, "business_day"]
    if sessions.isStreaming:
        daily_totals = sum_columns(paid_df, group_keys)
    else:
        daily_totals = sum_by_key(
            paid_df, group_keys, estimate_aggregation_tasks(sessions)
        )
    return daily_totals.withColumn("revenue", col("revenue").cast(MONEY_TOTAL_TYPE))


def compute_rolling_activity(sessions: DataFrame, days: int = 30) -> DataFrame:
    """Count paid sessions and approximate distinct restaurants over a rolling ``days``-day window.

    Only dates with a paid session are returned. Sessions are pre-aggregated to one HyperLogLog
    sketch per date, so only those daily rows are exploded across the windows that contain them.
    """
    daily_sketches = (
        paid_sessions(sessions)
        .groupBy(col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("n_sessions"),
            hll_sketch_agg(KEY, _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn("lag", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", col("lag")).alias("activity_date"))
        .agg(
            F.sum("n_sessions").alias("n_sessions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_restaurants"),
            F.min("lag").alias("lag"),
        )
        .filter(col("lag") == 0)
        .drop("lag")
    )


def compute_activity_bounds(
    sessions: DataFrame, as_of: datetime, days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return each restaurant's first and last session time per ``days``-day calendar bucket.

    A gap longer than ``days`` cannot fit within one bucket, so :func:`silent_spells` only needs
    these two timestamps, regardless of how many sessions fall between them.
    """
    bucket = floor(unix_date(col("created_at").cast("date")) / days)
    return (
        sessions.filter(col(KEY).isNotNull() & (col("created_at") <= moment(as_of)))
        .groupBy(KEY, bucket.alias("stretch"))
        .agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
    )


def silent_spells(
    activity_bounds: DataFrame, as_of: datetime, days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Find gaps longer than ``days`` days between sessions or from the last one to ``as_of``."""
    resumed_at = lead("first_at").over(Window.partitionBy(KEY).orderBy("stretch"))
    gap_us = micros_between(col("silent_from"), coalesce("resumed_at", moment(as_of)))
    return (
        activity_bounds.select(
            KEY, col("last_at").alias("silent_from"), resumed_at.alias("resumed_at")
        )
        .filter(gap_us > days * DAY_US)
        .withColumn("silent_days", to_days(gap_us))
    )
