"""Unadjusted churn rates by calendar month and by recent usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from staycurve.functions.times import interval, micros_between, moment, to_days
from staycurve.operators.activity import paid_sessions
from staycurve.operators.ordered import OrderedFrame, following, running_sum
from staycurve.operators.totals import (
    compute_partial_sums,
    sum_columns,
    estimate_aggregation_tasks,
)
from staycurve.schemas import KEY, MONEY_TOTAL_TYPE


def compute_monthly_movements(subjects: DataFrame, as_of: datetime) -> DataFrame:
    """Compute opening, new, cancelled and closing customers and ``mrr`` per complete month."""
    signup_month, cancel_month = (
        _truncate_to_month(col(name)) for name in ("created_at", "deleted_at")
    )
    measures = {"n": lit(1), "mrr": coalesce("mrr", lit(0))}
    current_month = _truncate_to_month(moment(as_of))
    months = {
        "new": signup_month,
        "cancelled": cancel_month,
        "churned": when(cancel_month > signup_month, cancel_month),
    }
    movements = create_map(
        *(part for kind, month in months.items() for part in (lit(kind), month))
    )
    agg_exprs = {
        f"{measure}_{kind}": F.sum(when(col("kind") == kind, amount).otherwise(0))
        for measure, amount in measures.items()
        for kind in months
    }
    per_month = (
        subjects.select("mrr", explode(movements).alias("kind", "month"))
        .filter(col("month") < current_month)
        .groupBy("month")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )

    # Unpartitioned windows are safe here: there is only one row per calendar month.
    gap_end = add_months(
        coalesce(lead("month").over(Window.orderBy("month")), current_month), -1
    )
    report = (
        per_month.withColumn(
            "months", sequence("month", gap_end, F.expr("INTERVAL 1 MONTH"))
        )
        .withColumn("month_start", explode("months"))
        .withColumns(
            {name: F.expr(f"IF(month_start = month, {name}, 0)") for name in agg_exprs}
        )
    )
    metric_cols, rate_cols = [], []
    for measure, dtype, rate_name in (
        ("n", "bigint", "churn_rate"),
        ("mrr", MONEY_TOTAL_TYPE, "mrr_churn_rate"),
    ):
        new, cancelled, churned = (col(f"{measure}_{kind}") for kind in months)
        closing = F.sum(new - cancelled).over(Window.orderBy("month_start"))
        opening = closing - new + cancelled
        metrics = {
            "opening": opening,
            "new": new,
            "cancelled": cancelled,
            "closing": closing,
        }
        metric_cols += [
            value.cast(dtype).alias(f"{measure}_{name}")
            for name, value in metrics.items()
        ]
        rate_cols.append(
            try_divide(churned.cast("double"), opening.cast("double")).alias(rate_name)
        )
    return report.select("month_start", *metric_cols, *rate_cols)


def compute_churn_rates_by_usage(
    subjects: DataFrame, sessions: DataFrame, as_of: datetime, days: int = 21
) -> DataFrame:
    """Compute exposure time and cancellations by number of paid tabs in the trailing ``days``.

    Tabs entering and leaving the window, and account lifetimes starting and ending, become deltas
    on one timeline per restaurant. Running sums are computed over range partitions, so a skewed
    restaurant is split across many tasks. The partition count scales with the row count.
    """

    def make_delta(
        time: Column, tab_delta: int = 0, active_delta: int = 0, event: Column | int = 0
    ) -> Column:
        fields = {
            "time": time,
            "tabs": tab_delta,
            "lives": active_delta,
            "n_events": event,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    start = col("created_at")
    end = coalesce("deleted_at", moment(as_of))
    tab_deltas = array(
        make_delta(start, tab_delta=1),
        make_delta(start + interval(days=days), tab_delta=-1),
    )
    account_deltas = array(
        make_delta(start, active_delta=1),
        make_delta(end, active_delta=-1, event=col("event").cast("int")),
    )
    deltas = paid_sessions(sessions).select(KEY, inline(tab_deltas))
    deltas = deltas.union(subjects.select(KEY, inline(account_deltas)))
    key_cols = [KEY, "time"]
    n_partitions = estimate_aggregation_tasks(sessions, subjects, copies=2)
    partitioned = compute_partial_sums(
        deltas, key_cols, n_partitions
    ).repartitionByRange(n_partitions, *key_cols)
    states = OrderedFrame.of_ranges(
        sum_columns(partitioned, key_cols), ["time"], [KEY]
    ).scan(
        recent_sessions=running_sum(col("tabs")),
        alive=running_sum(col("lives")),
        until=following(col("time")),
    )
    exposure_us = when(
        col("alive") > 0, micros_between(col("time"), col("until"))
    ).otherwise(0)
    return (
        states.frame.groupBy("recent_sessions")
        .agg(
            to_days(F.sum(exposure_us.cast("decimal(28)")).cast("double")).alias(
                "exposure_days"
            ),
            F.sum("n_events").alias("n_events"),
        )
        .filter("exposure_days > 0 OR n_events > 0")
        .withColumn(
            "yearly_rate", try_divide(365 * col("n_events"), col("exposure_days"))
        )
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")
