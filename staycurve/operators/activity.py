"""Lookback features relative to each restaurant's latest session, its *anchor*.

Sessions are scanned twice: once for the anchors, and once for all lookback windows together.
Both passes aggregate before the shuffle, and the join between them splits skewed restaurant keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    floor,
    inline,
    sequence,
    struct,
    when,
)

from staycurve.functions import exact
from staycurve.functions.times import epoch_day, interval, moment
from staycurve.operators.joins import join_dimension, prefilter_by_keys
from staycurve.runtime import materialize
from staycurve.schemas import KEY, PRICE

# A business day runs from 03:00 to 03:00, and periods are offset from the anchor by those hours.
DAY_START_HOURS = 3

AVERAGE_TICKET = "average_table_session"

_YEAR_LENGTH = "last_created_at - (last_created_at - INTERVAL 1 YEAR) AS year_length"
_IN_YEAR = "(created_at <= last_created_at AND age <= year_length)"


@dataclass(frozen=True)
class Periods:
    """Consecutive lookback periods before the anchor, latest first, and their output column names.

    Both bounds are inclusive, so a session on a shared boundary counts in two periods.
    """

    days: int
    revenue: tuple[str, ...]
    revenue_spread: tuple[str, str]
    tabs: tuple[str, ...]
    tabs_spread: tuple[str, str]
    offset_hours: int = DAY_START_HOURS

    @property
    def columns(self) -> tuple[str, ...]:
        """Column names: revenue per period, its variance and standard deviation, then tabs likewise."""
        return (*self.revenue, *self.revenue_spread, *self.tabs, *self.tabs_spread)

    @property
    def edge_hours(self) -> list[int]:
        """Boundaries in hours before the anchor: each period's end, then the earliest start."""
        return [
            n * self.days * 24 + self.offset_hours for n in range(len(self.revenue) + 1)
        ]


WEEKS = Periods(
    days=7,
    revenue=("soma_ult_sem", "soma_sem_anterior", "soma_2_sem_anteriores"),
    revenue_spread=("variance_x", "std_dev_x"),
    tabs=("comandas_ult_sem", "comandas_sem_anterior", "comandas_2_sem_anteriores"),
    tabs_spread=("variance_y", "std_dev_y"),
)
MONTHS = Periods(
    days=30,
    revenue=("revenue_1", "revenue_2", "revenue_3"),
    revenue_spread=("revenue_variance", "revenue_std_dev"),
    tabs=("sessions_1", "sessions_2", "sessions_3"),
    tabs_spread=("sessions_variance", "sessions_std_dev"),
)


def activity_anchors(sessions: DataFrame) -> DataFrame:
    """Compute ``last_created_at``, ``n_sessions`` and the ``has_paid`` flag per restaurant id."""
    return sessions.groupBy(KEY).agg(
        F.max("created_at").alias("last_created_at"),
        count("*").alias("n_sessions"),
        bool_or(col(PRICE) > 0).alias("has_paid"),
    )


def historical_anchors(sessions: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Compute point-in-time anchors for each cutoff (``as_of``) in one pass over the sessions."""
    created_at = col("created_at")
    snapshots = [
        struct(
            cutoff.alias("as_of"),
            F.max(when(created_at <= cutoff, created_at)).alias("last_created_at"),
        )
        for cutoff in map(moment, cutoffs)
    ]
    per_restaurant = sessions.groupBy(KEY).agg(
        count("*").alias("n_sessions"),
        F.min(when(col(PRICE) > 0, created_at)).alias("first_paid_at"),
        array(*snapshots).alias("states"),
    )
    return (
        materialize(per_restaurant)
        .select(KEY, "n_sessions", "first_paid_at", inline("states"))
        .withColumn("has_paid", col("first_paid_at") <= col("as_of"))
        .drop("first_paid_at")
    )


def paid_sessions(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a restaurant id, a timestamp and a positive price."""
    return sessions.filter(
        col(KEY).isNotNull() & col("created_at").isNotNull() & (col(PRICE) > 0)
    )


def last_year_sessions(sessions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return sessions priced 0 or more, in ``cents``, in the calendar year up to their anchor."""
    return _with_session_age(sessions, anchors, [KEY]).filter(_IN_YEAR)


def average_tickets(sessions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Compute the mean price of each restaurant's :func:`last_year_sessions`."""
    avg_ticket = F.expr(exact.mean("cents")).alias(AVERAGE_TICKET)
    return last_year_sessions(sessions, anchors).groupBy(KEY).agg(avg_ticket)


def activity_features(
    sessions: DataFrame,
    anchors: DataFrame,
    periods: Periods = WEEKS,
    *,
    with_ticket: bool = True,
    by: Sequence[str] = (KEY,),
    all_anchors: DataFrame | None = None,
) -> DataFrame:
    """Compute per-period revenue and paid tabs, their dispersion and the average ticket per anchor.

    ``anchors`` is read several times, so it should be a stored or checkpointed table; ``by`` is
    its unique key. The period columns are 0 for an empty period and null if the restaurant
    never had a paid tab. The ticket is null if no session in the last year has a valid price.

    If ``anchors`` omits some restaurants in ``sessions``, pass ``all_anchors`` too: rows for a
    skewed key must be distributed across tasks even when the join then drops them.
    """
    totals = range_totals(sessions, anchors, periods, with_ticket, by, all_anchors)
    return features_from_totals(anchors.join(totals, list(by), "left"), periods, by)


def range_totals(
    sessions: DataFrame,
    anchors: DataFrame,
    periods: Periods,
    with_ticket: bool,
    by: Sequence[str],
    all_anchors: DataFrame | None,
) -> DataFrame:
    """Compute the totals for :func:`activity_features`, additive over any split of the sessions.

    Returns revenue and tabs per period, plus ``year_revenue`` and ``year_tabs`` for the ticket.
    ``by`` may include columns from both the sessions and the anchors.
    """
    bounds = [f"INTERVAL {hours} HOURS" for hours in periods.edge_hours]
    predicate, agg_exprs = f"(age <= {bounds[-1]} AND age >= {bounds[0]})", {}
    for index, (revenue_col, tabs_col) in enumerate(
        zip(periods.revenue, periods.tabs, strict=True)
    ):
        in_period = f"age BETWEEN {bounds[index]} AND {bounds[index + 1]}"
        paid_cents = f"IF(cents > 0 AND {in_period}, cents, NULL)"
        agg_exprs |= {
            revenue_col: exact.total(paid_cents),
            tabs_col: f"count({paid_cents})",
        }
    if with_ticket:
        predicate = f"{_IN_YEAR} OR {predicate}"
        year_cents = f"IF({_IN_YEAR}, cents, NULL)"
        agg_exprs |= {
            "year_revenue": exact.total(year_cents),
            "year_tabs": f"count({year_cents})",
        }

    # A year covers most sessions, so prefiltering only pays off when the ticket is not needed.
    prefilter_periods = None if with_ticket else periods
    return (
        _with_session_age(sessions, anchors, by, all_anchors, prefilter_periods)
        .filter(predicate)
        .groupBy(*by)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )


def features_from_totals(
    totals: DataFrame, periods: Periods, by: Sequence[str]
) -> DataFrame:
    """Derive activity features from rows with ``has_paid`` and the :func:`range_totals` columns."""
    total_cols = (*periods.revenue, *periods.tabs)
    zero_filled = {
        name: F.expr(f"IF(has_paid, coalesce({name}, 0), NULL)") for name in total_cols
    }
    ticket_expr = f"try_divide(double(year_revenue), year_tabs) AS {AVERAGE_TICKET}"
    return totals.withColumns(zero_filled).selectExpr(
        *by,
        *(f"double({name}) AS {name}" for name in periods.revenue),
        *_variance_and_std_dev_exprs(periods.revenue, *periods.revenue_spread),
        *periods.tabs,
        *_variance_and_std_dev_exprs(periods.tabs, *periods.tabs_spread),
        *([ticket_expr] if "year_tabs" in totals.columns else []),
    )


def near_ranges(
    sessions: DataFrame, ranges: DataFrame, start: str, end: str, days: int
) -> DataFrame:
    """Drop most sessions more than ``days`` outside their restaurant's range, without a shuffle."""

    def time_bucket(time_col: str) -> Column:
        return floor(epoch_day(col(time_col)) / days)

    range_buckets = ranges.withColumn(
        "_stretch", explode(sequence(time_bucket(start), time_bucket(end)))
    )
    bucketed_sessions = sessions.withColumn("_stretch", time_bucket("created_at"))
    return prefilter_by_keys(bucketed_sessions, range_buckets, [KEY, "_stretch"]).drop(
        "_stretch"
    )


def _with_session_age(
    sessions: DataFrame,
    anchors: DataFrame,
    by: Sequence[str],
    all_anchors: DataFrame | None = None,
    prefilter_periods: Periods | None = None,
) -> DataFrame:
    """Join priced sessions to anchors, adding ``age`` at the anchor and the trailing ``year_length``.

    Windows are expressed as ages, so anchors need no boundary columns and are cheap to broadcast.
    Sessions far outside ``prefilter_periods`` may be dropped.
    """
    priced_sessions = sessions.filter(f"{PRICE} >= 0 AND created_at IS NOT NULL")
    priced_sessions = priced_sessions.withColumn(
        "cents", F.expr(exact.cents(PRICE))
    ).drop(PRICE)
    anchor_keys = [name for name in by if name in anchors.columns]
    valid_anchors = anchors.filter("last_created_at IS NOT NULL")
    anchor_dim = valid_anchors.selectExpr(*anchor_keys, "last_created_at", _YEAR_LENGTH)
    count_source = anchors if all_anchors is None else all_anchors
    counts = count_source.groupBy(KEY).agg(F.max("n_sessions").alias("count"))

    def prefilter(df: DataFrame) -> DataFrame:
        if prefilter_periods is None:
            return df
        bounds = [
            col("last_created_at") - interval(hours=hours)
            for hours in prefilter_periods.edge_hours
        ]
        ranges = valid_anchors.select(
            KEY, bounds[-1].alias("start"), bounds[0].alias("end")
        )
        return near_ranges(df, ranges, "start", "end", prefilter_periods.days)

    joined = join_dimension(
        priced_sessions,
        anchor_dim,
        KEY,
        fact_id="id",
        fact_counts=counts,
        thin_out=prefilter,
    )
    return joined.withColumn("age", col("last_created_at") - col("created_at"))


def _variance_and_std_dev_exprs(
    columns: Sequence[str], variance_name: str, std_dev_name: str
) -> list[str]:
    variance = exact.row_variance(columns)
    return [f"{variance} AS {variance_name}", f"sqrt({variance}) AS {std_dev_name}"]
