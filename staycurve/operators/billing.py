"""Revenue aggregated from each session's individual bills."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit, when

from staycurve.functions.times import interval, moment
from staycurve.operators.activity import near_ranges
from staycurve.operators.joins import join_dimension, fits_broadcast, prefilter_by_keys
from staycurve.runtime import materialize
from staycurve.schemas import KEY, MONEY_TOTAL_TYPE, PRICE

RECENT_DAYS = 30


def recent_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return session and restaurant ids for the 30 days up to ``as_of``, inclusive."""
    start = moment(as_of - timedelta(days=RECENT_DAYS))
    return _select_session_keys(
        sessions.filter(col("created_at").between(start, moment(as_of)))
    )


def get_active_ids(restaurants: DataFrame) -> DataFrame:
    """Return the ids of the restaurants that have not cancelled."""
    return restaurants.filter(col("deleted_at").isNull()).select(col("id").alias(KEY))


def compute_active_revenue(
    restaurants: DataFrame, sessions: DataFrame, bills: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each active restaurant's billed revenue in the 30 days up to ``as_of``."""
    revenue = _sum_billed_revenue(recent_sessions(sessions, as_of), bills)
    return revenue.join(get_active_ids(restaurants), KEY, "left_semi")


def compute_pre_churn_revenue(
    restaurants: DataFrame, sessions: DataFrame, bills: DataFrame
) -> DataFrame:
    """Compute each cancelled restaurant's billed revenue in the 30 days up to its cancellation."""
    end = col("deleted_at")
    cancelled = restaurants.filter(end.isNotNull()).select(col("id").alias(KEY), end)
    ranges = cancelled.withColumn("start", end - interval(days=RECENT_DAYS))
    prefilter = partial(
        near_ranges, ranges=ranges, start="start", end="deleted_at", days=10
    )
    pre_churn_sessions = join_dimension(
        sessions, ranges, KEY, fact_id="id", thin_out=prefilter
    ).filter(col("created_at").between(col("start"), end))
    return cancelled.join(
        _sum_billed_revenue(_select_session_keys(pre_churn_sessions), bills), KEY
    )


def reconcile_billing(sessions: DataFrame, bills: DataFrame) -> DataFrame:
    """Reconcile the totals of billed sessions against their bills, per restaurant."""
    is_billed = col("n_bills").isNotNull()
    session_amount = coalesce(PRICE, lit(0))
    billed_amount = coalesce("billed", lit(0))
    return (
        sessions.filter(col(KEY).isNotNull())
        .join(
            _aggregate_bills_by_session(bills), col("id") == col("session_id"), "left"
        )
        .groupBy(KEY)
        .agg(
            count("*").alias("n_sessions"),
            count_if(is_billed).alias("billed_sessions"),
            count_if(is_billed & (session_amount != billed_amount)).alias(
                "mismatched_sessions"
            ),
            F.sum(when(is_billed, session_amount).otherwise(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("session_total"),
            F.sum(billed_amount).cast(MONEY_TOTAL_TYPE).alias("bill_total"),
        )
    )


def _select_session_keys(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col(KEY).isNotNull()).select(
        col("id").alias("session_id"), KEY
    )


def _aggregate_bills_by_session(bills: DataFrame) -> DataFrame:
    """Aggregate to one row per session, so sessions with many bills do not skew later joins."""
    return (
        bills.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(count("*").alias("n_bills"), F.sum(PRICE).alias("billed"))
    )


def _sum_billed_revenue(session_keys: DataFrame, bills: DataFrame) -> DataFrame:
    """Sum the given sessions' bills per restaurant, using a broadcast join if the keys fit."""
    keys_df = materialize(session_keys)
    n_sessions, *id_range = keys_df.agg(
        count("*"), F.min("session_id"), F.max("session_id")
    ).first()
    # Ids are assigned in arrival order, so for recent sessions this filter skips most files.
    bills = bills.filter(col("session_id").between(*id_range))
    if fits_broadcast(keys_df, n_sessions):
        matched_bills = bills.withColumnRenamed(PRICE, "billed").join(
            broadcast(keys_df), "session_id"
        )
    else:
        matched_bills = _aggregate_bills_by_session(
            prefilter_by_keys(bills, keys_df, ["session_id"])
        ).join(keys_df, "session_id")
    return matched_bills.groupBy(KEY).agg(
        F.sum("billed").cast(MONEY_TOTAL_TYPE).alias("revenue")
    )
