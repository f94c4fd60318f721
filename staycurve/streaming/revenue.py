"""Streaming jobs over sessions and their bills."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from staycurve.catalog import job
from staycurve.operators.billing import get_active_ids
from staycurve.schemas import KEY
from staycurve.settings import AS_OF
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.tables import read_source
from staycurve.streaming.clock import LogicalClock
from staycurve.streaming.matching import (
    BILLED_SCHEMA,
    BillMatcher,
    billing_aggregates,
    recent_totals,
    stream_sessions_and_bills,
)
from staycurve.streaming.monitor import AccountMonitor
from staycurve.streaming.runner import get_job_store


@job
def stream_recent_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain active restaurants' 30-day bill totals up to ``as_of`` in ``recent_revenue``."""
    store = get_job_store(spark, store_dir, stream_recent_revenue)
    active_ids = get_active_ids(read_source(spark, data_dir, "restaurants"))
    matcher = BillMatcher(store / "bills")
    totals = KeyedTable(
        store / "recent_revenue", f"{KEY} bigint, {BILLED_SCHEMA}", [KEY]
    )

    def process_batch(step: int, batch_df: DataFrame, step_time: datetime) -> None:
        deltas = recent_totals(matcher.absorb(step, batch_df, step_time), step_time)
        totals.combine(
            step, deltas.join(active_ids, KEY, "left_semi"), **billing_aggregates()
        )

    def advance_time(step: int, _: datetime | None, step_time: datetime) -> None:
        totals.replace(
            step,
            matcher.recent_totals(step, step_time).join(active_ids, KEY, "left_semi"),
        )

    stream = stream_sessions_and_bills(spark, data_dir, files_per_batch)
    LogicalClock(store).follow(stream, as_of, process_batch, advance_time)
    return totals.read()


@job
def stream_account_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_weeks: int = 5,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain each active restaurant's age, recent revenue and inactivity flag per ``as_of``.

    The store advances through the last ``n_weeks`` weekly reporting times up to ``as_of``, skipping
    any on or before its current reporting date. Earlier snapshots remain in ``accounts`` and are
    corrected by late-arriving rows.
    """
    store = get_job_store(spark, store_dir, stream_account_monitor)
    clock = LogicalClock(store)
    stream = stream_sessions_and_bills(spark, data_dir, files_per_batch)
    monitor = AccountMonitor(store, clock, read_source(spark, data_dir, "restaurants"))
    weekly_times = [as_of - timedelta(weeks=offset) for offset in range(n_weeks)]
    recorded_times = clock.times()
    pending_times = [
        time
        for time in weekly_times
        if not recorded_times or time.date() > recorded_times[-1].date()
    ]
    for time in sorted(pending_times) or recorded_times[-1:]:
        clock.follow(stream, time, monitor.absorb, monitor.advance)
    return monitor.accounts.read()
