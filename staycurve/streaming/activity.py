"""Streaming jobs that aggregate session activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staycurve.catalog import job
from staycurve.operators.activity import AVERAGE_TICKET, WEEKS, activity_anchors
from staycurve.operators.features import select_activity_features
from staycurve.operators.usage import (
    compute_activity_bounds,
    daily_activity,
    silent_spells,
)
from staycurve.schemas import FEATURE_TABLE_SCHEMA, KEY, to_ddl
from staycurve.settings import AS_OF
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.tables import read_source, stream_source
from staycurve.streaming.clock import LogicalClock, FutureSessionBuffer
from staycurve.streaming.ledger import ActivityLedger
from staycurve.streaming.runner import process_available_batches, get_job_store


@job
def stream_last_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain each restaurant's latest session time and session count in ``last_activity``."""
    store = get_job_store(spark, store_dir, stream_last_activity)
    sessions = stream_source(spark, data_dir, "table_sessions", files_per_batch)
    last_activity = activity_anchors(sessions.filter(col(KEY).isNotNull())).drop(
        "has_paid"
    )
    table = KeyedTable(store / "last_activity", last_activity.schema, [KEY])
    process_available_batches(last_activity, store, table.upsert, mode="update")
    return table.read()


@job
def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain paid tabs and revenue per business day in ``daily_activity``, with late updates."""
    store = get_job_store(spark, store_dir, stream_daily_activity)
    sessions = stream_source(spark, data_dir, "table_sessions", files_per_batch)
    table = KeyedTable(
        store / "daily_activity", daily_activity(sessions).schema, ["business_day", KEY]
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.combine(
            batch_id,
            daily_activity(batch_df),
            n_sessions=F.sum("n_sessions"),
            revenue=F.sum("revenue"),
        )

    process_available_batches(sessions, store, process_batch)
    return table.read()


@job
def stream_activity_features(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Update weekly metrics and the average ticket in ``activity_features`` as anchors advance."""
    store = get_job_store(spark, store_dir, stream_activity_features)
    account_ids = read_source(spark, data_dir, "restaurants").select(
        col("id").alias(KEY)
    )
    columns = {
        name: FEATURE_TABLE_SCHEMA[name]
        for name in (KEY, *WEEKS.columns, AVERAGE_TICKET)
    }
    table = KeyedTable(store / "activity_features", to_ddl(columns), [KEY])
    ledger = ActivityLedger(store / "ledger")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        affected_ids, activity = ledger.absorb(batch_id, batch_df)
        table.upsert(
            batch_id,
            select_activity_features(account_ids, activity),
            replacing=affected_ids,
        )

    process_available_batches(
        stream_source(spark, data_dir, "table_sessions", files_per_batch),
        store,
        process_batch,
    )
    return table.read()


@job
def stream_silent_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain all inactivity gaps longer than three weeks in ``silent_spells``.

    A late session that falls inside a reported gap shortens, splits or removes it.
    """
    store = get_job_store(spark, store_dir, stream_silent_spells)
    sessions = stream_source(spark, data_dir, "table_sessions", files_per_batch)
    future_buffer = FutureSessionBuffer(store / "future")
    schema = compute_activity_bounds(sessions, as_of).schema
    bounds_table = KeyedTable(store / "stretches", schema, ["stretch", KEY])
    gaps_table = KeyedTable(
        store / "silent_spells",
        silent_spells(bounds_table.read(), as_of).schema,
        [KEY, "silent_from"],
    )

    def merge_bounds(step: int, df: DataFrame, step_time: datetime) -> DataFrame:
        aggregates = {"first_at": F.min("first_at"), "last_at": F.max("last_at")}
        return bounds_table.combine(
            step, compute_activity_bounds(df, step_time), **aggregates
        )

    def process_batch(step: int, batch_df: DataFrame, step_time: datetime) -> None:
        affected_ids = (
            merge_bounds(
                step, future_buffer.hold_back(step, batch_df, step_time), step_time
            )
            .select(KEY)
            .distinct()
        )
        bounds = bounds_table.read(before=step + 1).join(affected_ids, KEY, "left_semi")
        previous_gaps = gaps_table.read(before=step).join(
            affected_ids, KEY, "left_semi"
        )
        gaps_table.upsert(
            step, silent_spells(bounds, step_time), replacing=previous_gaps
        )

    def advance_time(
        step: int, previous_time: datetime | None, step_time: datetime
    ) -> None:
        merge_bounds(
            step, future_buffer.reached(step, previous_time, step_time), step_time
        )
        gaps_table.replace(
            step, silent_spells(bounds_table.read(before=step + 1), step_time)
        )

    LogicalClock(store).follow(sessions, as_of, process_batch, advance_time)
    return gaps_table.read()
