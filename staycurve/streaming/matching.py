"""Stream-stream join of bills to sessions, regardless of arrival order."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staycurve.functions.times import epoch_day, moment
from staycurve.operators.billing import RECENT_DAYS
from staycurve.runtime import run_concurrently, materialize
from staycurve.schemas import KEY, MONEY_TOTAL_TYPE, PRICE
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.folders import Folder
from staycurve.sources.tables import stream_source

BILLED_SCHEMA = f"n_bills bigint, revenue {MONEY_TOTAL_TYPE}"

_SESSION_SCHEMA = f"{KEY} bigint, created_at timestamp_ntz"


def stream_sessions_and_bills(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Union sessions and bills into one stream keyed by ``session_id``.

    Only session rows have a restaurant id and a timestamp.
    """
    sessions = stream_source(spark, data_dir, "table_sessions", files_per_batch)
    bills = stream_source(spark, data_dir, "individual_bills", files_per_batch)
    valid_sessions = sessions.select(
        col("id").alias("session_id"), KEY, "created_at"
    ).dropna()
    return valid_sessions.unionByName(
        bills.dropna(subset="session_id"), allowMissingColumns=True
    )


def billing_aggregates() -> dict[str, Column]:
    """Return a sum expression for each ``BILLED_SCHEMA`` column."""
    return {name: F.sum(name).alias(name) for name in ("n_bills", "revenue")}


class BillMatcher:
    """Joins bills to sessions using logs of sessions, unmatched bills and matched bills.

    Each batch looks up only the sessions for its bills and the unmatched bills for its sessions.
    Bills are pre-aggregated per session, so a session with many bills does not become a hot key.
    """

    def __init__(self, folder: Folder) -> None:
        self._sessions, self._waiting = (
            SortedLog(folder / name, f"session_id bigint, {columns}", "session_id")
            for name, columns in (
                ("sessions", _SESSION_SCHEMA),
                ("waiting", BILLED_SCHEMA),
            )
        )
        self._matched = SortedLog(
            folder / "matched", f"{_SESSION_SCHEMA}, {BILLED_SCHEMA}, day int", "day"
        )

    def absorb(
        self, step: int, batch_df: DataFrame, earliest_as_of: datetime
    ) -> DataFrame:
        """Process a batch and return newly matched bills with their session's restaurant and time.

        Sessions too old to count at ``earliest_as_of``, the earliest reporting time still
        maintained, are dropped.
        """
        is_session = col(KEY).isNotNull()
        recent_sessions = batch_df.filter(
            is_session & (col("created_at") >= _recent_window_bounds(earliest_as_of)[0])
        )
        sessions, bills = run_concurrently(
            batch_df.sparkSession,
            lambda: materialize(recent_sessions.drop(PRICE)),
            lambda: materialize(
                batch_df.filter(~is_session)
                .groupBy("session_id")
                .agg(count("*").alias("n_bills"), F.sum(PRICE).alias("revenue"))
            ),
        )
        known_sessions = sessions.unionByName(self._sessions.look_up(step - 1, bills))
        early_bills = self._waiting.look_up(step - 1, sessions).join(
            sessions, "session_id"
        )
        joined = materialize(
            bills.join(known_sessions, "session_id", "left").unionByName(early_bills)
        )
        matched_bills = joined.filter(is_session).drop("session_id")
        log_entries = matched_bills.withColumn("day", epoch_day(col("created_at")))
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._sessions.write(step, sessions),
            lambda: self._waiting.write(
                step, joined.filter(~is_session).select(bills.columns)
            ),
            lambda: self._matched.write(step, log_entries),
        )
        return matched_bills

    def recent_totals(self, step: int, as_of: datetime) -> DataFrame:
        """Return bill totals per restaurant for the 30 days up to ``as_of``, after ``step``."""
        return recent_totals(self._matched.read(step), as_of)


def recent_totals(matched_bills: DataFrame, as_of: datetime) -> DataFrame:
    """Sum matched bills per restaurant for sessions in the 30 days up to ``as_of``."""
    recent_bills = matched_bills.filter(
        col("created_at").between(*_recent_window_bounds(as_of))
    )
    return recent_bills.groupBy(KEY).agg(*billing_aggregates().values())


def _recent_window_bounds(as_of: datetime) -> tuple[Column, Column]:
    return moment(as_of - timedelta(days=RECENT_DAYS)), moment(as_of)
