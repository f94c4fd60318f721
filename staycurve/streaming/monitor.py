"""Snapshots of every active restaurant at each reporting time, updated as rows arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from staycurve.functions.times import interval, micros_between, moment, to_days
from staycurve.operators.billing import RECENT_DAYS
from staycurve.operators.usage import INACTIVITY_DAYS
from staycurve.runtime import run_concurrently, materialize
from staycurve.schemas import KEY
from staycurve.sources.folders import Folder
from staycurve.sources.keyed_table import KeyedTable
from staycurve.streaming.clock import LogicalClock, FutureSessionBuffer
from staycurve.streaming.matching import BILLED_SCHEMA, BillMatcher, billing_aggregates

_LAST_SESSION_COLUMN = "last_created_at"
_METRIC_COLUMNS = ["n_bills", "revenue", _LAST_SESSION_COLUMN]
_ACCOUNTS_SCHEMA = f"as_of date, {KEY} bigint, age_days double, {BILLED_SCHEMA}, {_LAST_SESSION_COLUMN} timestamp_ntz, silent boolean"


class AccountMonitor:
    """Maintains the ``accounts`` table and the state needed to build future snapshots."""

    def __init__(
        self, store: Folder, clock: LogicalClock, restaurants: DataFrame
    ) -> None:
        self.accounts = KeyedTable(store / "accounts", _ACCOUNTS_SCHEMA, ["as_of", KEY])
        self._latest = KeyedTable(
            store / "latest",
            f"{KEY} bigint, {_LAST_SESSION_COLUMN} timestamp_ntz",
            [KEY],
        )
        self._matcher = BillMatcher(store / "bills")
        self._future = FutureSessionBuffer(store / "future")
        self._lives = restaurants.select(
            col("id").alias(KEY), "created_at", "deleted_at"
        )
        self._clock = clock

    def absorb(self, step: int, batch_df: DataFrame, as_of: datetime) -> None:
        """Merge a batch into every snapshot it affects."""
        sessions = batch_df.filter(col(KEY).isNotNull())
        created_at = col("created_at")
        matched_bills, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._matcher.absorb(step, batch_df, self._clock.times()[0]),
            lambda: self._note_sessions(
                step, self._future.hold_back(step, sessions, as_of)
            ),
        )
        reporting_time = explode(array(*map(moment, self._clock.times())))
        is_recent = created_at.between(
            col("time") - interval(days=RECENT_DAYS), col("time")
        )
        bills_by_time = matched_bills.withColumn("time", reporting_time).filter(
            is_recent
        )
        sessions_by_time = sessions.withColumn("time", reporting_time).filter(
            created_at <= col("time")
        )
        activity = bills_by_time.unionByName(
            sessions_by_time, allowMissingColumns=True
        ).withColumn(_LAST_SESSION_COLUMN, created_at)
        deltas = materialize(
            _aggregate_metrics(activity).withColumn("as_of", col("time").cast("date"))
        )

        earliest_as_of = deltas.agg(F.min("as_of")).first()[0]
        snapshots = self.accounts.read(before=step).filter(
            col("as_of") >= lit(earliest_as_of)
        )
        affected_rows = snapshots.join(
            deltas.drop(*_METRIC_COLUMNS), ["as_of", KEY]
        ).select(deltas.columns)
        self.accounts.upsert(
            step,
            _rows(
                _aggregate_metrics(affected_rows.union(deltas)).join(self._lives, KEY)
            ),
        )

    def advance(
        self, step: int, previous_time: datetime | None, as_of: datetime
    ) -> None:
        """Add the snapshot for a new reporting time, built from stored state."""
        self._note_sessions(step, self._future.reached(step, previous_time, as_of))
        metrics = (
            self._lives.withColumn("time", moment(as_of))
            .join(self._matcher.recent_totals(step, as_of), KEY, "left")
            .join(self._latest.read(before=step + 1), KEY, "left")
        )
        self.accounts.upsert(step, _rows(metrics))

    def _note_sessions(self, step: int, sessions: DataFrame) -> None:
        latest = sessions.groupBy(KEY).agg(
            F.max("created_at").alias(_LAST_SESSION_COLUMN)
        )
        self._latest.combine(step, latest, last_created_at=F.max(_LAST_SESSION_COLUMN))


def _aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("time", KEY).agg(
        *billing_aggregates().values(),
        F.max(_LAST_SESSION_COLUMN).alias(_LAST_SESSION_COLUMN),
    )


def _rows(metrics: DataFrame) -> DataFrame:
    """Build snapshot rows from metrics joined to accounts, keeping those active at ``time``."""
    time = col("time")
    return metrics.filter(
        "created_at <= time AND (deleted_at IS NULL OR deleted_at > time)"
    ).select(
        time.cast("date").alias("as_of"),
        KEY,
        to_days(micros_between(col("created_at"), time)).alias("age_days"),
        coalesce("n_bills", lit(0)).alias("n_bills"),
        "revenue",
        _LAST_SESSION_COLUMN,
        (col(_LAST_SESSION_COLUMN) < time - interval(days=INACTIVITY_DAYS))
        .eqNullSafe(True)
        .alias("silent"),
    )
