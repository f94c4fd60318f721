"""Support for stores whose results depend on a reporting time that can advance between batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycurve.functions.times import epoch_day, moment
from staycurve.schemas import KEY
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.folders import Folder
from staycurve.sources.versions import VersionStore
from staycurve.streaming.runner import process_available_batches


class LogicalClock:
    """Orders a store's micro-batches and time advances in one sequence of numbered *steps*.

    Each step is recorded in a write-ahead log. After a crash it is replayed with the same number
    and reporting time, and the store's tables skip any writes they have already committed.
    """

    def __init__(self, store: Folder) -> None:
        self._store = store
        self._steps = VersionStore(store / "steps")
        self._finished_moves = VersionStore(store / "moves")
        self._step = self._steps.next_number() - 1

    def times(self) -> list[datetime]:
        """Return every reporting time the store has advanced to, in order."""
        return list(map(datetime.fromisoformat, self._last["times"]))

    def follow(
        self,
        stream: DataFrame,
        as_of: datetime,
        on_batch: Callable[[int, DataFrame, datetime], object],
        on_advance: Callable[[int, datetime | None, datetime], object],
    ) -> None:
        """Process the new data in ``stream``, then advance the reporting time to ``as_of``.

        ``on_batch`` receives the step number, the micro-batch and the current reporting time.
        ``on_advance`` receives the step number, the previous time (None for a new store) and the
        new time.
        """

        def apply_pending_advance() -> None:
            if self._last["is_move"] and self._step not in self._finished_moves:
                on_advance(self._step, *[None, *self.times()][-2:])
                self._finished_moves.commit(self._step, {})

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            if batch_id > self._last["batch"]:
                self._record(is_move=False, batch=batch_id)
            if not self._last["is_move"]:
                on_batch(self._step, batch_df, self.times()[-1])

        if not self.times():
            self._record(is_move=True, times=[as_of.isoformat()])
        check_monotonic_time(self._store, self.times()[-1], as_of)
        apply_pending_advance()
        process_available_batches(stream, self._store, process_batch)
        if as_of > self.times()[-1]:
            self._record(is_move=True, times=[*self._last["times"], as_of.isoformat()])
            apply_pending_advance()

    @property
    def _last(self) -> dict:
        return (
            self._steps.note(self._step)
            if self._step >= 0
            else {"batch": -1, "times": []}
        )

    def _record(self, **changes: object) -> None:
        self._steps.commit(self._step + 1, self._last | changes)
        self._step += 1


class FutureSessionBuffer:
    """Buffers future-dated sessions until the store's reporting time reaches them."""

    def __init__(self, folder: Folder) -> None:
        self._log = SortedLog(
            folder, f"{KEY} bigint, created_at timestamp_ntz, day int", "day"
        )

    def hold_back(self, step: int, sessions: DataFrame, as_of: datetime) -> DataFrame:
        """Buffer the sessions created after ``as_of`` and return those created at or before it."""
        created_at = col("created_at")
        future_sessions = sessions.filter(created_at > moment(as_of))
        self._log.write(
            step,
            future_sessions.select(KEY, created_at, epoch_day(created_at).alias("day")),
        )
        return sessions.filter(created_at <= moment(as_of))

    def reached(
        self, step: int, previous_time: datetime | None, as_of: datetime
    ) -> DataFrame:
        """Return the buffered sessions created in the interval ``(previous_time, as_of]``."""
        created_at = col("created_at")
        lower_bound = moment(previous_time or as_of)
        return self._log.read(step).filter(
            (created_at > lower_bound) & (created_at <= moment(as_of))
        )


def check_monotonic_time(
    store: Folder, stored_as_of: datetime, as_of: datetime
) -> None:
    """Raise ``ValueError`` if ``as_of`` is earlier than the store's reporting time."""
    if as_of < stored_as_of:
        raise ValueError(
            f"What is stored in {store.path} is as of {stored_as_of}, later than {as_of}."
        )
