"""Persistent session state for updating activity features incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from staycurve.functions.times import epoch_day, interval
from staycurve.operators.activity import (
    WEEKS,
    activity_anchors,
    features_from_totals,
    range_totals,
)
from staycurve.runtime import run_concurrently, materialize
from staycurve.schemas import KEY, MONEY_TOTAL_TYPE, PRICE, SOURCE_SCHEMAS, to_ddl
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.folders import Folder
from staycurve.sources.keyed_table import KeyedTable

_ANCHOR_SCHEMA = {
    "last_created_at": "timestamp_ntz",
    "n_sessions": "bigint",
    "has_paid": "boolean",
}
_TOTALS_SCHEMA = dict.fromkeys([*WEEKS.revenue, "year_revenue"], MONEY_TOTAL_TYPE)
_TOTALS_SCHEMA |= dict.fromkeys([*WEEKS.tabs, "year_tabs"], "bigint")
_SLOTS_PER_DAY = 2**32


class ActivityLedger:
    """Stores each restaurant's anchor and window totals, plus a log of the priced sessions.

    A newer session shifts all of a restaurant's windows. Only sessions crossed by a window boundary
    enter or leave a window, so only those are looked up in the log: they are subtracted under the
    old anchor and added under the new one. Boundaries only move forward, so each session is read at
    most a few times. A restaurant's sessions never have to fit into a single task.
    """

    def __init__(self, folder: Folder) -> None:
        self._state = KeyedTable(
            folder / "totals",
            to_ddl({KEY: "bigint"} | _ANCHOR_SCHEMA | _TOTALS_SCHEMA),
            [KEY],
        )
        schema = to_ddl(SOURCE_SCHEMAS["table_sessions"] | {"slot": "bigint"})
        self._log = SortedLog(folder / "sessions", schema, "slot")

    def absorb(self, batch_id: int, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a batch of sessions and return its restaurants' ids and activity features."""
        keyed_sessions = sessions.filter(col(KEY).isNotNull())
        priced_sessions = keyed_sessions.filter(
            col("created_at").isNotNull() & (col(PRICE) >= 0)
        )
        log_entries = priced_sessions.withColumn(
            "slot", _slot_key(epoch_day(col("created_at")))
        )
        totals, _ = run_concurrently(
            sessions.sparkSession,
            lambda: self._state.upsert(
                batch_id, self._new_totals(batch_id, keyed_sessions)
            ),
            lambda: self._log.write(batch_id, log_entries),
        )
        return totals.select(KEY), features_from_totals(totals, WEEKS, [KEY])

    def _new_totals(self, batch_id: int, sessions: DataFrame) -> DataFrame:
        batch_anchors = materialize(activity_anchors(sessions))
        full_state = self._state.read(before=batch_id)
        old_state = materialize(full_state.join(batch_anchors, KEY, "left_semi"))
        new_anchors = (
            batch_anchors.unionByName(old_state.select(batch_anchors.columns))
            .groupBy(KEY)
            .agg(F.max("last_created_at"), F.sum("n_sessions"), bool_or("has_paid"))
            .toDF(KEY, *_ANCHOR_SCHEMA)
        )
        crossed_sessions = self._log.look_up(
            batch_id - 1, _find_crossed_slots(old_state, batch_anchors)
        ).drop("slot")
        contributions = range_totals(
            _union_with_tag("is_new", {True: sessions, False: crossed_sessions}),
            materialize(
                _union_with_tag(
                    "sign", {1: new_anchors, -1: old_state.select(new_anchors.columns)}
                )
            ),
            WEEKS,
            with_ticket=True,
            by=[KEY, "sign", "is_new"],
            all_anchors=full_state.select(batch_anchors.columns).union(batch_anchors),
        )
        deltas = contributions.filter("sign = 1 OR NOT is_new").select(
            KEY,
            *(
                expr(f"IF(sign = 1, {name}, -{name}) AS {name}")
                for name in _TOTALS_SCHEMA
            ),
        )
        sums = (F.sum(name).alias(name) for name in _TOTALS_SCHEMA)
        totals = (
            deltas.union(old_state.select(KEY, *_TOTALS_SCHEMA)).groupBy(KEY).agg(*sums)
        )
        return new_anchors.join(totals, KEY, "left")


def _slot_key(day: Column) -> Column:
    """Build the log's sort key, which orders sessions by day and then by restaurant."""
    return day.cast("bigint") * _SLOTS_PER_DAY + pmod(col(KEY), lit(_SLOTS_PER_DAY))


def _find_crossed_slots(old_state: DataFrame, batch_anchors: DataFrame) -> DataFrame:
    """Return the (day, restaurant) slots crossed by a window boundary as the anchors advance."""
    old_anchor = col("before")
    new_anchor = col("last_created_at")
    advanced_anchors = (
        old_state.select(KEY, new_anchor.alias("before"))
        .join(batch_anchors, KEY)
        .filter(new_anchor > old_anchor)
    )
    lags = [
        *(interval(hours=hours) for hours in WEEKS.edge_hours),
        expr("INTERVAL 1 YEAR"),
    ]
    crossed_ranges = [
        (old_anchor - lag, least(new_anchor - lag, old_anchor)) for lag in lags
    ]
    days = (sequence(epoch_day(start), epoch_day(end)) for start, end in crossed_ranges)
    crossed_days = materialize(advanced_anchors).select(
        KEY, explode(concat(*days)).alias("day")
    )
    return crossed_days.select(_slot_key(col("day")).alias("slot"))


def _union_with_tag(
    tag_column: str, dfs_by_tag: dict[bool | int, DataFrame]
) -> DataFrame:
    first, second = (
        df.withColumn(tag_column, lit(tag)) for tag, df in dfs_by_tag.items()
    )
    return first.unionByName(second)
