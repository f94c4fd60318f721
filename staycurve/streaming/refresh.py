"""Incremental refresh of a stored feature table from new and late-arriving sessions."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staycurve.catalog import job
from staycurve.functions.times import to_days
from staycurve.operators.accounts import lifetime_us, exclude_ignored
from staycurve.operators.features import build_account_features, merge_features
from staycurve.plans.inputs import Inputs
from staycurve.runtime import materialize
from staycurve.schemas import FEATURE_TABLE_SCHEMA, KEY, to_ddl
from staycurve.settings import AS_OF
from staycurve.sources.folders import Folder
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.versions import VersionStore
from staycurve.streaming.clock import check_monotonic_time
from staycurve.streaming.ledger import ActivityLedger
from staycurve.streaming.runner import get_job_store


@job
def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_batches: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge unprocessed sessions into the stored ``features``, in batches of ascending id."""
    store = get_job_store(spark, store_dir, incremental_feature_refresh)
    refresh = FeatureRefresh(Inputs(spark, data_dir, as_of), store)
    refresh.plan(n_batches)
    for batch_id in refresh.pending():
        refresh.apply(batch_id)
    return refresh.features.read()


class FeatureRefresh:
    """Maintains a stored feature table and the session id ranges to be merged into it.

    Batch 0 initializes the table without any sessions. Each later batch's range is recorded before
    it is applied, so an interrupted run resumes with exactly the same sessions. A batch without a
    range advances the table to a later ``as_of``.
    """

    def __init__(self, inputs: Inputs, folder: Folder) -> None:
        self.features = KeyedTable(
            folder / "features", to_ddl(FEATURE_TABLE_SCHEMA), [KEY]
        )
        self._ranges = VersionStore(folder / "batches")
        self._ledger = ActivityLedger(folder / "ledger")
        self._sessions = inputs.sessions
        self._ignored = inputs.ignored
        accounts = build_account_features(
            inputs.restaurants, inputs.users, inputs.as_of
        )
        self._accounts = materialize(exclude_ignored(accounts, inputs.ignored))

        self._as_of = inputs.as_of
        if 0 not in self._ranges:
            self._ranges.commit(0, {"as_of": inputs.as_of.isoformat(), "last_id": None})
        check_monotonic_time(
            folder, datetime.fromisoformat(self._planned()["as_of"]), inputs.as_of
        )
        if 0 not in self.features.versions:
            accounts_with_users = self._accounts.filter(col("total_users").isNotNull())
            initial_features = accounts_with_users.unionByName(
                self.features.read(), allowMissingColumns=True
            )
            self.features.replace(0, initial_features)

    def plan(self, n_batches: int) -> None:
        """Split the session ids above the planned high-water mark into equal-width ranges."""
        last_planned = self._planned()
        new_sessions = self._sessions
        metadata = {
            "as_of": self._as_of.isoformat(),
            "last_id": last_planned["last_id"],
        }
        if metadata["as_of"] != last_planned["as_of"]:
            self._ranges.commit(self._ranges.next_number(), metadata)
        if last_planned["last_id"] is not None:
            new_sessions = new_sessions.filter(col("id") > last_planned["last_id"])
        min_id, max_id = new_sessions.agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return
        boundaries = {
            min_id + (max_id + 1 - min_id) * i // n_batches
            for i in range(n_batches + 1)
        }
        for batch_id, (start, end) in enumerate(
            pairwise(sorted(boundaries)), self._ranges.next_number()
        ):
            self._ranges.commit(
                batch_id, metadata | {"first_id": start, "last_id": end - 1}
            )

    def pending(self) -> list[int]:
        """Return the ids of planned batches that have not been applied, in order."""
        return sorted(
            set(self._ranges.committed()) - set(self.features.versions.committed())
        )

    def apply(self, batch_id: int) -> None:
        """Upsert or delete the rows of a batch's restaurants. Skip a batch already applied."""
        if batch_id in self.features.versions:
            return
        if self.pending()[:1] != [batch_id]:
            raise ValueError(
                f"Batch {batch_id} is not the next one of those due, {self.pending()}."
            )
        metadata = self._ranges.note(batch_id)
        if "first_id" not in metadata:
            survival_days = to_days(lifetime_us(self._as_of))
            self.features.replace(
                batch_id,
                self.features.read().withColumn("survival_days", survival_days),
            )
            return
        sessions = self._sessions.filter(
            col("id").between(metadata["first_id"], metadata["last_id"])
        )
        affected_ids, activity = self._ledger.absorb(batch_id, sessions)
        updates = merge_features(
            self._accounts.join(affected_ids, KEY, "left_semi"), activity
        )
        self.features.upsert(
            batch_id, exclude_ignored(updates, self._ignored), replacing=affected_ids
        )

    def _planned(self) -> dict:
        return self._ranges.note(self._ranges.committed()[-1])
