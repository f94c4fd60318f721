"""A Parquet replica of the operational database's tables, updated by atomic syncs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from staycurve.runtime import run_concurrently, create_local_frame
from staycurve.schemas import SOURCE_SCHEMAS, to_ddl
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.database import Database
from staycurve.sources.folders import Folder
from staycurve.sources.versions import VersionStore

_SESSIONS_TABLE = "table_sessions"
TABLES = ("restaurants", "restaurant_users", _SESSIONS_TABLE)


class Replica:
    """A replica that fully reloads restaurants and users, and appends sessions by increasing ID."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._syncs = VersionStore(folder / "syncs")
        self._sessions = SortedLog(
            folder / "sessions", to_ddl(SOURCE_SCHEMAS[_SESSIONS_TABLE]), "id"
        )

    def holds(self, name: str) -> bool:
        """Return whether a committed sync contains the table."""
        return name in TABLES and bool(self._syncs.committed())

    def table(self, name: str) -> DataFrame:
        """Read a table as of the latest committed sync."""
        sync_id = self._syncs.committed()[-1]
        if name == _SESSIONS_TABLE:
            return self._sessions.read(self._syncs.note(sync_id)["session_batch"])
        path = (self._syncs.folder(sync_id) / name).path
        return self._spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(path)

    def sync(self, database: Database) -> dict[str, tuple[int, int]]:
        """Sync the replica and return the fetched and stored row counts for each table."""
        batch = self._sessions.versions.next_number()

        def sync_table(folder: Folder, name: str) -> tuple[int, int]:
            if name != _SESSIONS_TABLE:
                return (
                    folder.write_table(name, database.table(self._spark, name)).count(),
                ) * 2
            n_before, max_id = (
                self._sessions.read(batch - 1).agg(count("*"), F.max("id")).first()
            )
            self._sessions.write(batch, database.table(self._spark, name, after=max_id))
            n_after = self._sessions.read(batch).count()
            return n_after - n_before, n_after

        attempt = self._syncs.attempt(self._syncs.next_number())
        with attempt as (folder, metadata), database.reporting_errors():
            counts = run_concurrently(
                self._spark, *(partial(sync_table, folder, name) for name in TABLES)
            )
            metadata.update(session_batch=batch, counts=dict(zip(TABLES, counts)))
        return metadata["counts"]

    def history(self) -> DataFrame:
        """Return the fetched and stored row counts for each committed sync and table."""
        rows = [
            (sync_id, name, *counts)
            for sync_id in self._syncs.committed()
            for name, counts in self._syncs.note(sync_id)["counts"].items()
        ]
        return create_local_frame(
            self._spark, rows, "sync int, table string, fetched long, stored long"
        )
