"""A versioned table with one snapshot partition per ``as_of`` date."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from staycurve.runtime import create_local_frame
from staycurve.sources.folders import Folder
from staycurve.sources.tables import SourceError
from staycurve.sources.versions import VersionStore


class DatePartitionedTable:
    """A table where each write commits a version and maps every date to its current version."""

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._versions = VersionStore(root)

    def write(self, df: DataFrame, days: Collection[date]) -> None:
        """Atomically overwrite the partitions for ``days``. Dates without rows become empty."""
        version = self._versions.next_number()
        version_by_day = self._versions.note(version - 1)["holders"] if version else {}
        with self._versions.attempt(version) as (folder, metadata):
            df.write.parquet(folder.path, partitionBy="as_of")
            metadata["holders"] = version_by_day | {
                day.isoformat(): version for day in days
            }
            metadata["schema"] = df.schema.toDDL()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshots for ``days`` (default: all), pruning other partitions."""
        if not (committed_versions := self._versions.committed()):
            raise SourceError(f"{self._root.path} holds no snapshot.")
        metadata = self._versions.note(committed_versions[-1])
        days_by_version = {}
        schema = StructType.fromDDL(metadata["schema"])
        for iso_date, version in metadata["holders"].items():
            day = date.fromisoformat(iso_date)
            if days is None or day in days:
                days_by_version.setdefault(version, []).append(day)

        def read_partitions(version: int) -> DataFrame:
            df = self._root.spark.read.schema(schema).parquet(
                self._versions.folder(version).path
            )
            return df.filter(col("as_of").isin(days_by_version[version])).select(
                schema.names
            )

        empty_df = create_local_frame(self._root.spark, [], metadata["schema"])
        return reduce(DataFrame.union, map(read_partitions, days_by_version), empty_df)
