"""Append-only Parquet tables with one version per batch."""

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staycurve.functions.times import floor_steps
from staycurve.operators.joins import prefilter_by_keys
from staycurve.runtime import create_local_frame
from staycurve.sources.folders import Folder
from staycurve.sources.versions import VersionStore

# Number of sorted runs of the same size that are compacted into one.
MERGED_RUNS = 16

# Maximum number of key ranges that a lookup pushes down to the reader.
MAX_RANGES = 64


class BatchLog:
    """An append-only log with idempotent writes: already committed batches are skipped."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self._folder = folder
        self._schema = schema
        self._versions = VersionStore(folder)

    def write(self, batch: int, rows: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        if batch not in self._versions:
            with self._versions.attempt(batch) as (folder, _):
                rows.write.parquet(folder.path)

    def read(self, through: int | None = None) -> DataFrame:
        """Read all batches, or those up to and including ``through``, with a ``batch`` column."""
        batches = [
            n for n in self._versions.committed() if through is None or n <= through
        ]
        reader = self._folder.spark.read.schema(
            f"{self._schema}, version bigint, attempt string"
        )
        df = reader.option("basePath", self._folder.path).parquet(
            *(self._versions.folder(batch).path for batch in batches)
        )
        return df.withColumnRenamed("version", "batch").drop("attempt")


class SortedLog:
    """An append-only log that supports lookups by an integer key.

    Rows are stored in runs sorted by key, so readers can use Parquet statistics to skip pages
    outside the requested key ranges. Writes periodically compact the latest runs, keeping the run
    count logarithmic in the number of batches. Already committed batches are skipped.
    """

    def __init__(self, folder: Folder, schema: str, key: str) -> None:
        self.versions = VersionStore(folder)
        self._folder = folder
        self._schema = schema
        self._key = key

    def write(self, batch: int, rows: DataFrame) -> None:
        """Append a batch. Batch numbers must increase, but may have gaps."""
        if batch in self.versions:
            return
        runs, size = self._runs(batch - 1), 1
        while (
            len(tier_runs := [run for run in runs if run["batches"] == size])
            == MERGED_RUNS - 1
        ):
            rows, runs = (
                rows.unionByName(self._read(tier_runs)),
                runs[: -len(tier_runs)],
            )
            size *= MERGED_RUNS
        with self.versions.attempt(batch) as (folder, metadata):
            partitioned_df = rows.repartitionByRange(self._key) if size > 1 else rows
            partitioned_df.sortWithinPartitions(self._key).write.parquet(folder.path)
            metadata["runs"] = [*runs, {"folder": metadata["folder"], "batches": size}]

    def read(self, through: int) -> DataFrame:
        """Read all batches up to and including ``through``."""
        return self._read(self._runs(through))

    def look_up(self, through: int, lookup_df: DataFrame) -> DataFrame:
        """Read rows matching the keys in ``lookup_df``, up to and including batch ``through``.

        The result may contain false positives. ``lookup_df`` should be cheap to evaluate.
        """
        runs = self._runs(through)
        keys_df = lookup_df.select(self._key)
        if not (ranges := runs and _compute_key_ranges(keys_df.toDF("key"))):
            return self._read([])
        in_range = reduce(or_, (col(self._key).between(*bounds) for bounds in ranges))
        return prefilter_by_keys(
            self._read(runs).filter(in_range), keys_df, [self._key]
        )

    def _runs(self, through: int) -> list[dict]:
        latest = next(
            (batch for batch in range(through, -1, -1) if batch in self.versions), None
        )
        return [] if latest is None else self.versions.note(latest)["runs"]

    def _read(self, runs: list[dict]) -> DataFrame:
        spark = self._folder.spark
        paths = [(self._folder / run["folder"]).path for run in runs]
        if not paths:
            return create_local_frame(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(*paths)


def _compute_key_ranges(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges covering every ``key``, split at the widest gaps."""
    min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
    if min_key is None:
        return []
    bucket = floor_steps(col("key"), (max_key - min_key) // MAX_RANGES**2 + 1)
    bucket_bounds = (
        keys_df.dropna().groupBy(bucket).agg(F.min("key"), F.max("key")).collect()
    )
    starts, ends = np.array(sorted(bucket_bounds))[:, 1:].T
    splits = np.sort(np.argsort(ends[:-1].astype(float) - starts[1:])[: MAX_RANGES - 1])
    return list(
        zip(starts[np.r_[0, splits + 1]].tolist(), ends[np.r_[splits, -1]].tolist())
    )
