"""A Parquet table with exactly-once batch upserts by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from staycurve.runtime import materialize
from staycurve.sources.folders import Folder
from staycurve.sources.versions import VersionStore

# Maximum number of versions merged on read. The next batch also writes a compacted snapshot.
MAX_LAYERS = 16


class KeyedTable:
    """A merge-on-read table: batches store only changed rows, and reads return the latest per key.

    Replaying a committed batch leaves the table unchanged, so writes are idempotent. Keys must not
    be null.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, key: Sequence[str]
    ) -> None:
        self.versions = VersionStore(folder)
        self._spark, self._key = folder.spark, list(key)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._merge(self._layers(before))

    def upsert(
        self, batch: int, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` and delete any keys in ``replacing`` that are absent from ``rows``.

        Returns the batch's rows read back from storage, which is cheaper than recomputing them.
        """
        changes_df = self._marked(rows)
        if replacing is not None:
            keys_df = replacing.select(*self._key)
            changes_df = changes_df.join(keys_df, self._key, "full").fillna(
                True, ["_removed"]
            )
        if batch in self.versions:
            # A stateful stream commits its state only if the replayed rows are recomputed.
            rows.write.format("noop").mode("append").save()
        else:
            with self.versions.attempt(batch) as (folder, metadata):
                delta = self._write(folder, "changes", changes_df)
                layers = self._layers(batch)
                metadata["whole"] = len(layers) >= MAX_LAYERS
                if metadata["whole"]:
                    self._write(
                        folder, "whole", self._marked(self._merge([delta, *layers]))
                    )
        return self._merge([self.versions.folder(batch) / "changes"])

    def combine(self, batch: int, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate ``rows`` (one per key) with the matching stored rows and upsert the result.

        Files are sorted by key, so only the range of the first key column in ``rows`` is read.
        """
        if self._layers(batch):
            new_df = materialize(rows)
            leading_key = col(self._key[0])
            in_range = leading_key.between(
                *new_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
            stored_df = (
                self.read(before=batch)
                .filter(in_range)
                .join(new_df, self._key, "left_semi")
            )
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            rows = stored_df.unionByName(new_df).groupBy(*self._key).agg(*agg_exprs)
        return self.upsert(batch, rows)

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if batch not in self.versions:
            with self.versions.attempt(batch) as (folder, metadata):
                metadata["whole"] = True
                self._write(folder, "whole", self._marked(rows))

    def _marked(self, rows: DataFrame) -> DataFrame:
        typed_columns = [col(field.name).cast(field.dataType) for field in self._schema]
        return rows.select(*typed_columns, lit(False).alias("_removed"))

    def _write(self, folder: Folder, part: str, rows: DataFrame) -> Folder:
        folder.write_table(part, rows.sortWithinPartitions(*self._key))
        return folder / part

    def _layers(self, before: int | None) -> list[Folder]:
        """Return the delta and snapshot folders that make up the table, newest first."""
        end = self.versions.next_number() if before is None else before
        layers = []
        for batch in (
            version for version in reversed(range(end)) if version in self.versions
        ):
            if self.versions.note(batch)["whole"]:
                return [*layers, self.versions.folder(batch) / "whole"]
            layers.append(self.versions.folder(batch) / "changes")
        return layers

    def _merge(self, layers: list[Folder]) -> DataFrame:
        if not layers:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(nulls)
        schema = StructType([*self._schema, StructField("_removed", BooleanType())])
        layer_dfs = [
            self._spark.read.schema(schema)
            .parquet(layer.path)
            .withColumn("_age", lit(age))
            for age, layer in enumerate(layers)
        ]
        rows = reduce(DataFrame.union, layer_dfs)
        if len(layers) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*self._key).orderBy("_age")
            )
            rows = rows.withColumn("_place", row_number).filter(col("_place") == 1)
        return rows.filter(~col("_removed")).select(*self._schema.names)
