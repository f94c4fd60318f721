"""Read source tables from Parquet or the database using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from staycurve.schemas import SOURCE_SCHEMAS
from staycurve.sources.database import Database
from staycurve.sources.folders import Folder
from staycurve.sources.replica import Replica


class SourceError(ValueError):
    """A source is missing, or lacks a declared column."""


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a source table with exactly its declared columns and types.

    ``location`` is a folder containing ``<name>.parquet`` (a single file or a folder of files), a
    replica written by ``source_sync``, or the JDBC URL of a database containing the table.
    """
    if location.startswith("jdbc:"):
        return Database.from_environment(location).table(spark, name)
    if (replica := Replica(Folder(spark, location))).holds(name):
        return replica.table(name)
    return _cast_to_schema(
        spark.read.parquet(_resolve_source_path(spark, location, name).path), name
    )


def stream_source(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet source table, reading existing files and then new ones as they arrive."""
    source = _resolve_source_path(spark, location, name)
    reader = spark.readStream.schema(spark.read.parquet(source.path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob, so match a single file with a glob pattern.
    stream_input = (
        Folder(spark, location) / f"{{{name}.parquet}}" if source.is_file() else source
    )
    return _cast_to_schema(reader.parquet(stream_input.path), name)


def _resolve_source_path(spark: SparkSession, location: str, name: str) -> Folder:
    source = Folder(spark, location) / f"{name}.parquet"
    if not source.exists():
        raise SourceError(
            f"The source table {name} is missing: there is no {source.path}."
        )
    return source


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in SOURCE_SCHEMAS[name] if column not in actual_columns
    ]:
        raise SourceError(
            f"The source table {name} lacks the columns {', '.join(missing)}."
        )
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in SOURCE_SCHEMAS[name].items()
        )
    )
