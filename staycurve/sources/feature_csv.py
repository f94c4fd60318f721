"""Read and write holdout rows and timestamped feature snapshots as CSV files with a header."""

from datetime import datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter

from staycurve.schemas import FEATURE_TABLE_SCHEMA, to_ddl
from staycurve.sources.folders import Folder
from staycurve.sources.tables import SourceError
from staycurve.sources.versions import VersionStore

# Lossless CSV: quotes are escaped by doubling, and whitespace and microseconds are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_SNAPSHOT_PREFIX = "snapshot="


def write_feature_csv(df: DataFrame, folder: Folder, name: str) -> None:
    """Write the feature columns to the new subfolder ``name``."""
    _create_csv_writer(df).csv(folder.fresh(name).path)


def read_feature_csv(folder: Folder, name: str) -> DataFrame:
    """Read the output of :func:`write_feature_csv`. Empty restaurant names become null.

    The read fails on a mismatched header or a value that is invalid for its column type.
    """
    csv_folder = folder / name
    if not csv_folder.exists():
        raise SourceError(f"There are no feature rows at {csv_folder.path}.")
    reader = folder.spark.read.schema(to_ddl(FEATURE_TABLE_SCHEMA)).options(
        **_CSV_OPTIONS
    )
    return reader.csv(
        csv_folder.path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def format_snapshot_timestamp(time: datetime) -> str:
    """A snapshot's name: its run time to the minute, such as ``5-3-2025AT9:7``."""
    return f"{time.day}-{time.month}-{time.year}AT{time.hour}:{time.minute}"


def write_snapshot(features: DataFrame, root: Folder, run_time: datetime) -> str:
    """Save a snapshot of the feature table and return its timestamp.

    An existing snapshot with the same timestamp is superseded only after the write completes.
    """
    timestamp = format_snapshot_timestamp(run_time)
    versions = VersionStore(root.claim(_snapshot_folder_name(timestamp)))
    with versions.attempt(versions.next_number()) as (folder, _):
        write_feature_csv(features, folder, "features")
    return timestamp


def read_snapshot(root: Folder, timestamp: str) -> DataFrame:
    """Read the feature snapshot saved under ``timestamp``."""
    versions = VersionStore(root / _snapshot_folder_name(timestamp))
    if not (committed_versions := versions.committed()):
        timestamps = list_snapshot_timestamps(root)
        raise SourceError(
            f"{root.path} has no snapshot {timestamp}; it has {timestamps}."
        )
    return read_feature_csv(versions.folder(committed_versions[-1]), "features")


def list_snapshot_timestamps(root: Folder) -> list[str]:
    """List the timestamps of all committed snapshots."""
    names = (name for name in root.names() if name.startswith(_SNAPSHOT_PREFIX))
    committed_names = (name for name in names if VersionStore(root / name).committed())
    return [unquote(name.removeprefix(_SNAPSHOT_PREFIX)) for name in committed_names]


def _create_csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.select(*FEATURE_TABLE_SCHEMA).write.options(**_CSV_OPTIONS)


def _snapshot_folder_name(timestamp: str) -> str:
    # URL-encode the timestamp because Hadoop paths cannot contain colons.
    return _SNAPSHOT_PREFIX + quote(timestamp, safe="")
