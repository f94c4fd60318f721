"""Folders on any file system that Spark supports, such as HDFS or an object store."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycurve.runtime import run_concurrently, get_checkpoint_dir

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations that jobs need. None of them deletes data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """List entry names, skipping hidden ones as Spark does. A missing folder has no entries."""
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fresh(self, name: str) -> Folder:
        """Return the subfolder ``name``, raising an error if it already exists."""
        if (self / name).exists():
            raise FileExistsError(
                f"{(self / name).path} exists; give each run a new folder."
            )
        return self / name

    def claim(self, name: str) -> Folder:
        """Reserve a subfolder for snapshots that reruns may supersede.

        Raises ``FileExistsError`` if it already exists without a staycurve ownership marker.
        """
        marker = f".{name}.staycurve"
        if not (self / marker).exists():
            if (self / name).exists():
                raise FileExistsError(f"{(self / name).path} is not ours to replace.")
            self.publish_text(marker, "")
        return self / name

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to the new subfolder ``name`` and read it back."""
        path = self.fresh(name).path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently with :meth:`write_table`."""
        writers = (partial(self.write_table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writers)))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        fs, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._hadoop()
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if (self / name).exists() or not fs.rename(
            temp_path, (self / name)._hadoop()[1]
        ):
            raise FileExistsError(
                f"Another writer has already published {(self / name).path}."
            )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        fs, path = (self / name)._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop(self) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the ``output_dir`` folder, defaulting to a new one under the checkpoint directory."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    folder = Folder(spark, get_checkpoint_dir(spark)) / "staycurve" / uuid.uuid4().hex
    logger.info("No output folder was given; delivering to %s", folder.path)
    return folder
