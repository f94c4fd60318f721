"""Helpers for running a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staycurve.catalog import Job
from staycurve.sources.folders import Folder, resolve_output_folder


def get_job_store(spark: SparkSession, store_dir: str | None, job: Job) -> Folder:
    """Return the job's subfolder of ``store_dir``, so that several jobs can share one root."""
    return resolve_output_folder(spark, store_dir) / job.__name__


def process_available_batches(
    stream: DataFrame,
    store: Folder,
    on_batch: Callable[[int, DataFrame], object],
    mode: str = "append",
) -> None:
    """Call ``on_batch`` with the id and DataFrame of each new micro-batch.

    The callback must be idempotent because a batch can be replayed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(batch_id, batch_df)

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", (store / "checkpoint").path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
