"""Streaming job that scores submitted records as their files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from staycurve.catalog import job
from staycurve.plans.inputs import Inputs
from staycurve.plans.scoring import load_or_train_model
from staycurve.runtime import materialize
from staycurve.schemas import KEY
from staycurve.settings import AS_OF, HORIZON_DAYS
from staycurve.sources.batch_log import BatchLog
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.scoring_lines import (
    parse_lines,
    select_rejected_lines,
    select_valid_records,
)
from staycurve.sources.tables import stream_source
from staycurve.streaming.runner import process_available_batches, get_job_store

_SURVIVAL_COLUMN = f"survival_{HORIZON_DAYS}"
_PREDICTIONS_SCHEMA = (
    f"{KEY} bigint, line_id bigint, risk double, {_SURVIVAL_COLUMN} double"
)
_REJECTED_SCHEMA = "line_id bigint, file_name string, reason string, line string"


@job
def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score each restaurant's valid line with the highest id and upsert it into ``predictions``.

    Uses the model in ``model_dir``, or else fits and saves one on the first run. Malformed lines
    are written to ``rejected`` and never overwrite a prediction.
    """
    store = get_job_store(spark, store_dir, stream_scoring)
    model = load_or_train_model(Inputs(spark, data_dir, as_of), model_dir, store)
    scores = {"risk": model.risk(), _SURVIVAL_COLUMN: model.survival_at(HORIZON_DAYS)}
    predictions = KeyedTable(store / "predictions", _PREDICTIONS_SCHEMA, [KEY])
    rejected_log = BatchLog(store / "rejected", _REJECTED_SCHEMA)

    def score_batch(batch_id: int, batch_df: DataFrame) -> None:
        parsed = materialize(batch_df)
        rejected_log.write(batch_id, select_rejected_lines(parsed))
        record = struct("line_id", *model.scaler.features)
        latest_records = (
            select_valid_records(parsed)
            .groupBy(KEY)
            .agg(max_by(record, "line_id").alias("record"))
        )
        scored = (
            latest_records.select(KEY, "record.*")
            .withColumns(scores)
            .select(KEY, "line_id", *scores)
        )
        predictions.combine(
            batch_id,
            scored,
            **{name: max_by(name, "line_id") for name in ("line_id", *scores)},
        )

    lines = stream_source(spark, data_dir, "scoring_lines", files_per_batch)
    process_available_batches(parse_lines(lines), store, score_batch)
    return predictions.read()
