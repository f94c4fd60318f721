"""Streaming job that maintains the cohort life tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staycurve.catalog import job
from staycurve.functions.times import DAY_US, floor_steps
from staycurve.operators.accounts import account_features, customers, lifetime_us
from staycurve.operators.cohorts import tag_cohorts
from staycurve.operators.labels import to_labelled_subjects
from staycurve.operators.life_tables import build_life_table
from staycurve.plans.inputs import Inputs
from staycurve.settings import AS_OF
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.tables import stream_source
from staycurve.streaming.clock import LogicalClock
from staycurve.streaming.runner import get_job_store

_COUNTS_SCHEMA = "cohort string, time_us bigint, n_events bigint, n_censored bigint"
_LIFE_TABLE_SCHEMA = (
    "cohort string, age_days int, at_risk bigint, n_events bigint, n_censored bigint, "
    "survival double"
)


@job
def stream_cohort_life_table(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Maintain each cohort's survival by age in whole days in ``life_tables`` as accounts arrive.

    A single new account changes the entire curve of each of its cohorts, so the stream maintains
    ``counts`` per cohort and day and recomputes the curves from them after each batch. Advancing
    ``as_of`` ages every active account, so the counts are then rebuilt from all logged accounts.
    """
    inputs = Inputs(spark, data_dir, as_of)
    store = get_job_store(spark, store_dir, stream_cohort_life_table)
    restaurants = stream_source(spark, data_dir, "restaurants", files_per_batch)
    account_log = SortedLog(store / "accounts", restaurants.schema.toDDL(), "id")
    counts = KeyedTable(store / "counts", _COUNTS_SCHEMA, ["cohort", "time_us"])
    life_tables = KeyedTable(
        store / "life_tables", _LIFE_TABLE_SCHEMA, ["cohort", "age_days"]
    )

    def count_outcomes(df: DataFrame, step_time: datetime) -> DataFrame:
        customers_df = customers(
            account_features(df, step_time), inputs.users, inputs.ignored
        )
        subjects = to_labelled_subjects(
            customers_df, floor_steps(lifetime_us(step_time), DAY_US) * DAY_US
        )
        return (
            tag_cohorts(subjects)
            .groupBy("cohort", "time_us")
            .agg(
                *map(
                    expr, ["count_if(event) n_events", "count_if(NOT event) n_censored"]
                )
            )
        )

    def rebuild_life_tables(step: int) -> None:
        curves = build_life_table(counts.read(before=step + 1), ["cohort"]).frame
        life_tables.replace(
            step, curves.withColumn("age_days", floor_steps(col("time_us"), DAY_US))
        )

    def process_batch(step: int, batch_df: DataFrame, step_time: datetime) -> None:
        account_log.write(step, batch_df)
        sums = {name: F.sum(name) for name in ("n_events", "n_censored")}
        counts.combine(step, count_outcomes(batch_df, step_time), **sums)
        rebuild_life_tables(step)

    def advance_time(
        step: int, previous_time: datetime | None, step_time: datetime
    ) -> None:
        if previous_time is not None:
            counts.replace(step, count_outcomes(account_log.read(step), step_time))
            rebuild_life_tables(step)

    LogicalClock(store).follow(restaurants, as_of, process_batch, advance_time)
    return life_tables.read()
