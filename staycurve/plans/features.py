"""Jobs that build the feature table, its feature groups and its snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staycurve.catalog import job
from staycurve.functions.times import month_starts
from staycurve.operators.accounts import user_counts, exclude_ignored
from staycurve.operators.activity import (
    MONTHS,
    WEEKS,
    Periods,
    activity_anchors,
    activity_features,
    average_tickets,
)
from staycurve.operators.features import compute_point_in_time_activity
from staycurve.plans.inputs import Inputs
from staycurve.schemas import KEY
from staycurve.settings import AS_OF
from staycurve.sources.dated_table import DatePartitionedTable
from staycurve.sources.feature_csv import read_snapshot, write_snapshot
from staycurve.sources.folders import resolve_output_folder
from staycurve.sources.scoring_lines import select_valid_records


@job
def feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    ignored_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build the feature table used by all models and studies, with one row per restaurant."""
    return Inputs(spark, data_dir, as_of, ignored_ids).build_features()


@job
def restaurant_features(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each account's product flags, lifetime and churn status."""
    return Inputs(spark, data_dir, as_of).accounts


@job
def users_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff users per restaurant id, including unknown and null ids."""
    return user_counts(Inputs(spark, data_dir).users)


@job
def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session time per restaurant id, which anchors the lookback windows."""
    return activity_anchors(Inputs(spark, data_dir).sessions).select(
        KEY, "last_created_at"
    )


@job
def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and its variability over each restaurant's last three active weeks."""
    weekly_df = _build_period_features(Inputs(spark, data_dir), WEEKS)
    return weekly_df.select(KEY, *WEEKS.revenue, *WEEKS.revenue_spread)


@job
def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid session counts and variability for each restaurant's last three active weeks."""
    weekly_df = _build_period_features(Inputs(spark, data_dir), WEEKS)
    return weekly_df.select(KEY, *WEEKS.tabs, *WEEKS.tabs_spread)


@job
def monthly_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and paid sessions for each restaurant's last three active 30-day periods."""
    return _build_period_features(Inputs(spark, data_dir), MONTHS)


@job
def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's average ticket over the year ending at its latest session."""
    inputs = Inputs(spark, data_dir)
    return average_tickets(inputs.sessions, inputs.anchors)


@job
def append_feature_rows(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Union accounts and valid scoring records by column name, without deduplicating."""
    inputs = Inputs(spark, data_dir, as_of)
    records = select_valid_records(inputs.lines).drop("line_id")
    return inputs.accounts.unionByName(records, allowMissingColumns=True)


@job
def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the features as CSV under ``snapshots``, timestamped ``as_of``, and read them back."""
    snapshot_folder = resolve_output_folder(spark, store_dir) / "snapshots"
    snapshot_id = write_snapshot(
        Inputs(spark, data_dir, as_of).build_features(), snapshot_folder, as_of
    )
    return read_snapshot(snapshot_folder, snapshot_id).select(
        lit(snapshot_id).alias("snapshot"), "*"
    )


@job
def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    n_months: int = 12,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time activity features for the last ``n_months`` month starts.

    Each date is one snapshot in the :class:`DatePartitionedTable` ``backfill``. A rerun replaces
    only the dates it covers, and only after it completes.
    """
    inputs = Inputs(spark, data_dir)
    cutoffs = month_starts(as_of, n_months)
    accounts = exclude_ignored(
        inputs.restaurants.withColumnRenamed("id", KEY), inputs.ignored
    )
    history = compute_point_in_time_activity(accounts, inputs.sessions, cutoffs)
    backfill_table = DatePartitionedTable(
        resolve_output_folder(spark, store_dir).claim("backfill")
    )
    partition_dates = [cutoff.date() for cutoff in cutoffs]
    backfill_table.write(
        history.withColumn("as_of", col("as_of").cast("date")), partition_dates
    )
    return backfill_table.read(partition_dates)


def _build_period_features(inputs: Inputs, periods: Periods) -> DataFrame:
    """Build per-period features for known restaurants with at least one paid session."""
    features = activity_features(
        inputs.sessions, inputs.anchors, periods, with_ticket=False
    )
    paid_activity = features.dropna(subset=periods.tabs[0])
    return paid_activity.join(
        inputs.restaurants.select(col("id").alias(KEY)), KEY, "left_semi"
    )
