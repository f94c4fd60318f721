"""Build the feature table from accounts, logins and activity."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from staycurve.functions.times import moment
from staycurve.operators.accounts import account_features, user_counts, exclude_ignored
from staycurve.operators.activity import (
    AVERAGE_TICKET,
    WEEKS,
    activity_anchors,
    activity_features,
    historical_anchors,
)
from staycurve.runtime import materialize
from staycurve.schemas import FEATURE_TABLE_SCHEMA, KEY


def build_feature_table(
    restaurants: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    ignored: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one feature row per non-ignored restaurant that has a login or usable activity."""
    anchors = materialize(activity_anchors(sessions.filter(col(KEY).isNotNull())))
    accounts = build_account_features(restaurants, users, as_of)
    return exclude_ignored(
        merge_features(accounts, activity_features(sessions, anchors)), ignored
    )


def build_account_features(
    restaurants: DataFrame, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Build account features and ``total_users``. All features are null if there is no login."""
    accounts = account_features(restaurants, as_of)
    masked_columns = _null_unless("total_users IS NOT NULL", accounts.drop(KEY).columns)
    return accounts.join(user_counts(users), KEY, "left").withColumns(masked_columns)


def merge_features(accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Full outer join account and activity features, keeping IDs with metrics on either side."""
    joined = _join_accounts(activity, accounts, "full")
    populated = joined.dropna(
        how="all", subset=["total_users", WEEKS.tabs[0], AVERAGE_TICKET]
    )
    return populated.select(*FEATURE_TABLE_SCHEMA)


def select_activity_features(account_ids: DataFrame, activity: DataFrame) -> DataFrame:
    """Return only the activity features, for IDs that have activity metrics."""
    joined = _join_accounts(activity, account_ids, "left")
    return joined.dropna(how="all", subset=[WEEKS.tabs[0], AVERAGE_TICKET])


def compute_point_in_time_activity(
    accounts: DataFrame, sessions: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Compute activity features for the accounts active at each snapshot time (``as_of``).

    Only sessions up to that time are included. All snapshots share two passes over the sessions.
    """
    by = ["as_of", KEY]
    active_accounts = accounts.withColumn(
        "as_of", explode(array(*map(moment, snapshot_times)))
    ).filter("created_at <= as_of AND (deleted_at IS NULL OR deleted_at > as_of)")
    anchors = historical_anchors(sessions, snapshot_times)
    active_anchors = materialize(active_accounts.select(*by).join(anchors, by, "left"))
    return activity_features(sessions, active_anchors, by=by, all_anchors=anchors)


def _join_accounts(activity: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    """Join activity to accounts, nulling weekly metrics (not average ticket) if no account matches."""
    joined = activity.join(accounts.withColumn("has_account", lit(True)), KEY, how)
    return joined.withColumns(_null_unless("has_account", WEEKS.columns)).drop(
        "has_account"
    )


def _null_unless(condition: str, columns: Sequence[str]) -> dict[str, Column]:
    return {name: expr(f"IF({condition}, {name}, NULL)") for name in columns}
