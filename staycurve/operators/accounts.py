"""Features derived from restaurant accounts and their users."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, trunc, when

from staycurve.functions.times import micros_between, moment, to_days
from staycurve.schemas import KEY


def lifetime_us(as_of: datetime) -> Column:
    """Return the microseconds from sign-up to cancellation, or to ``as_of`` if still active."""
    return micros_between(col("created_at"), coalesce(col("deleted_at"), moment(as_of)))


def signup_month() -> Column:
    """Return the first day of the month in which an account was created."""
    return trunc(col("created_at").cast("date"), "month")


def account_features(restaurants: DataFrame, as_of: datetime) -> DataFrame:
    """Build 0/1 product flags, lifetime in days and a cancellation indicator for each account."""
    return restaurants.withColumn(
        "survival_days", to_days(lifetime_us(as_of))
    ).selectExpr(
        f"id AS {KEY}",
        "fantasy_name",
        "int(has_clube IS TRUE) AS has_club",
        "int(has_ifood IS TRUE) AS has_ifood",
        "int((is_multistore OR is_multistore_child) IS TRUE) AS is_multistore_related",
        "int(has_nfce IS TRUE) AS has_fiscal",
        "int(only_delivery IS TRUE) AS only_delivery",
        "int(has_stone_pos IS TRUE) AS has_stone",
        "sessions_count",
        "double(mrr) AS mrr",
        "created_at",
        "deleted_at",
        "survival_days",
        "int(deleted_at IS NOT NULL) AS is_deleted",
    )


def user_counts(users: DataFrame) -> DataFrame:
    """Count users per restaurant id."""
    return users.groupBy(KEY).agg(count("*").alias("total_users"))


def exclude_ignored(df: DataFrame, ignored_ids: DataFrame) -> DataFrame:
    """Drop the restaurants on the ignore list. Rows with a null id are kept."""
    return df.join(ignored_ids, KEY, "left_anti")


def customers(
    accounts: DataFrame, users: DataFrame, ignored_ids: DataFrame
) -> DataFrame:
    """Return the study population: accounts that have a user and are not on the ignore list."""
    return exclude_ignored(
        accounts.join(users.select(KEY).distinct(), KEY, "left_semi"), ignored_ids
    )


def accounts_as_of(restaurants: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the accounts created by ``cutoff``, with later cancellation times set to null."""
    cutoff_ts = moment(cutoff)
    deleted_at_as_of = when(col("deleted_at") <= cutoff_ts, col("deleted_at"))
    return restaurants.filter(col("created_at") <= cutoff_ts).withColumn(
        "deleted_at", deleted_at_as_of
    )
