"""Data quality checks for source rows that would be silently dropped or would distort features."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from staycurve.functions.times import moment
from staycurve.operators.totals import estimate_aggregation_tasks, sum_by_key
from staycurve.schemas import KEY, PRICE


def audit_sources(
    restaurants: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    bills: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per source table and check, with ``bad_rows`` and ``total_rows``.

    Child tables are pre-aggregated by parent id before joining to their parents, so neither hot
    keys nor null ids skew a join. Sessions and bills have similar row counts, so the partition
    count for their join scales with the number of rows.
    """
    created_at = col("created_at")
    price = col(PRICE)
    price_checks = {"null_price": price.isNull(), "negative_price": price < 0}
    session_checks = {
        "null_time": created_at.isNull(),
        "future_time": created_at > moment(as_of),
        **price_checks,
    }

    accounts = restaurants.select(
        col("id").alias(KEY), "created_at", "deleted_at", lit(1).alias("restaurants")
    )
    per_restaurant = accounts.join(
        _count_issues_by_parent(users, "restaurant_users", KEY, {}), KEY, "full"
    ).join(
        _count_issues_by_parent(sessions, "table_sessions", KEY, session_checks),
        KEY,
        "full",
    )
    account_checks = {
        "null_time": created_at.isNull(),
        "deleted_before_created": col("deleted_at") < created_at,
        "no_users": col("restaurant_users").isNull(),
        "no_sessions": col("table_sessions").isNull(),
    }
    issues_by_restaurant = {
        "restaurants": {
            name: when(condition, col("restaurants"))
            for name, condition in account_checks.items()
        },
        "restaurant_users": _orphan_count_columns(
            "restaurant_users", "restaurant", "restaurants"
        ),
        "table_sessions": _orphan_count_columns(
            "table_sessions", "restaurant", "restaurants"
        )
        | {name: col(name) for name in session_checks},
    }

    session_ids = sessions.select(
        col("id").alias("session_id"), lit(1).alias("table_sessions")
    )
    issue_flags = [
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in price_checks.items()
    ]
    flagged_bills = bills.select(
        "session_id", lit(1).alias("individual_bills"), *issue_flags
    )
    n_partitions = estimate_aggregation_tasks(bills, sessions)
    per_session = sum_by_key(flagged_bills, ["session_id"], n_partitions).join(
        session_ids.repartition(n_partitions, "session_id"), "session_id", "left"
    )
    issues_by_session = {
        "individual_bills": _orphan_count_columns(
            "individual_bills", "session", "table_sessions"
        )
        | {name: col(name) for name in price_checks}
    }
    return _summarize_issues(per_restaurant, issues_by_restaurant).unionByName(
        _summarize_issues(per_session, issues_by_session)
    )


def _count_issues_by_parent(
    child_df: DataFrame, table: str, foreign_key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Count rows (in a column named after ``table``) and failures of each check per parent id."""
    counts = [count_if(condition).alias(name) for name, condition in checks.items()]
    return child_df.groupBy(foreign_key).agg(F.count("*").alias(table), *counts)


def _orphan_count_columns(
    table: str, parent: str, parent_table: str
) -> dict[str, Column]:
    is_null_key = col(f"{parent}_id").isNull()
    return {
        f"null_{parent}": when(is_null_key, col(table)),
        f"unknown_{parent}": when(
            ~is_null_key & col(parent_table).isNull(), col(table)
        ),
    }


def _summarize_issues(
    counts_df: DataFrame, issues_by_table: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    findings = [
        struct(
            lit(table).alias("source_table"),
            lit(issue).alias("problem"),
            coalesce(F.sum(count), lit(0)).alias("bad_rows"),
            coalesce(F.sum(table), lit(0)).alias("total_rows"),
        )
        for table, issues in issues_by_table.items()
        for issue, count in issues.items()
    ]
    return counts_df.agg(array(*findings).alias("findings")).select(inline("findings"))
