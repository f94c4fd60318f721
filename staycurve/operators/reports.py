"""Formatting of feature rows as human-readable report records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycurve.functions.text import format_money, yes_no, yes_no_or_blank
from staycurve.operators.cohorts import COHORTS
from staycurve.schemas import KEY


def select_outlier_records(box_stats_df: DataFrame) -> DataFrame:
    """Select the rows that ``with_lifetime_box_stats`` flagged as outliers."""
    return box_stats_df.filter("is_outlier").select(
        KEY, "fantasy_name", "survival_days", yes_no("is_deleted").alias("deleted")
    )


def select_club_chain_records(df: DataFrame) -> DataFrame:
    """Select the chain restaurants that use the loyalty club."""
    return df.filter(COHORTS["club_multistore"].condition).select(
        KEY,
        "fantasy_name",
        "survival_days",
        yes_no("is_deleted").alias("deleted"),
        yes_no("is_multistore_related").alias("multistore"),
        yes_no("has_club").alias("club"),
    )


def select_scoring_records(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and format the attributes of each restaurant submitted for scoring."""
    return df.select(
        *keep,
        KEY,
        "fantasy_name",
        yes_no("has_club").alias("club"),
        yes_no("has_ifood").alias("ifood"),
        yes_no("is_multistore_related").alias("multistore"),
        yes_no("only_delivery").alias("delivery_only"),
        yes_no("has_fiscal").alias("fiscal"),
        "sessions_count",
        format_money("mrr", "R$").alias("mrr_text"),
        "survival_days",
        yes_no("is_deleted").alias("deleted"),
        "total_users",
        format_money("average_table_session", "R$ ").alias("ticket_text"),
    )


def with_outcomes(df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Left-join ``observed_days`` and ``deleted`` by ID, defaulting to 0 and an empty string."""
    observed_df = outcomes_df.select(
        KEY, col("survival_days").alias("observed_days"), "is_deleted"
    )
    return (
        df.join(observed_df, KEY, "left")
        .fillna(0, ["observed_days"])
        .withColumn("deleted", yes_no_or_blank("is_deleted"))
        .drop("is_deleted")
    )
