"""Jobs that report observed churn rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycurve.catalog import job
from staycurve.operators.accounts import customers, lifetime_us
from staycurve.operators.churn_rates import (
    compute_monthly_movements,
    compute_churn_rates_by_usage,
)
from staycurve.plans.inputs import Inputs
from staycurve.schemas import KEY
from staycurve.settings import AS_OF


@job
def monthly_churn_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report new and churned customers and MRR for each complete calendar month."""
    restaurants, users, ignored = Inputs(spark, data_dir).open(
        "restaurants", "users", "ignored"
    )
    valid_accounts = restaurants.filter(lifetime_us(as_of) >= 0).withColumn(
        KEY, col("id")
    )
    return compute_monthly_movements(customers(valid_accounts, users, ignored), as_of)


@job
def churn_by_recent_usage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the annualized churn rate by paid session count over the preceding three weeks.

    Usage is evaluated at each point in a customer's lifetime to avoid leaking future data.
    """
    return compute_churn_rates_by_usage(
        *Inputs(spark, data_dir, as_of).open("subjects", "sessions"), as_of
    )
