"""Jobs that report billed revenue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from staycurve.catalog import job
from staycurve.operators.billing import (
    compute_active_revenue,
    compute_pre_churn_revenue,
    reconcile_billing,
)
from staycurve.plans.inputs import Inputs
from staycurve.schemas import MONEY_TOTAL_TYPE
from staycurve.settings import AS_OF


@job
def recent_active_revenue(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum billed revenue over the last 30 days for each active restaurant."""
    return compute_active_revenue(
        *Inputs(spark, data_dir).open("restaurants", "sessions", "bills"), as_of
    )


@job
def recent_revenue_total(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum billed revenue over the last 30 days across all active restaurants, defaulting to 0."""
    total = coalesce(F.sum("revenue"), lit(0)).cast(MONEY_TOTAL_TYPE)
    return recent_active_revenue(spark, data_dir, as_of=as_of).agg(
        total.alias("revenue")
    )


@job
def cancelled_last_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed revenue over each churned restaurant's final 30 days."""
    return compute_pre_churn_revenue(
        *Inputs(spark, data_dir).open("restaurants", "sessions", "bills")
    )


@job
def bill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile session totals against their bills and report discrepancies per restaurant."""
    return reconcile_billing(*Inputs(spark, data_dir).open("sessions", "bills"))
