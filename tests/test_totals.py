"""Tests that high-cardinality aggregations scale their partition count with the row count."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from staycurve.catalog import get_all_jobs
from staycurve.operators import totals
from tests.support import assert_matches_sql_definition, assert_rows_equal


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(totals, "TASK_ROWS", 200)


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_skewed_and_null_keys_preaggregate_to_one_row_per_partition(spark):
    df = spark.range(0, 900, 1, 3).selectExpr(
        "IF(id % 3 = 0, NULL, 7) AS key", "1 AS n"
    )
    assert (
        sum(count_rows_per_partition(totals.compute_partial_sums(df, ["key"], 5))) == 6
    )
    assert_rows_equal(totals.sum_by_key(df, ["key"], 5), [(None, 300), (7, 600)])


def test_bill_session_join_uses_small_partitions(spark, awkward_data, capsys):
    audit_df = get_all_jobs()["source_audit"](spark, awkward_data)
    audit_df.explain("formatted")
    partition_counts = re.findall(
        r"hashpartitioning\(session_id#[^)]*, (\d+)\)", capsys.readouterr().out
    )
    assert set(partition_counts) == {"20"}
    assert_matches_sql_definition(audit_df, "source_audit", awkward_data)


def test_churn_by_recent_usage_uses_small_partitions(spark, awkward_data, capsys):
    rates_df = get_all_jobs()["churn_by_recent_usage"](spark, awkward_data)
    rates_df.explain("formatted")
    partition_counts = re.findall(
        r"Arguments: \w+\(\S*_block#.*, (\d+)\), [A-Z]", capsys.readouterr().out
    )
    assert partition_counts and min(map(int, partition_counts)) >= 25
    assert_matches_sql_definition(rates_df, "churn_by_recent_usage", awkward_data)


def test_large_daily_activity_batch_is_written_in_small_partitions(
    spark, awkward_data, tmp_path
):
    daily_df = get_all_jobs()["stream_daily_activity"](
        spark, awkward_data, store_dir=str(tmp_path)
    )
    assert len(daily_df.inputFiles()) == 13
    assert_matches_sql_definition(daily_df, "stream_daily_activity", awkward_data)
