"""Tests that queries on the largest table prune columns, filter early and stay in the JVM."""

import re

import pytest

from staycurve.catalog import get_all_jobs
from staycurve.plans.features import feature_table, last_activity
from staycurve.plans.revenue import bill_reconciliation


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(table, plan):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_activity_features_share_one_scan_after_anchors(spark, tiny_data, plan_of):
    plan = plan_of(feature_table(spark, tiny_data))
    (scan,) = find_table_scans("table_sessions", plan)
    assert "GreaterThanOrEqual(total_service_price,0.00)" in scan
    assert not re.search("Python|Window|Cartesian|NestedLoop", plan)


def test_anchors_are_broadcast_without_their_range_bounds(spark, tiny_data, plan_of):
    plan = plan_of(feature_table(spark, tiny_data))
    (broadcast_input,) = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*year_.*)", plan
    )
    assert re.findall(r"(\w+)#", broadcast_input) == [
        "restaurant_id",
        "last_created_at",
        "year_length",
    ]


@pytest.mark.usefixtures("spread_out")
def test_sessions_are_shuffled_by_salted_key_without_broadcast(
    spark, tiny_data, plan_of
):
    plan = plan_of(feature_table(spark, tiny_data))
    assert re.search(r"hashpartitioning\(restaurant_id#\w+, _slice#", plan)


def test_anchor_scan_prunes_unused_columns(spark, tiny_data, plan_of):
    (scan,) = find_table_scans(
        "table_sessions", plan_of(last_activity(spark, tiny_data))
    )
    assert "ReadSchema: struct<restaurant_id:bigint,created_at:timestamp_ntz>" in scan


@pytest.mark.usefixtures("spread_out")
def test_bills_are_partially_aggregated_before_single_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(bill_reconciliation(spark, tiny_data))
    pre_shuffle_plan, _ = plan.split("hashpartitioning(session_id")
    assert "partial_sum(total_service_price" in pre_shuffle_plan


def get_pre_shuffle_plan(plan, table, key):
    """Return the part of the plan between the scan of ``table`` and the next shuffle on ``key``."""
    return plan.split(f"/{table}.parquet")[1].split(
        f"Arguments: hashpartitioning({key}"
    )[0]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "name",
    ["recent_active_revenue", "recent_revenue_total", "cancelled_last_month_revenue"],
)
def test_bills_use_predicate_pushdown_and_prefilter_before_shuffle(
    spark, tiny_data, plan_of, name
):
    plan = plan_of(get_all_jobs()[name](spark, tiny_data))
    pre_shuffle_plan = get_pre_shuffle_plan(plan, "individual_bills", "session_id")
    assert (
        "GreaterThanOrEqual(session_id" in pre_shuffle_plan
        and "LeftSemi" in pre_shuffle_plan
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "name", ["weekly_revenue", "weekly_sessions", "monthly_activity_features"]
)
def test_sessions_are_prefiltered_before_shuffle(spark, tiny_data, plan_of, name):
    plan = plan_of(get_all_jobs()[name](spark, tiny_data))
    assert "LeftSemi" in get_pre_shuffle_plan(plan, "table_sessions", "restaurant_id")
