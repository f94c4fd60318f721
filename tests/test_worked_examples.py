"""Test jobs against hand-calculated results for four synthetic restaurants.

Of the two club members, one churns after 30 days and one is censored at 90. The two non-members
churn after 60 and 120 days. The last restaurant signed up in September, the others in October.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from staycurve.catalog import get_all_jobs
from staycurve.runtime import materialize
from tests.made_up import record, write_sources
from tests.support import assert_rows_equal, run_all

SEPTEMBER = datetime(2024, 9, 1)
OCTOBER = datetime(2024, 10, 3)

JOBS = [
    "churn_by_recent_usage",
    "cohort_confidence_bands",
    "feature_box_profile",
    "flag_mean_brier",
    "followup_overlap_grid",
    "monthly_churn_report",
    "scoring_drift",
    "signup_cohort_retention",
    "source_audit",
    "stratified_logrank",
]


def make_account(key, has_club, mrr, created_at, lifetime_days):
    deleted_at = lifetime_days and created_at + timedelta(lifetime_days)
    return dict(
        id=key,
        has_clube=has_club,
        mrr=Decimal(mrr),
        created_at=created_at,
        deleted_at=deleted_at,
    )


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = write_sources(
        tmp_path_factory.mktemp("worked"),
        restaurants=[
            make_account(1, True, 10, OCTOBER, 30),
            make_account(2, True, 10, OCTOBER, None),
            make_account(3, False, 30, OCTOBER, 60),
            make_account(4, False, 30, SEPTEMBER, 120),
        ],
        restaurant_users=[(1,), (2,), (3,), (4,), (None,), (9,), (9,)],
        table_sessions=[
            (1, 1, OCTOBER + timedelta(9), Decimal(5)),
            (2, 1, OCTOBER + timedelta(20), Decimal(5)),
            (3, 2, OCTOBER - timedelta(11), Decimal(5)),
            (4, 9, None, Decimal(-1)),
        ],
        individual_bills=[(1, None), (7, Decimal(1))],
        scoring_lines=[
            (n, "a.csv", record(mrr=mrr)) for n, mrr in enumerate(["30", "40", ""])
        ],
    )
    futures = run_all(
        lambda name: materialize(get_all_jobs()[name](spark, data_dir)), JOBS
    )
    return lambda name: futures[name].result()


def test_stratified_logrank(result):
    # Only the October stratum has both arms. Club share at risk: 2 of 3 on day 30, 1 of 2 on day 60.
    expected, variance = 2 / 3 + 1 / 2, 2 / 9 + 1 / 4
    row = ("club", 1, expected, variance, 1 / 17, math.erfc(math.sqrt(1 / 34)), False)
    assert_rows_equal(result("stratified_logrank").filter("comparison = 'club'"), [row])


def test_confidence_bands(result):
    # One event among two subjects gives survival 0.5 with the textbook limits of 0.006 and 0.910.
    club_df = result("cohort_confidence_bands").filter(
        "cohort = 'club' AND time_days <= 60"
    )
    rounded_df = club_df.selectExpr(
        *club_df.columns[1:4], "round(lower, 3)", "round(upper, 3)"
    )
    expected = [
        (0.0, 2, 1.0, 1.0, 1.0),
        (30.0, 2, 0.5, 0.006, 0.91),
        (60.0, 1, 0.5, 0.006, 0.91),
    ]
    assert_rows_equal(rounded_df, expected)


def test_mean_brier_scores(result):
    # Total loss per 30-day interval. In the last interval, the survivor has a censoring weight of 2.
    overall = [0, 9 / 16 + 3 / 16, 4 / 4, 2 / 4 + 2 / 4]
    by_club = [0, 2 / 4, 4 / 4, 2 / 4 + 2 / 4]
    expected = [("none", 90, sum(overall) / 12), ("has_club", 90, sum(by_club) / 12)]
    assert_rows_equal(
        result("flag_mean_brier").filter("model IN ('none', 'has_club')"), expected
    )


def test_retention_triangle(result):
    september = [
        (date(2024, 9, 1), age, 1, 1, float(age < 120)) for age in range(0, 121, 30)
    ]
    october = [(0, 3, 3, 1.0), (30, 3, 3, 2 / 3), (60, 3, 2, 1 / 3), (90, 3, 1, 1 / 3)]
    expected = [*september, *((date(2024, 10, 1), *row) for row in october)]
    assert_rows_equal(result("signup_cohort_retention"), expected)


def test_followup_overlap_grid(result):
    expected = [
        ("club", day - 60, float(day), 1, 1 + (day == 60)) for day in range(60, 90)
    ]
    assert_rows_equal(
        result("followup_overlap_grid").filter("comparison = 'club'"), expected
    )


def test_box_profile(result):
    expected = [(0, 1, 10.0, 10.0, 10.0, 10.0, 0), (1, 3, 70 / 3, 20.0, 30.0, 30.0, 0)]
    assert_rows_equal(
        result("feature_box_profile").filter("feature = 'mrr'").drop("feature"),
        expected,
    )


def test_source_audit(result):
    expected = [
        ("restaurants", "no_sessions", 2, 4),
        ("restaurant_users", "null_restaurant", 1, 7),
        ("restaurant_users", "unknown_restaurant", 2, 7),
        ("table_sessions", "unknown_restaurant", 1, 4),
        ("table_sessions", "null_time", 1, 4),
        ("table_sessions", "negative_price", 1, 4),
        ("individual_bills", "unknown_session", 1, 2),
        ("individual_bills", "null_price", 1, 2),
    ]
    assert_rows_equal(result("source_audit").filter("bad_rows > 0"), expected)


def test_scoring_drift(result):
    expected = [("mrr", 20.0, 10.0, 2, 1, 35.0, 1.5)]
    assert_rows_equal(result("scoring_drift").filter("feature = 'mrr'"), expected)


def test_monthly_churn(result):
    months = [
        (9, (0, 1, 0, 1), (0, 30, 0, 30), (None, None)),
        (10, (1, 3, 0, 4), (30, 50, 0, 80), (0.0, 0.0)),
        (11, (4, 0, 1, 3), (80, 0, 10, 70), (1 / 4, 1 / 8)),
        (12, (3, 0, 2, 1), (70, 0, 60, 10), (2 / 3, 6 / 7)),
    ]
    expected = [
        (date(2024, m, 1), *counts, *map(Decimal, mrr), *rates)
        for m, counts, mrr, rates in months
    ]
    assert_rows_equal(result("monthly_churn_report"), expected)


def test_churn_by_usage(result):
    # The first restaurant's older session leaves the lookback window exactly at its churn time.
    expected = [
        (0, 269.0, 2, 365 * 2 / 269),
        (1, 11.0 + 10, 1, 365 / 21),
        (2, 10.0, 0, 0.0),
    ]
    assert_rows_equal(result("churn_by_recent_usage"), expected)
