"""Tests comparing concordance with brute-force pair counts."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from staycurve.operators import screening
from staycurve.operators.concordance import (
    concordance,
    count_pairs,
    aggregate_pair_counts,
    to_weighted_entries,
)
from staycurve.operators.screening import screen_features_approx
from staycurve.plans.baselines import approx_concordance
from tests import brute_force
from tests.made_up import make_synthetic_subjects
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    to_sorted_pandas,
    to_spark,
)

COUNT_COLUMNS = ["comparable", "concordant", "discordant", "tied"]


def expected_counts(subjects):
    return [
        (group, *brute_force.pair_counts(rows.time_us, rows.event, rows.risk))
        for group, rows in subjects.groupby("group")
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 6), st.booleans(), st.floats(-1e12, 1e12)
        ),
        min_size=1,
        max_size=80,
    )
)
def test_matches_brute_force_on_small_inputs(spark, rows):
    subjects = pd.DataFrame(rows, columns=["group", "time_us", "event", "risk"])
    actual = concordance(to_spark(spark, subjects), ["group"])
    assert_rows_equal(actual.select("group", *COUNT_COLUMNS), expected_counts(subjects))


@pytest.mark.parametrize("task_rows", [10_000, 40])
def test_handles_skewed_times_and_risks_with_chained_near_ties(spark, task_rows):
    rng = np.random.default_rng(5)
    subjects = pd.DataFrame(
        {
            "group": rng.choice(3, 900, p=[0.7, 0.29, 0.01]),
            "time_us": np.where(rng.random(900) < 0.4, 30, rng.integers(0, 200, 900)),
            "event": rng.random(900) < 0.6,
            "risk": np.where(
                rng.random(900) < 0.4, 0, rng.integers(-20, 20, 900) * 0.6e-8
            ),
        }
    )
    subjects.loc[::17, "risk"] = np.nan
    actual = concordance(to_spark(spark, subjects), ["group"], task_rows=task_rows)
    sizes = subjects.groupby("group").risk.count().tolist()
    expected = [
        (*counts, size) for counts, size in zip(expected_counts(subjects), sizes)
    ]
    assert_rows_equal(actual.select("group", *COUNT_COLUMNS, "n_rows"), expected)


def test_c_index_is_null_without_comparable_pairs(spark):
    subjects = pd.DataFrame(
        {"time_us": [5, 5, 1], "event": [True, True, False], "risk": [1, 2, 3]}
    )
    assert_rows_equal(concordance(to_spark(spark, subjects)), [(3, 0, 0, 0, 0, None)])


def test_c_index_is_computed_when_pair_counts_overflow_bigint(spark):
    weight = 2**33
    rows = [
        (1, True, 2.0, weight),
        (2, False, 1.0, 3 * weight),
        (2, False, 2.0, weight),
    ]
    counts_df = to_spark(
        spark, pd.DataFrame(rows, columns=["time_us", "event", "risk", "count"])
    )
    totals = aggregate_pair_counts(
        count_pairs(to_weighted_entries(counts_df), [], n_tasks=1), []
    )
    assert_rows_equal(totals.select("n_rows", "c_index"), [(5 * weight, 0.875)])
    with pytest.raises(SparkRuntimeException, match="outnumber a bigint"):
        totals.collect()


@pytest.mark.parametrize("max_error", [0.005, 0.1])
def test_binned_estimates_are_within_error_bound(spark, max_error):
    subjects = make_synthetic_subjects(3000).assign(group="broad")
    subjects["time_us"] += subjects.restaurant_id
    # Each of these groups falls within a single time bin, so its C-index requires an exact count.
    subjects.loc[:39, ["group", "time_us"]] = [
        ["narrow", 10**13 + index] for index in range(40)
    ]
    subjects.loc[40:49, ["group", "time_us", "event"]] = ["no_pairs", 5, True]
    features = ["strong", "weak", "noise_0"]
    actual = to_sorted_pandas(
        screen_features_approx(
            to_spark(spark, subjects), features, ["group"], max_error
        )
    )
    assert len(actual) == 9
    for group, feature, n_rows, estimate in actual.itertuples(index=False):
        rows = subjects[subjects.group == group]
        exact = brute_force.c_index(rows.time_us, rows.event, rows[feature])
        assert n_rows == rows[feature].count()
        assert (
            np.isnan(estimate) if exact is None else abs(estimate - exact) <= max_error
        )


def test_frequent_times_and_values_do_not_trigger_exact_fallback(spark, monkeypatch):
    monkeypatch.delattr(screening, "concordance")
    subjects = make_synthetic_subjects(3000)
    subjects.loc[::3, "time_us"], subjects.loc[::2, "weak"] = 10**12, 0.5
    subjects.loc[1, ["time_us", "weak"]] = [10**12 + 1, 0.500001]
    actual = screen_features_approx(
        to_spark(spark, subjects), ["weak"], [], 0.005
    ).first()
    exact = brute_force.c_index(subjects.time_us, subjects.event, subjects.weak)
    assert actual.c_index == pytest.approx(exact, abs=0.005)


@pytest.mark.parametrize("tables", ["awkward_data", "small_data"])
def test_every_cohort_and_feature_is_screened(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = run_sql_definition("feature_table", data_dir).to_pandas()
    members = (
        run_sql_definition("cohort_members", data_dir).to_pandas().query("time_us >= 0")
    )
    cohorts = members.merge(features, on="restaurant_id").groupby("cohort")
    actual = approx_concordance(spark, data_dir).collect()
    assert len(actual) == 152
    for cohort, feature, n_rows, estimate in actual:
        rows = cohorts.get_group(cohort)
        exact = brute_force.c_index(rows.time_us, rows.event, rows[feature])
        assert (n_rows, estimate) == (
            rows[feature].count(),
            pytest.approx(exact, abs=0.005),
        )
