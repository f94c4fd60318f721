"""Tests that approximate profiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd

from staycurve.plans.features import feature_table
from staycurve.plans.profiles import (
    approx_active_restaurants,
    approx_feature_quartiles,
    approx_ticket_quartiles,
)
from staycurve.settings import AS_OF
from tests.made_up import write_sources
from tests.support import run_sql_definition, to_sorted_pandas


def assert_quartiles(row, values, rank_error):
    values = sorted(values)
    for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_feature_quartiles(spark, small_data):
    features = to_sorted_pandas(feature_table(spark, small_data))
    actual = approx_feature_quartiles(spark, small_data).collect()
    assert len(actual) == 20
    for row in actual:
        values = features[row.feature].dropna()
        assert (row.n_values, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quartiles(row, values, 0.001)


def test_ticket_quartiles(spark, awkward_data):
    prices = (
        run_sql_definition("last_year_sessions", awkward_data)
        .to_pandas()
        .groupby("restaurant_id")
        .price
    )
    actual = approx_ticket_quartiles(spark, awkward_data).collect()
    assert {
        row.restaurant_id: row.n_sessions for row in actual
    } == prices.size().to_dict()
    for row in actual:
        assert_quartiles(row, prices.get_group(row.restaurant_id), 0.01)


def test_ticket_quartiles_for_restaurant_spanning_multiple_files(spark, tmp_path):
    cents = np.random.default_rng(0).lognormal(8, 1, (8, 10_000)).astype(int).tolist()
    prices = [
        [Decimal(value * part) / 100 for value in row]
        for part, row in enumerate(cents, 1)
    ]
    for part, file_prices in enumerate(prices):
        sessions = [
            (part * len(file_prices) + index, 1, AS_OF, price)
            for index, price in enumerate(file_prices)
        ]
        write_sources(tmp_path, part, table_sessions=sessions)
    (row,) = approx_ticket_quartiles(spark, str(tmp_path)).collect()
    assert_quartiles(row, sum(prices, []), 0.01)


def test_ticket_quartiles_preserve_precision_of_large_decimals(spark, tmp_path):
    prices = [
        Decimal("9999999999999999.99") - Decimal("1234567890123.07") * n
        for n in range(3)
    ]
    sessions = [(index, 1, AS_OF, price) for index, price in enumerate(prices)]
    data_dir = write_sources(tmp_path, table_sessions=sessions)
    assert_quartiles(approx_ticket_quartiles(spark, data_dir).first(), prices, 0.01)


def test_active_restaurants(spark, small_data):
    sessions = pd.read_parquet(f"{small_data}/table_sessions.parquet").dropna()
    paid_sessions = sessions[sessions.total_service_price > 0].sort_values("created_at")
    days = paid_sessions.created_at.dt.date.tolist()
    ids = paid_sessions.restaurant_id.to_numpy()
    actual = approx_active_restaurants(spark, small_data).collect()
    assert sorted(row.activity_date for row in actual) == sorted(set(days))
    for day, n_sessions, estimate in actual:
        window_ids = ids[
            bisect_left(days, day - timedelta(days=29)) : bisect_right(days, day)
        ]
        exact_count = len(set(window_ids))
        assert (
            n_sessions == len(window_ids)
            and abs(estimate - exact_count) <= 0.05 * exact_count + 2
        )
