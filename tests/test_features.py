"""Tests for the feature table, using hand-calculated expected values, and for its backfills."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staycurve.operators.activity import WEEKS
from staycurve.plans.features import average_ticket, feature_backfill, feature_table
from staycurve.sources.dated_table import DatePartitionedTable
from staycurve.sources.folders import Folder
from staycurve.sources.tables import SourceError
from tests.made_up import write_sources
from tests.support import assert_rows_equal


def january(day, hour=0):
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def hand_worked(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("hand_worked"),
        restaurants=[
            {"id": 101, "created_at": january(1)},
            {"id": 102, "created_at": january(1), "deleted_at": january(11, 12)},
            {"id": 103, "created_at": january(12)},
            {"id": 104, "created_at": january(22)},
            {"id": 105, "created_at": january(1)},
        ],
        restaurant_users=[(101,), (101,), (102,), (104,), (105,)],
        table_sessions=[
            (1, 101, january(31, 3), Decimal(100)),
            (2, 101, january(31), Decimal(10)),
            (3, 101, january(24), Decimal(20)),
            (4, 101, january(17), Decimal(40)),
            (5, 101, january(10), Decimal(80)),
            (6, 101, january(30), Decimal(0)),
            (7, 101, january(29), Decimal(-5)),
            (8, 102, january(10, 12), None),
            (9, 102, january(10, 8), Decimal(30)),
            (10, 103, january(20), Decimal(50)),
            (11, 999, january(20), Decimal(70)),
        ],
    )


def test_handles_window_boundaries_orphans_and_ignored_ids(spark, hand_worked):
    features = feature_table(
        spark, hand_worked, as_of=datetime(2024, 2, 1), ignored_ids=[105]
    )
    columns = [
        "survival_days",
        "total_users",
        *WEEKS.revenue,
        "variance_x",
        *WEEKS.tabs,
    ]
    assert_rows_equal(
        features.select(
            "restaurant_id", *columns, "variance_y", "average_table_session"
        ),
        [
            (101, 31.0, 2, 30.0, 60.0, 120.0, 1400.0, 2, 2, 2, 0.0, 250 / 6),
            (102, 10.5, 1, 30.0, 0.0, 0.0, 200.0, 1, 0, 0, 2 / 9, 30.0),
            (103, None, None, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0.0, 50.0),
            (104, 10.0, 1, *[None] * 9),
            (999, *[None] * 10, 70.0),
        ],
    )


def test_one_year_lookback_from_leap_day_starts_on_february_28(spark, tmp_path):
    sessions = [
        (1, 1, datetime(2024, 2, 29, 5), Decimal(10)),
        (2, 1, datetime(2023, 2, 28, 5), Decimal(20)),
        (3, 1, datetime(2023, 2, 28, 4, 59), Decimal(900)),
    ]
    data_dir = write_sources(tmp_path, table_sessions=sessions)
    assert_rows_equal(average_ticket(spark, data_dir), [(1, 15.0)])


def test_max_decimal_prices_do_not_overflow(spark, tmp_path):
    price = Decimal("9999999999999999.99")
    sessions = [
        (session_id, 1, january(1 + session_id % 5), price) for session_id in range(50)
    ]
    data_dir = write_sources(tmp_path, restaurants=[{"id": 1}], table_sessions=sessions)
    features = feature_table(spark, data_dir).select(
        "soma_ult_sem", "average_table_session"
    )
    assert_rows_equal(features, [(40e16, 1e16)])


def test_source_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="restaurants is missing"):
        feature_table(spark, str(tmp_path))


def test_source_error_names_missing_column(spark, tmp_path):
    data_dir = write_sources(tmp_path)
    pq.write_table(
        pa.table({"login": [1]}), tmp_path / "restaurant_users.parquet" / "0.parquet"
    )
    with pytest.raises(
        SourceError, match="restaurant_users lacks the columns restaurant_id"
    ):
        feature_table(spark, data_dir)


def test_backfill_rerun_overwrites_only_target_partitions(
    spark, hand_worked, empty_data, tmp_path
):
    def run_backfill(data_dir, month, n_months):
        as_of = datetime(2024, month, 15)
        feature_backfill(
            spark, data_dir, as_of=as_of, n_months=n_months, store_dir=str(tmp_path)
        )
        backfill_df = DatePartitionedTable(
            Folder(spark, str(tmp_path / "backfill"))
        ).read()
        return dict(backfill_df.groupBy("as_of").count().collect())

    february, march, april = (date(2024, month, 1) for month in (2, 3, 4))
    assert run_backfill(hand_worked, month=4, n_months=3) == {
        february: 4,
        march: 4,
        april: 4,
    }
    assert run_backfill(hand_worked, month=3, n_months=1) == {
        february: 4,
        march: 4,
        april: 4,
    }
    assert run_backfill(empty_data, month=3, n_months=1) == {february: 4, april: 4}
