"""Tests that stored tables match their sources regardless of batching, arrival order or restarts."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from staycurve.catalog import get_all_jobs
from staycurve.plans.inputs import Inputs
from staycurve.schemas import KEY
from staycurve.settings import AS_OF
from staycurve.sources.batch_log import SortedLog
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import load_model
from staycurve.sources.scoring_lines import select_valid_records
from staycurve.streaming.activity import stream_silent_spells
from staycurve.streaming.refresh import FeatureRefresh, incremental_feature_refresh
from staycurve.streaming.scoring import stream_scoring
from tests.made_up import make_edge_case_tables, write_sources
from tests.support import assert_matches_sql_definition, assert_rows_equal, run_selected

STREAMED_TABLES = {
    "stream_last_activity": ["table_sessions"],
    "stream_daily_activity": ["table_sessions"],
    "stream_activity_features": ["table_sessions"],
    "stream_silent_spells": ["table_sessions"],
    "stream_recent_revenue": ["table_sessions", "individual_bills"],
    "stream_cohort_life_table": ["restaurants"],
    "stream_account_monitor": ["table_sessions", "individual_bills"],
}

# Jobs whose state depends on `as_of`, mapped to the SQL definition they must match at its default.
SLIDING_WINDOW_JOBS = {
    "stream_silent_spells": "stream_silent_spells",
    "stream_recent_revenue": "stream_recent_revenue",
    "stream_cohort_life_table": "stream_cohort_life_table",
    "incremental_feature_refresh": "feature_table",
}


def make_input_batches(streamed_tables, count=3):
    """Return the edge-case tables, with streamed tables shuffled and split into `count` batches."""
    tables = make_edge_case_tables()
    for name in streamed_tables:
        random.Random(name).shuffle(tables[name])
    batches = [
        {name: tables[name][index::count] for name in streamed_tables}
        for index in range(count)
    ]
    return [tables | batches[0], *batches[1:]]


def remove_last_commit(output_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def check_stream_recovery(spark, base_dir, name):
    """Verify a job after two batches, then after a crash and a third. Return its commit count."""
    data_dir = base_dir / "data" / name
    store_dir = base_dir / "shared_store"
    output_dir = store_dir / name

    def run_and_verify():
        result_df = get_all_jobs()[name](
            spark, str(data_dir), files_per_batch=1, store_dir=str(store_dir)
        )
        assert_matches_sql_definition(result_df, name, data_dir)

    first_batch, second_batch, third_batch = make_input_batches(STREAMED_TABLES[name])
    write_sources(data_dir, "first", **first_batch)
    write_sources(data_dir, "second", **second_batch)
    run_and_verify()
    remove_last_commit(output_dir)
    write_sources(data_dir, "third", **third_batch)
    run_and_verify()
    return len(list(output_dir.glob("checkpoint/commits/[0-9]*")))


@pytest.fixture(scope="module")
def batches_followed(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    return run_selected(
        request, lambda name: check_stream_recovery(spark, base_dir, name)
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_crash_with_out_of_order_input(batches_followed, name):
    assert batches_followed[name].result() == 3


@pytest.fixture(scope="module")
def stores_moved(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("moves")

    def advance_as_of(name):
        data_dir = base_dir / name
        options = {"store_dir": str(base_dir / "store")}
        if name not in STREAMED_TABLES:
            options["n_batches"] = 1
        batches = make_input_batches(STREAMED_TABLES.get(name, []), count=2)
        for index, as_of in enumerate([AS_OF - timedelta(days=12, hours=5), AS_OF]):
            write_sources(data_dir, index, **batches[index])
            result_df = get_all_jobs()[name](
                spark, str(data_dir), as_of=as_of, **options
            )
        return result_df, data_dir

    return run_selected(request, advance_as_of)


@pytest.mark.parametrize("name", SLIDING_WINDOW_JOBS)
def test_advancing_as_of_matches_full_recompute(stores_moved, name):
    result_df, data_dir = stores_moved[name].result()
    assert_matches_sql_definition(result_df, SLIDING_WINDOW_JOBS[name], data_dir)


@pytest.mark.parametrize("name", ["stream_activity_features", "stream_recent_revenue"])
def test_small_batch_with_late_row_reads_limited_history(
    spark, tmp_path, monkeypatch, name
):
    def ingest_and_verify(part, sessions, bills, **tables):
        data_dir = write_sources(
            tmp_path / "data",
            part,
            table_sessions=sessions,
            individual_bills=bills,
            **tables,
        )
        assert_matches_sql_definition(
            get_all_jobs()[name](spark, data_dir, store_dir=str(tmp_path)),
            name,
            data_dir,
        )

    def lookup_spy(*args):
        matched_df = original_lookup(*args)
        rows_read.append(matched_df.count())
        return matched_df

    price = Decimal(7)
    rows_read = []
    original_lookup = SortedLog.look_up
    history = [
        (n, n % 30, AS_OF - timedelta(hours=20_024 - n), price) for n in range(20_000)
    ]
    ingest_and_verify(
        "old", history, [(n, price) for n in range(20_001)], restaurants=zip(range(30))
    )
    monkeypatch.setattr(SortedLog, "look_up", lookup_spy)
    sessions = [(20_000 + n, n, AS_OF, price) for n in range(20)]
    sessions.append((20_020, 25, AS_OF - timedelta(days=200), price + 1))
    ingest_and_verify("new", sessions, [(3, price), (19_900, price), (20_005, price)])
    assert 0 < sum(rows_read) < len(history) / 50


def test_late_sessions_shorten_then_retract_inactivity_alert(spark, tmp_path):
    def ingest_and_get_gaps(*days_ago):
        sessions = [(days, 1, AS_OF - timedelta(days), None) for days in days_ago]
        data_dir = write_sources(
            tmp_path / "data", days_ago[0], table_sessions=sessions
        )
        gaps_df = stream_silent_spells(
            spark, data_dir, store_dir=str(tmp_path / "output")
        )
        return [(row.silent_days, row.resumed_at) for row in gaps_df.collect()]

    assert ingest_and_get_gaps(50) == [(50, None)]
    assert ingest_and_get_gaps(21) == [(29, AS_OF - timedelta(21))]
    assert ingest_and_get_gaps(30) == []


def test_scoring_keeps_latest_valid_record_per_restaurant(spark, tmp_path):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "stream_scoring"
    lines = tables.pop("scoring_lines")
    data_dir = write_sources(
        tmp_path / "data", "newer", scoring_lines=lines[5:], **tables
    )
    stream_scoring(spark, data_dir, store_dir=str(tmp_path))
    remove_last_commit(output_dir)
    write_sources(tmp_path / "data", "older", scoring_lines=lines[:5])
    predictions_df = stream_scoring(spark, data_dir, store_dir=str(tmp_path))

    model = load_model(Folder(spark, str(output_dir / "model")))
    latest_df = select_valid_records(Inputs(spark, data_dir).lines).where(
        "line_id IN (3, 5, 6)"
    )
    expected_df = latest_df.select(KEY, "line_id", model.risk(), model.survival_at(210))
    assert_rows_equal(predictions_df, expected_df.collect())
    assert sorted(pd.read_parquet(output_dir / "rejected").line_id) == list(
        range(7, 14)
    )
    assert len(list(output_dir.glob("model/version=*"))) == 1


def test_refresh_resumes_after_mid_batch_failure(spark, awkward_data, tmp_path):
    output_dir = str(tmp_path / "output")
    store = Folder(spark, output_dir) / "incremental_feature_refresh"
    refresh = FeatureRefresh(Inputs(spark, awkward_data), store)
    tables = make_edge_case_tables()

    def assert_covers_ids_below(limit):
        sessions = [row for row in tables["table_sessions"] if row[0] < limit]
        partial_data_dir = write_sources(
            tmp_path / str(limit), **tables | {"table_sessions": sessions}
        )
        assert_matches_sql_definition(
            refresh.features.read(), "feature_table", partial_data_dir
        )

    assert_covers_ids_below(-5)
    refresh.plan(n_batches=2)
    with pytest.raises(ValueError, match="not the next one"):
        refresh.apply(2)
    refresh.apply(1)
    refresh.apply(1)

    def fail_upsert(*_, **__):
        raise InterruptedError

    refresh.features.upsert = fail_upsert
    with pytest.raises(InterruptedError):
        refresh.apply(2)
    assert_covers_ids_below(1499)
    resumed_df = incremental_feature_refresh(
        spark, awkward_data, n_batches=5, store_dir=output_dir
    )
    assert_matches_sql_definition(resumed_df, "feature_table", awkward_data)


def test_refresh_deletes_row_that_no_longer_qualifies(spark, tmp_path):
    def ingest_and_refresh(session, **options):
        data_dir = write_sources(
            tmp_path / "data", session[0], table_sessions=[session]
        )
        output_dir = str(tmp_path / "output")
        features_df = incremental_feature_refresh(
            spark, data_dir, store_dir=output_dir, **options
        )
        return features_df.select(KEY, "average_table_session")

    assert_rows_equal(
        ingest_and_refresh((1, 404, datetime(2022, 1, 1), Decimal(12))), [(404, 12.0)]
    )
    assert_rows_equal(ingest_and_refresh((2, 404, datetime(2024, 1, 1), None)), [])
    with pytest.raises(ValueError, match="is as of 2025-01-01"):
        ingest_and_refresh((3, 404, None, None), as_of=datetime(2024, 1, 1))
