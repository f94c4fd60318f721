"""Tests for CSV snapshots, keyed tables, batch logs and the shared checkpoint directory."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import expr

from staycurve.runtime import materialize, get_checkpoint_dir, create_local_frame
from staycurve.schemas import FEATURE_TABLE_SCHEMA, to_ddl
from staycurve.sources import batch_log, keyed_table
from staycurve.sources.batch_log import BatchLog, SortedLog
from staycurve.sources.dated_table import DatePartitionedTable
from staycurve.sources.feature_csv import (
    read_snapshot,
    list_snapshot_timestamps,
    write_snapshot,
)
from staycurve.sources.folders import Folder
from staycurve.sources.keyed_table import KeyedTable
from staycurve.sources.tables import SourceError
from staycurve.sources.versions import VersionStore
from tests.made_up import NAMES
from tests.support import assert_rows_equal

MORNING = datetime(2025, 3, 5, 9, 7, 30)
EVENING = datetime(2025, 3, 5, 21, 0)


def make_feature_df(spark, names):
    rows = [
        dict.fromkeys(FEATURE_TABLE_SCHEMA)
        | {"restaurant_id": restaurant_id, "fantasy_name": name, "mrr": 1e-7 / 3}
        | {"created_at": datetime(2024, 3, 10, 2, 30, 0, 1)}
        for restaurant_id, name in enumerate(names)
    ]
    return create_local_frame(
        spark, (row.values() for row in rows), to_ddl(FEATURE_TABLE_SCHEMA)
    )


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.text(',"\\\r\n\t #a\ufeff\x00') | st.text(), min_size=20, max_size=40)
)
@example(NAMES)
@example(['"', '""', "\r", "\n", " ", "\x00", "a\x00b", '"\x00', '\\"', "NaN"])
def test_snapshot_round_trips_arbitrary_names(spark, tmp_path_factory, names):
    snapshot_dir = Folder(spark, str(tmp_path_factory.mktemp("snapshots")))
    timestamp = write_snapshot(make_feature_df(spark, names), snapshot_dir, MORNING)
    expected_df = make_feature_df(spark, [name or None for name in names])
    assert (
        sorted(read_snapshot(snapshot_dir, timestamp).collect())
        == expected_df.collect()
    )


def test_rerun_overwrites_only_snapshot_with_same_timestamp(spark, tmp_path):
    snapshot_dir = Folder(spark, str(tmp_path))
    for names, run_time in ((["a", "b"], MORNING), (["c"], EVENING), (["d"], MORNING)):
        write_snapshot(make_feature_df(spark, names), snapshot_dir, run_time)
    names_by_snapshot = {
        timestamp: [
            row.fantasy_name for row in read_snapshot(snapshot_dir, timestamp).collect()
        ]
        for timestamp in list_snapshot_timestamps(snapshot_dir)
    }
    assert names_by_snapshot == {"5-3-2025AT9:7": ["d"], "5-3-2025AT21:0": ["c"]}
    with pytest.raises(SourceError, match="no snapshot"):
        read_snapshot(snapshot_dir, "1-1-2020AT0:0")


def test_failed_snapshot_write_is_invisible_and_preserves_previous_snapshot(
    spark, tmp_path
):
    snapshot_dir = Folder(spark, str(tmp_path))
    valid_df = make_feature_df(spark, ["a", "b"])
    timestamp = write_snapshot(valid_df, snapshot_dir, MORNING)
    failing_df = valid_df.repartition(2).withColumn("mrr", expr("1 / restaurant_id"))
    for run_time in (MORNING, EVENING):
        with pytest.raises(ArithmeticException):
            write_snapshot(failing_df, snapshot_dir, run_time)
    assert list_snapshot_timestamps(snapshot_dir) == [timestamp]
    assert_rows_equal(read_snapshot(snapshot_dir, timestamp), valid_df.collect())
    with pytest.raises(SourceError, match="no snapshot"):
        read_snapshot(snapshot_dir, "5-3-2025AT21:0")


def test_date_partitions_update_atomically_without_deleting_files(spark, tmp_path):
    table = DatePartitionedTable(Folder(spark, str(tmp_path)))
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    with pytest.raises(SourceError, match="no snapshot"):
        table.read()
    df = create_local_frame(spark, [(may, 1), (june, 0)], "as_of date, value bigint")
    table.write(df, [may, june])
    initial_files = set(tmp_path.rglob("*"))
    with pytest.raises(ArithmeticException):
        table.write(
            df.repartition(2).withColumn("value", expr("7 DIV value")), [may, june]
        )
    assert sorted(table.read().collect()) == [(may, 1), (june, 0)]
    table.write(df.filter("value = 0").withColumn("value", expr("5L")), [june])
    assert sorted(table.read().collect()) == [(may, 1), (june, 5)]
    assert table.read([june]).collect() == [(june, 5)]
    assert table.read([date(2020, 1, 1)]).collect() == []
    assert initial_files < set(tmp_path.rglob("*"))


def test_keyed_table_handles_upserts_deletes_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    schema = "key int, value string"
    table = KeyedTable(Folder(spark, str(tmp_path)), schema, ["key"])
    expected = {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, [1, 2]),
        ({4: "d"}, [3]),
        ({1: "e"}, []),
    ]
    for batch_id, (rows, replaced_keys) in enumerate(batches):
        previous = dict(expected)
        expected = {
            key: value for key, value in previous.items() if key not in replaced_keys
        } | rows
        keys_df = create_local_frame(spark, zip(replaced_keys), "key int")
        table.upsert(
            batch_id, create_local_frame(spark, rows.items(), schema), replacing=keys_df
        )
        replayed_df = table.upsert(
            batch_id, create_local_frame(spark, [(9, "ignored")], schema)
        )
        assert_rows_equal(replayed_df, rows.items())
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=batch_id), previous.items())
    assert [
        batch_id for batch_id in range(4) if table.versions.note(batch_id)["whole"]
    ] == [2]


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint", ["id"])
    with pytest.raises(InterruptedError), table.versions.attempt(0) as (attempt_dir, _):
        attempt_dir.write_table("changes", spark.sql("SELECT 99L id, false _removed"))
        raise InterruptedError
    assert_rows_equal(table.read(), [])
    table.upsert(0, spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_batch_log_records_each_batch_exactly_once(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    with pytest.raises(InterruptedError), VersionStore(root).attempt(0) as (
        attempt_dir,
        _,
    ):
        spark.range(90, 99).write.parquet(attempt_dir.path)
        raise InterruptedError
    log = BatchLog(root, "id bigint")
    for batch_id, first_id in ((0, 5), (1, 7), (1, 8)):
        log.write(batch_id, spark.range(first_id, first_id + 1))
    assert_rows_equal(log.read(), [(5, 0), (7, 1)])
    assert_rows_equal(log.read(through=0), [(5, 0)])


def test_sorted_log_compacts_runs_and_looks_up_sparse_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "MERGED_RUNS", 3)
    monkeypatch.setattr(batch_log, "MAX_RANGES", 2)
    log = SortedLog(Folder(spark, str(tmp_path)), "id bigint", "id")
    for batch_id in (*range(0, 20, 2), 18):
        log.write(
            batch_id, spark.range(50 * batch_id - 100, 50 * batch_id, numPartitions=1)
        )
    assert_rows_equal(log.read(through=19), zip(range(-100, 900)))
    assert_rows_equal(log.read(through=7), zip(range(-100, 300)))
    assert (
        len({file.rpartition("/")[0] for file in log.read(through=19).inputFiles()})
        == 2
    )
    keys_df = create_local_frame(spark, zip([-99, 5, 6, 899, 5000, None]), "id bigint")
    assert_rows_equal(log.look_up(19, keys_df), zip([-99, 5, 6, 899]))


def test_existing_results_and_unmanaged_directories_are_not_overwritten(
    spark, tmp_path
):
    output_dir = Folder(spark, str(tmp_path))
    original_df = output_dir.write_table("result", spark.range(1))
    with pytest.raises(FileExistsError, match="new folder"):
        output_dir.write_table("result", spark.range(5))
    assert_rows_equal(original_df, [(0,)])
    (tmp_path / "snapshot=5-3-2025AT9%3A7").mkdir()
    with pytest.raises(FileExistsError, match="not ours"):
        write_snapshot(make_feature_df(spark, ["a"]), output_dir, MORNING)


def test_materialize_uses_reliable_checkpoints_in_shared_directory(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
