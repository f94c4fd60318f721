"""Tests for broadcast size checks, hot key salting and join prefiltering."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from staycurve.operators import joins
from staycurve.operators.joins import join_dimension, fits_broadcast, prefilter_by_keys
from staycurve.plans.features import feature_backfill
from staycurve.settings import AS_OF
from staycurve.streaming.activity import stream_activity_features
from tests.made_up import make_edge_case_tables, write_sources
from tests.support import assert_rows_equal, to_sorted_pandas, settings


@pytest.fixture
def facts(spark):
    return spark.range(9000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 31 > 0 THEN id % 499 END AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(800).selectExpr("id % 400 AS key", "id AS detail")


@pytest.mark.usefixtures("spread_out")
def test_hot_key_is_salted_without_changing_result(spark, facts, dimension):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_dimension(facts, dimension, "key", fact_id="id")
        assert_rows_equal(joined_df, facts.join(dimension, "key").collect())
        partition_sizes = to_sorted_pandas(
            joined_df.groupBy(spark_partition_id()).count()
        )["count"]
    assert partition_sizes.max() < 0.15 * partition_sizes.sum()


@pytest.fixture
def keys_split(monkeypatch):
    """Record the hot keys salted by each sessions join."""
    salted_keys, find_hot_keys = [], joins._hot_keys

    def record_hot_keys(*args):
        hot_keys_df = find_hot_keys(*args)
        salted_keys.append({key for key, _ in hot_keys_df.collect()})
        return hot_keys_df

    monkeypatch.setattr(joins, "_hot_keys", record_hot_keys)
    return salted_keys


@pytest.mark.usefixtures("spread_out")
def test_hot_key_is_salted_even_for_ignored_restaurant(spark, tmp_path, keys_split):
    data_dir = write_sources(
        tmp_path / "data", **make_edge_case_tables() | {"ignored_restaurants": [(1,)]}
    )
    feature_backfill(spark, data_dir)
    stream_activity_features(spark, data_dir, store_dir=str(tmp_path / "output"))
    write_sources(tmp_path / "data", "later", table_sessions=[(9000, 2, AS_OF, None)])
    stream_activity_features(spark, data_dir, store_dir=str(tmp_path / "output"))
    assert keys_split == [{1}, {1}, {1}]


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 16)
    matched_keys = {
        key
        for (key,) in prefilter_by_keys(
            spark.range(9000), spark.range(100), ["id"]
        ).collect()
    }
    assert matched_keys > set(range(100)) and len(matched_keys) < 1200


def test_only_provably_small_tables_are_broadcast(dimension):
    assert fits_broadcast(dimension)
    assert not fits_broadcast(dimension, n_rows=10**7)
    assert not fits_broadcast(dimension.withColumn("text", lit("of any length")))


@pytest.mark.usefixtures("spread_out")
def test_session_config_can_disable_broadcasts(dimension):
    assert not fits_broadcast(dimension)
