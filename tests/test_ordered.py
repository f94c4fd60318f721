"""Tests that block-wise scans match a single window over each group."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from staycurve.operators import ordered
from staycurve.operators.ordered import OrderedFrame, with_row_number
from tests.support import to_sorted_pandas, to_spark

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "group": rng.choice(
                ["hot", None, "a", "b"], 600, p=[0.55, 0.4, 0.045, 0.005]
            ),
            "position": np.arange(600),
            "count": rng.integers(0, 5, 600),
            "factor": rng.uniform(0.98, 1, 600),
            "sparse": np.where(rng.random(600) < 0.01, rng.random(600), np.nan),
        }
    )


def test_scans_carry_state_across_blocks_including_null_group(spark, rows):
    ordered_frame = OrderedFrame.of(to_spark(spark, rows), ["position"], ["group"])
    scanned = ordered_frame.scan(
        before=ordered.exclusive_prefix_sum(col("count")),
        onwards=ordered.suffix_sum(col("count")),
        total=ordered.running_sum(col("factor")),
        product=ordered.running_product(col("factor")),
        latest=ordered.latest(col("sparse")),
        following=ordered.following(col("count")),
    )
    actual = to_sorted_pandas(scanned.frame, "position")
    groups = rows.groupby("group", dropna=False)
    prefix_sum = groups["count"].cumsum() - rows["count"]
    assert ordered_frame.n_blocks == 4
    np.testing.assert_array_equal(actual["before"], prefix_sum)
    np.testing.assert_array_equal(
        actual["onwards"], groups["count"].transform("sum") - prefix_sum
    )
    np.testing.assert_allclose(actual["total"], groups["factor"].cumsum())
    np.testing.assert_allclose(actual["product"], groups["factor"].cumprod())
    np.testing.assert_array_equal(actual["latest"], groups["sparse"].ffill())
    np.testing.assert_array_equal(actual["following"], groups["count"].shift(-1))


def test_running_product_does_not_drift_across_blocks(spark):
    factor = when(col("id") < 400, 1 - 1 / (col("id") + 7)).otherwise(1.0)
    scanned = OrderedFrame.of(spark.range(1000), ["id"]).scan(
        product=ordered.running_product(factor)
    )
    assert scanned.frame.where("id >= 399").select("product").distinct().count() == 1


def test_row_numbers_follow_descending_order_with_tiebreaker(spark, rows):
    ranked_df = with_row_number(
        to_spark(spark, rows), [desc("count"), "position"], "place"
    )
    expected = rows["count"].rank(method="first", ascending=False)
    np.testing.assert_array_equal(
        to_sorted_pandas(ranked_df, "position")["place"], expected
    )


def test_skewed_group_is_split_across_partitions(spark, rows):
    ranked_df = with_row_number(to_spark(spark, rows), ["position"], "place", ["group"])
    partition_sizes_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("place").alias("rows")
    )
    assert to_sorted_pandas(partition_sizes_df)["rows"].max() < 0.35 * len(rows)
