"""Reproducible random splits that depend on the seed and row key, never on partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from staycurve.functions.stats import draw
from staycurve.operators.ordered import with_row_number
from staycurve.schemas import KEY

N_FOLDS = 5
FOLD_SEED = 42


def mark_holdout(
    df: DataFrame, holdout_size: int, seed: int, key: str = KEY
) -> DataFrame:
    """Flag exactly ``holdout_size`` random rows as ``held_out``, or all rows if there are fewer.

    The rows with the smallest random draws are held out. Only the largest of those draws is
    collected and used as a threshold, which turns the split into a filter.
    """
    sort_key = struct(draw("holdout", seed, key).alias("draw"), col(key).alias("key"))
    sampled_df = (
        df.select(sort_key.alias("ticket")).orderBy("ticket").limit(holdout_size)
    )
    max_sort_key = sampled_df.agg(F.max("ticket")).first()[0]
    if max_sort_key is None:
        return df.withColumn("held_out", lit(False))
    threshold = struct(
        lit(max_sort_key.draw).alias("draw"), lit(max_sort_key.key).alias("key")
    )
    return df.withColumn("held_out", sort_key <= threshold)


def split_holdout(
    df: DataFrame, holdout_size: int, seed: int, key: str = KEY
) -> tuple[DataFrame, DataFrame]:
    """Return the holdout rows selected by :func:`mark_holdout` and the remaining rows."""
    flagged_df = mark_holdout(df, holdout_size, seed, key)
    return flagged_df.filter("held_out").drop("held_out"), flagged_df.filter(
        "NOT held_out"
    ).drop("held_out")


def assign_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED, key: str = KEY
) -> DataFrame:
    """Assign a 1-based ``fold`` round-robin in random order, so fold sizes differ by at most 1."""
    numbered_df = with_row_number(df, [draw("fold", seed, key), key], "fold")
    return numbered_df.withColumn("fold", ((col("fold") - 1) % n_folds + 1).cast("int"))
