"""Univariate feature screening by concordance index (C-index)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from staycurve.operators.binning import bin_indices_column, compute_quantile_cuts
from staycurve.operators.concordance import (
    TASK_ROWS,
    concordance,
    count_pairs,
    compute_group_sizes,
    to_weighted_entries,
)
from staycurve.operators.quantiles import unpivot_features
from staycurve.runtime import materialize, choose_task_count

_MAX_PICKED_GROUPS = 10_000


def screen_features_exact(
    subjects_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`concordance` per group and feature, using the feature as the risk score."""
    max_group_size, total_rows = compute_group_sizes(subjects_df, by)
    sizes = (max_group_size, total_rows * len(features))
    return concordance(
        _unpivot_as_risks(subjects_df, features, by), [*by, "feature"], sizes=sizes
    )


def screen_features_approx(
    subjects_df: DataFrame, features: Sequence[str], by: Sequence[str], max_error: float
) -> DataFrame:
    """Compute ``n_rows`` and a ``c_index`` guaranteed within ``max_error`` of the exact value.

    Subjects are counted per (time bin, value bin) cell, which replaces the exact method's sorts
    with one aggregation. The cells give lower and upper bounds on the C-index. Groups whose
    bounds are too wide fall back to exact pair counting.
    """
    keys = [*by, "feature"]
    cells_df = materialize(
        _count_by_cell(subjects_df, features, by, n_bins=round(3 / max_error))
    )
    bounds_df = materialize(_compute_c_index_bounds(cells_df, keys))
    within_tolerance = coalesce(
        col("highest") - col("lowest") <= 2 * max_error, lit(True)
    )
    estimates_df = bounds_df.filter(within_tolerance).select(
        *keys, "n_rows", ((col("lowest") + col("highest")) / 2).alias("c_index")
    )
    fallback_df = bounds_df.filter(~within_tolerance)
    if not (n_fallback_groups := fallback_df.count()):
        return estimates_df
    # Each group is a hot key, so only pre-filter the rows when a broadcast join is possible.
    risks_df = _unpivot_as_risks(subjects_df, features, by)
    if n_fallback_groups <= _MAX_PICKED_GROUPS:
        risks_df = risks_df.join(broadcast(fallback_df), keys, "left_semi")
    exact_df = concordance(risks_df, keys).join(fallback_df, keys, "left_semi")
    return estimates_df.unionByName(exact_df.select(*estimates_df.columns))


def _unpivot_as_risks(
    subjects_df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    values_df = unpivot_features(
        subjects_df, features, keep=[*keep, "time_us", "event"]
    )
    return values_df.withColumnRenamed("value", "risk").filter(col("risk").isNotNull())


def _count_by_cell(
    subjects_df: DataFrame, features: Sequence[str], by: Sequence[str], n_bins: int
) -> DataFrame:
    """Count subjects per cell. Each quantile gets its own bin, so frequent values stay exact."""
    columns = [*features, "time_us"]
    edges = [
        np.union1d(cuts.values, np.nextafter(cuts.values, -np.inf))
        for cuts in compute_quantile_cuts(subjects_df, columns, n_bins)
    ]
    binned_df = subjects_df.withColumn("bins", bin_indices_column(columns, edges))
    feature_index = array_position(lit(list(features)), col("feature")) - 1
    time_bin = col("bins")[len(features)]
    risk_bin = col("bins")[feature_index]
    return (
        _unpivot_as_risks(binned_df, features, [*by, "bins"])
        .groupBy(
            *by,
            "feature",
            time_bin.alias("time_bin"),
            "event",
            risk_bin.alias("risk_bin"),
        )
        .agg(
            count("*").alias("count"),
            F.min("time_us").alias("first_us"),
            F.max("time_us").alias("last_us"),
            F.min("risk").alias("low"),
            F.max("risk").alias("high"),
        )
    )


def _compute_c_index_bounds(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` possible C-index per group; null if it has no pairs.

    Pairs within a bin with multiple distinct times are ambiguous: event-censored pairs are counted
    but may not be comparable, while event-event pairs are not counted but may be comparable.
    """
    n_events = F.sum(when(col("event"), col("count")).otherwise(0)).cast("double")
    is_ambiguous = (F.min("first_us") < F.max("last_us")).cast("int")
    ambiguous_pairs_df = (
        cells_df.groupBy(*keys, "time_bin")
        .agg(
            (is_ambiguous * n_events * (F.sum("count") - n_events)).alias("assumed"),
            (is_ambiguous * n_events * (n_events - 1) / 2).alias("unseen"),
        )
        .groupBy(*keys)
        .agg(F.sum("assumed").alias("assumed"), F.sum("unseen").alias("unseen"))
    )
    n_assumed = col("assumed")
    n_uncounted = col("unseen")
    max_pairs = col("comparable") + n_uncounted
    return (
        _compute_score_bounds(cells_df, keys)
        .join(ambiguous_pairs_df, list(keys))
        .select(
            *keys,
            "n_rows",
            try_divide(greatest(col("least") - n_assumed, lit(0)), max_pairs).alias(
                "lowest"
            ),
            try_divide(
                least(col("most") + n_assumed + n_uncounted, max_pairs), max_pairs
            ).alias("highest"),
        )
    )


def _compute_score_bounds(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the worst-case (``least``) and best-case (``most``) scores over all cell pairs."""
    is_best_case = col("hopeful")
    is_query = col("asks")
    entries_df = (
        to_weighted_entries(
            cells_df.withColumn("time_us", col("time_bin").cast("bigint"))
        )
        .withColumn("hopeful", explode(lit([False, True])))
        .withColumn("asks", explode(lit([False, True])))
        .filter(col("event") | ~is_query)
        .withColumns(
            {
                "risk": when(is_query == is_best_case, col("high")).otherwise(
                    col("low")
                ),
                "as_later": when(is_query, 0).otherwise(col("as_later")),
                "as_lower": when(is_query, col("as_lower")).otherwise(0),
                "as_upper": when(is_query, col("as_upper")).otherwise(0),
            }
        )
    )
    n_tasks = choose_task_count(
        cells_df.sparkSession, 3 * cells_df.count(), fewest=1, most=4 * TASK_ROWS
    )
    score = (col("below") + col("not_above")).cast("double") / 2
    return (
        count_pairs(entries_df, [*keys, "hopeful"], n_tasks)
        .groupBy(*keys, "n_rows", "comparable")
        .agg(F.min(score).alias("least"), F.max(score).alias("most"))
    )
