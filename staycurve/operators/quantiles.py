"""Order statistics of a ``value`` column, for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module instead
counts equal values first and then ranks them with a block-wise scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from staycurve.functions.times import ceil_steps, floor_steps
from staycurve.operators.ordered import (
    OrderedFrame,
    following,
    exclusive_prefix_sum,
    suffix_sum,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to long format, with ``feature`` and ``value`` columns. NaN becomes null."""
    cast_exprs = [f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in features]
    return df.selectExpr(*keep, *cast_exprs).unpivot(
        list(keep), None, "feature", "value"
    )


def compute_quartiles(values_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_values``, ``mean`` and linearly interpolated quartiles of the non-null values."""
    return (
        _compute_value_positions(values_df, by)
        .groupBy(*by)
        .agg(
            coalesce(F.max("n_values"), lit(0)).alias("n_values"),
            (F.sum(col("value") * col("count")) / F.max("n_values")).alias("mean"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
        )
    )


def approx_quartiles(value: str, rank_error: float) -> list[Column]:
    """Estimate quartiles with a mergeable sketch.

    Results are observed values with a relative rank error of at most ``rank_error``.
    """
    quartiles = percentile_approx(
        value, list(QUARTILES.values()), round(2 / rank_error)
    )
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def approx_price_quartiles(cents_col: str, rank_error: float) -> list[Column]:
    """Estimate price quartiles from cents with a KLL sketch, keeping 18 digits, unlike a double.

    The sketch is randomized. At this size, ``rank_error`` is over ten standard deviations.
    """
    sketch = kll_sketch_agg_bigint(cents_col, round(16 / rank_error))
    quartiles = kll_sketch_get_quantile_bigint(sketch, lit(list(QUARTILES.values())))
    return [
        (quartiles[index].cast("decimal(18)") / 100).cast("decimal(18,2)").alias(name)
        for index, name in enumerate(QUARTILES)
    ]


def compute_cut_points(
    values_df: DataFrame, n_parts: int, by: Sequence[str]
) -> DataFrame:
    """Return the distinct values at ranks ``ceil(k * n / n_parts)`` for ``0 < k < n_parts``.

    Each row includes ``next_value``, the next larger value in its group, or null if there is none.
    """
    is_cut_point = _count_cuts_in_row(n_parts) > 0
    return (
        _compute_value_positions(values_df, by)
        .filter(is_cut_point)
        .select(*by, "value", "next_value")
    )


def compute_order_statistics(
    values_df: DataFrame, n_parts: int, by: Sequence[str]
) -> DataFrame:
    """Return the value at rank ``ceil(part * n / n_parts)`` for ``part`` from 0 to ``n_parts``.

    Ranks are 1-based, and part 0 is the minimum.
    """
    rank = greatest(ceil_steps(col("part") * col("n_values"), n_parts), lit(1))
    return (
        _compute_value_positions(values_df, by)
        .withColumn("part", explode(sequence(lit(0), lit(n_parts))))
        .filter((rank - col("before")).between(1, col("count")))
        .select(*by, "part", "value")
    )


def compute_bin_edges(
    values_df: DataFrame, n_bins: int, by: Sequence[str]
) -> DataFrame:
    """Compute the upper edges of ``n_bins`` bins, with their ``next_value``, for two strategies.

    ``is_quantile`` marks the edges from :func:`compute_cut_points`, each shifted up by at most
    0.1%. This avoids the sort while keeping the result independent of partitioning. ``is_split``
    also separates rare values from frequent ones: a low-cardinality group keeps all its values,
    and a value frequent enough to collapse a bin gets an extra edge just below it.
    """
    value_window = Window.partitionBy(*by).orderBy("value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_cuts = _count_cuts_in_row(n_bins)
    has_multiple_values = col("low") < col("value")
    is_frequent = n_cuts > col("next_value").isNotNull().cast("int")
    buckets_df = _compute_bucket_positions(values_df, by).withColumns(
        {
            "is_quantile": n_cuts > 0,
            "has_few": F.sum(1 + has_multiple_values.cast("int")).over(group_window)
            <= n_bins,
            "is_before_frequent": lead(is_frequent, default=False).over(value_window),
        }
    )
    edges = expr(
        "stack(2, value, next_value, is_quantile, is_quantile OR has_few OR is_before_frequent, "
        "low, value, false, has_few AND low < value) AS (value, next_value, is_quantile, is_split)"
    )
    return buckets_df.select(*by, edges).filter("is_split")


def _count_cuts_in_row(n_parts: int) -> Column:
    """Count the ``n_parts``-quantile cut points in a row of :func:`_compute_value_positions`."""

    def count_cuts_up_to(position: Column) -> Column:
        return least(floor_steps(position * n_parts, col("n_values")), lit(n_parts - 1))

    return count_cuts_up_to(col("before") + col("count")) - count_cuts_up_to(
        col("before")
    )


def _compute_value_positions(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``count``, ``before`` (count of lower values) and ``n_values`` per distinct value."""
    counts_df = values_df.filter(col("value").isNotNull()).groupBy(*by, "value").count()
    scanned = OrderedFrame.of(counts_df, ["value"], by).scan(
        before=exclusive_prefix_sum(col("count")),
        onwards=suffix_sum(col("count")),
        next_value=following(col("value")),
    )
    return scanned.frame.withColumn("n_values", col("before") + col("onwards"))


def _compute_bucket_positions(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts and positions per log-scale bucket; 3 million buckets cover all doubles."""
    bucket = expr("signum(value) * floor(1000 * (ln(abs(value)) + 750))").alias(
        "bucket"
    )
    buckets_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy(*by, bucket)
        .agg(
            *map(
                expr, ["count(*) AS count", "min(value) AS low", "max(value) AS value"]
            )
        )
    )
    value_window = Window.partitionBy(*by).orderBy("value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return buckets_df.withColumns(
        {
            "before": F.sum("count").over(value_window) - col("count"),
            "n_values": F.sum("count").over(group_window),
            "next_value": lead("low").over(value_window),
        }
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("n_values") - 1) * probability
    lower = F.max(when(col("before") <= floor(position), col("value")))
    upper = F.max(when(col("before") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
