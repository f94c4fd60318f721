"""Reshaping of curves between long format and wide sheets (row per customer, column per time)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substr,
)

# Time columns in a sheet are named like "Day_30.0000000".
DAY_PREFIX = "Day_"
DAY_DECIMALS = 7


def collect_curve_arrays(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's ``survival`` values on a time grid into one array, sorted by time."""
    sorted_points = sort_array(collect_list(struct("time_us", "survival")))
    return points_df.groupBy(*by).agg(sorted_points["survival"].alias("survival"))


def explode_curve_arrays(curves: DataFrame, days: Sequence[float]) -> DataFrame:
    """Explode ``survival`` arrays aligned with ``days`` into one row per time point."""
    id_cols = [name for name in curves.columns if name != "survival"]
    # Plain posexplode would add a non-empty filter that evaluates a predicted array a second time.
    points_df = curves.select(
        *id_cols, posexplode_outer("survival").alias("step", "survival")
    )
    return points_df.select(
        *id_cols, lit(list(days))[col("step")].alias("time_days"), "survival"
    )


def pivot_to_sheet(curves: DataFrame, days: Sequence[float]) -> DataFrame:
    """Pivot ``survival`` arrays aligned with ``days`` into one column per time point."""
    id_cols = [f"`{name}`" for name in curves.columns if name != "survival"]
    labels = [f"{DAY_PREFIX}{day:.{DAY_DECIMALS}f}" for day in days]
    day_exprs = [f"survival[{step}] AS `{label}`" for step, label in enumerate(labels)]
    return curves.selectExpr(*id_cols, *day_exprs)


def unpivot_sheet(sheet_df: DataFrame) -> DataFrame:
    """Unpivot a sheet to one row per cell, with its column ``label`` and parsed ``time_days``."""
    day_cols = [f"`{name}`" for name in sheet_df.columns if name.startswith(DAY_PREFIX)]
    id_cols = [
        f"`{name}`" for name in sheet_df.columns if not name.startswith(DAY_PREFIX)
    ]
    if not day_cols:
        raise ValueError(f"The sheet has no column starting with {DAY_PREFIX!r}.")
    long_df = sheet_df.unpivot(id_cols, day_cols, "label", "survival")
    return long_df.select(
        *id_cols, "label", parse_label_days(col("label")).alias("time_days"), "survival"
    )


def parse_label_days(label: Column) -> Column:
    """Parse the time in days from a time column's name."""
    return substr(label, lit(len(DAY_PREFIX) + 1)).cast("double")
