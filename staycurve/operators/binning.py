"""Quantile binning of numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from staycurve.functions.arrays import (
    columns_to_numpy,
    matrix_to_lists,
    lists_to_matrix,
)
from staycurve.operators.quantiles import compute_cut_points, unpivot_features


class QuantileCuts(NamedTuple):
    """One column's distinct quantiles, ascending, and the next larger value of each (or NaN)."""

    values: np.ndarray
    next_values: np.ndarray


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> list[QuantileCuts]:
    """Compute up to ``n_bins - 1`` cut points that split each column into equal-frequency bins."""
    cut_points = compute_cut_points(
        unpivot_features(df, columns), n_bins, ["feature"]
    ).toArrow()
    return group_cuts_by_column(cut_points, columns)


def group_cuts_by_column(
    cut_points: pa.Table, columns: Sequence[str]
) -> list[QuantileCuts]:
    """Group rows of ``feature``, ``value`` and ``next_value`` into sorted cuts for each column."""
    names, values, next_values = columns_to_numpy(
        cut_points.sort_by("value"), "feature", "value", "next_value"
    )
    return [
        QuantileCuts(values[names == column], next_values[names == column])
        for column in columns
    ]


def compute_bin_indices(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return each matrix value's bin index: the number of its column's edges strictly below it."""
    bins = np.empty(values.shape, dtype=np.int16)
    for column, column_edges in enumerate(edges):
        bins[:, column] = np.searchsorted(column_edges, values[:, column])
    return bins


def bin_indices_column(columns: Sequence[str], edges: Sequence[np.ndarray]) -> Column:
    """Apply :func:`compute_bin_indices` to ``columns`` and return a single array column."""

    def to_bins(values: pa.Array) -> pa.Array:
        return matrix_to_lists(
            compute_bin_indices(lists_to_matrix(values, len(edges)), edges)
        )

    feature_array = array(*(col(name).cast("double") for name in columns))
    return arrow_udf(to_bins, "array<smallint>")(feature_array)
