"""Mean imputation and standardization of features using training statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr, var_pop

from staycurve.operators.quantiles import unpivot_features
from staycurve.runtime import create_local_frame

SCALER_SCHEMA = "position int, feature string, mean double, scale double"


@dataclass(frozen=True)
class FeatureScaler:
    """Each feature's training mean and its population standard deviation after imputation.

    A constant feature has scale 1. A feature with no training values has no mean or scale, and its
    standardized values are null.
    """

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Fit the means and scales in one pass over ``df``."""
        return _scaler_from_moments(_moments(df, features, by=()), features)

    @classmethod
    def from_frame(cls, df: DataFrame) -> FeatureScaler:
        """Restore a scaler from the output of :meth:`to_frame`."""
        rows = sorted(df.collect(), key=lambda row: row.position)
        return cls(
            *(tuple(row[name] for row in rows) for name in ("feature", "mean", "scale"))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler as one row per feature, with its position in the feature list."""
        rows = zip(range(len(self.features)), self.features, self.means, self.scales)
        return create_local_frame(spark, rows, SCALER_SCHEMA)

    def fill(self, df: DataFrame) -> DataFrame:
        """Cast the features to double and impute null and NaN with the training mean."""
        return df.withColumns(dict(zip(self.features, map(expr, self._filled()))))

    def filled_array(self) -> Column:
        """Return the :meth:`fill` values as one array, leaving the feature columns unchanged."""
        return expr(f"array({', '.join(self._filled())})")

    def standardize(self, df: DataFrame) -> DataFrame:
        """Standardize features as ``(value - mean) / scale``. Missing values become exactly 0."""
        stats = zip(
            self.features,
            map(_double_literal, self.means),
            map(_double_literal, self.scales),
        )
        return df.withColumns(
            {
                name: _standardize_column(name, mean, scale)
                for name, mean, scale in stats
            }
        )

    def _filled(self) -> list[str]:
        return [
            _filled(name, _double_literal(mean))
            for name, mean in zip(self.features, self.means)
        ]


def fit_fold_scalers(
    df: DataFrame, features: Sequence[str], folds: Iterable[int]
) -> dict[int, FeatureScaler]:
    """Fit one scaler per fold on the rows outside that fold, in a single pass over ``df``."""
    moments = _moments(df, features, by=["fold"])
    return {
        fold: _scaler_from_moments(
            [row for row in moments if row.fold != fold], features
        )
        for fold in folds
    }


def standardize_by_fold(
    df: DataFrame, scalers: Mapping[int, FeatureScaler]
) -> DataFrame:
    """Standardize each row with the scaler for its ``fold``."""
    stats_df = create_local_frame(
        df.sparkSession,
        [(fold, scaler.means, scaler.scales) for fold, scaler in scalers.items()],
        "fold int, _means array<double>, _scales array<double>",
    )
    scaled_cols = {
        name: _standardize_column(name, f"_means[{index}]", f"_scales[{index}]")
        for index, name in enumerate(next(iter(scalers.values())).features)
    }
    return (
        df.join(broadcast(stats_df), "fold")
        .withColumns(scaled_cols)
        .drop("_means", "_scales")
    )


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _filled(name: str, mean: str) -> str:
    return f"nanvl(coalesce(double(`{name}`), {mean}), {mean})"


def _standardize_column(name: str, mean: str, scale: str) -> Column:
    return expr(f"({_filled(name, mean)} - {mean}) / {scale}")


def _moments(df: DataFrame, features: Sequence[str], by: Sequence[str]) -> list[Row]:
    return (
        unpivot_features(df, features, keep=by)
        .groupBy(*by, "feature")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .collect()
    )


def _scaler_from_moments(
    moments: Sequence[Row], features: Sequence[str]
) -> FeatureScaler:
    pooled = [
        _pool_moments([row for row in moments if row.feature == name])
        for name in features
    ]
    return FeatureScaler(tuple(features), *zip(*pooled))


def _pool_moments(moments: Sequence[Row]) -> tuple[float | None, float | None]:
    """Pool a feature's partial moments into a mean and scale. Imputed rows have zero deviation."""
    non_empty = [row for row in moments if row.n_values]
    if not non_empty:
        return None, None
    min_value = min(row.low for row in non_empty)
    if min_value == max(row.high for row in non_empty):
        return min_value, 1.0
    n_values = sum(row.n_values for row in non_empty)
    mean = math.fsum(row.mean * (row.n_values / n_values) for row in non_empty)
    sum_of_squares = math.fsum(
        row.n_values * (row.variance + (row.mean - mean) ** 2) for row in non_empty
    )
    return mean, math.sqrt(sum_of_squares / sum(row.n_rows for row in moments)) or 1.0
