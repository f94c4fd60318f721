"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A group's estimate is the mean and covariance of its most concentrated subset of rows. It is found
by concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): compute each row's distance
under the current estimate, then refit on the nearest rows. Each step aggregates all rows into
narrow distance bins, so no group is sorted or collected into a single task. The matrix algebra is
written as column expressions on one row per group.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, least, lit, log2, posexplode, rint

from staycurve.operators.joins import broadcast_if_small
from staycurve.runtime import materialize

_BINS_PER_FLOOR = 8
_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.01
_MAX_STEPS = 30


class RobustCovariance:
    """Robust mean and covariance of the features ``x0``, ``x1``, ..., grouped by ``scope``.

    ``floors`` sets a minimum standard deviation for each feature. Their squares are added to the
    covariance diagonal, as in the regularised estimator of Boudt et al. (2020), which keeps the
    matrix invertible even if a feature is constant. ``support`` is the fraction of a group's rows
    that must be inliers.
    """

    def __init__(
        self, rows: DataFrame, floors: Sequence[float], support: float
    ) -> None:
        self._rows = rows
        self._floors = floors
        self._axes = range(len(floors))
        self._pairs = [(i, j) for j, i in combinations_with_replacement(self._axes, 2)]
        self.estimates = materialize(self._start())
        self._n_groups = self.estimates.count()

        for _ in range(_MAX_STEPS):
            self.estimates = materialize(self._concentrate(support))
            change = F.sum(col("n") * F.abs(col("log_det") - col("last_log_det")))
            if (
                self.estimates.agg(change / F.sum("n")).first()[0] or 0
            ) < _CONVERGENCE_TOLERANCE:
                break
        self.estimates = materialize(self._reweight())

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Join each row to its scope's estimate and add the squared Mahalanobis ``distance``."""
        z_exprs = {
            f"z{i}": f"(x{i} - m{i}{''.join(f' - l{i}_{k} * z{k}' for k in range(i))}) / l{i}_{i}"
            for i in self._axes
        }
        joined = _with_chained_columns(
            rows.join(self.if_small(self.estimates), "scope"), z_exprs
        )
        return joined.withColumn(
            "distance", F.expr(" + ".join(f"{z} * {z}" for z in z_exprs))
        )

    def if_small(self, per_group: DataFrame) -> DataFrame:
        """Add a broadcast hint to a one-row-per-group DataFrame if the group count is small."""
        return broadcast_if_small(per_group, self._n_groups)

    def _start(self) -> DataFrame:
        """Compute outlier-resistant initial estimates from medians and interquartile ranges.

        Quantiles come from histograms whose bin width is a fraction of the feature's floor.
        """
        widths = [floor / _BINS_PER_FLOOR for floor in self._floors]
        binned = [rint(col(f"x{i}") / width) * width for i, width in enumerate(widths)]
        values = self._rows.select(
            "scope", posexplode(array(binned)).alias("axis", "value")
        )
        quartiles = "percentile(value, array(0.25, 0.5, 0.75), count)"
        summary = (
            values.groupBy(values.columns)
            .count()
            .groupBy("scope", "axis")
            .agg(F.sum("count").alias("n"), F.expr(quartiles).alias("q"))
            .groupBy("scope", "n")
            .agg(
                *(
                    F.expr(f"max(q) FILTER (WHERE axis = {i}) AS q{i}")
                    for i in self._axes
                )
            )
        )
        return self._factorise(
            summary.withColumn("last_log_det", lit(0.0)),
            [f"q{i}[1]" for i in self._axes],
            [
                f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
                for i, j in self._pairs
            ],
        )

    def _concentrate(self, support: float) -> DataFrame:
        """Run one C-step: refit on the nearest rows, giving the cutoff bin a fractional weight."""
        bin_id = F.floor(_SHELLS_PER_DOUBLING * log2(col("distance") + 0.01)).alias(
            "shell"
        )
        bins = (
            self.with_distance(self._rows)
            .groupBy("scope", "n", "log_det", bin_id)
            .agg(*(F.sum(term).alias(name) for name, term in self._moments().items()))
        )
        n_closer = F.sum("s").over(Window.partitionBy("scope").orderBy("shell")) - col(
            "s"
        )
        bin_weight = least((ceil(support * col("n")) - n_closer) / col("s"), lit(1))
        weighted_moments = {name: col(name) * col("share") for name in self._moments()}
        nearest_bins = bins.withColumn("share", bin_weight).filter("share > 0")
        return self._estimate(nearest_bins, weighted_moments, support)

    def _reweight(self) -> DataFrame:
        """Refit on all rows within the chi-squared cutoff to improve statistical efficiency."""
        cutoff = chi_squared_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.with_distance(self._rows).filter(col("distance") <= cutoff)
        return self._estimate(inliers, self._moments(), _REWEIGHTING_QUANTILE)

    def _moments(self) -> dict[str, Column]:
        first_moments = {f"s{i}": col(f"x{i}") for i in self._axes}
        second_moments = {f"s{i}_{j}": F.expr(f"x{i} * x{j}") for i, j in self._pairs}
        return {"s": lit(1.0)} | first_moments | second_moments

    def _estimate(
        self, rows: DataFrame, moments: dict[str, Column], fraction: float
    ) -> DataFrame:
        """Sum the moments and correct for the bias of keeping only the nearest ``fraction``."""
        sums = rows.groupBy("scope", "n", col("log_det").alias("last_log_det")).agg(
            *(F.sum(term).alias(name) for name, term in moments.items())
        )
        cutoff = chi_squared_quantile(fraction, len(self._axes))
        correction = fraction / _chi_squared_cdf(cutoff, len(self._axes) + 2)
        return self._factorise(
            sums,
            [f"s{i} / s" for i in self._axes],
            [
                f"{correction}D * (s{i}_{j} - s{i} * s{j} / s) / s"
                for i, j in self._pairs
            ],
        )

    def _factorise(
        self, groups: DataFrame, means: list[str], covariances: list[str]
    ) -> DataFrame:
        """Compute each group's means ``m``, Cholesky factor ``l`` and covariance ``log_det``."""
        columns = {f"m{i}": mean for i, mean in enumerate(means)}
        for (i, j), covariance in zip(self._pairs, covariances):
            residual = covariance + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
            diagonal = f"sqrt({residual} + {self._floors[i] ** 2}D)"
            columns[f"l{i}_{j}"] = diagonal if i == j else f"({residual}) / l{j}_{j}"
        columns["log_det"] = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        return _with_chained_columns(groups, columns).select(
            "scope", "n", "last_log_det", *columns
        )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return a chi-squared quantile using the Wilson-Hilferty (1931) approximation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _chi_squared_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_normal(dof).cdf((value / dof) ** (1 / 3))


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)


def _with_chained_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference the preceding ones."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in columns.items()))
