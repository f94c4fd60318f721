"""Row-wise statistics and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, reflect, try_divide, when, xxhash64

MIN_P_VALUE = 1e-300


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def chi_square_tail(statistic: Column, degrees_of_freedom: int = 1) -> Column:
    """Compute the upper-tail chi-square p-value using Spark's bundled Apache Commons Math."""
    p_value = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        lit(degrees_of_freedom / 2),
        statistic / 2,
    ).cast("double")
    return when(
        statistic.isNotNull(), when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )


def draw(salt: str, seed: int, *key_columns: Column | str) -> Column:
    """Hash a row's key to a uniform 64-bit value that is stable across retries and partitioning.

    Different salts give independent values even with the same seed.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)
