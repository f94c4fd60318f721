"""Quality filtering of documents whose statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from staycurve.llm.covariance import RobustCovariance, chi_squared_quantile
from staycurve.llm.rows import flatten_row_struct, row_struct
from staycurve.runtime import materialize

# Maps each feature, transformed to be roughly normal on clean text, to its minimum standard
# deviation. The minimum stops small values of a mostly zero feature from counting as outliers.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and outlier detection settings for the documents that pass them."""

    min_words: int = 50
    max_repeated_percent: int = 50
    support: float = 0.6
    """The fraction of each group assumed to be inliers, at least 0.5."""
    confidence: float = 0.9999
    """The fraction of documents that would be kept if the features were normally distributed."""
    min_group_size: int = 30


def apply_quality_rules(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply quality rules to rows with ``lang``, ``source`` and ``with_text_statistics`` columns.

    Adds ``base_failed`` (too short or too repetitive), ``distance`` (the robust Mahalanobis
    distance, null if the base rules failed) and ``kept``. The rows are materialized once and
    rescanned at each step of the fit, so drop the text column first if it is not needed.

    A null language or source is treated as a regular group key. Groups too small for an estimate
    fall back to their language, then to the whole corpus. Null or empty text fails the base rules.
    Duplicate rows are counted and preserved. Empty input gives empty output.
    """
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = coalesce(
        (col("n_words") < max(rules.min_words, 1)) | is_repetitive, lit(True)
    )
    features = [
        when(~base_failed, F.expr(expr)).alias(f"x{i}")
        for i, expr in enumerate(FEATURES)
    ]
    rows = materialize(
        statistics.select(
            row_struct(statistics),
            base_failed.alias("base_failed"),
            _scope_key("lang", "source").alias("group"),
            _scope_key("lang").alias("language"),
            *features,
        )
    )
    passed = rows.filter("NOT base_failed")
    exploded = passed.withColumn(
        "scope", explode(array("group", "language", _scope_key()))
    )
    model = RobustCovariance(exploded, [*FEATURES.values()], rules.support)

    large_scopes = model.estimates.filter(col("n") >= rules.min_group_size)
    for level in ("group", "language"):
        scope_lookup = large_scopes.select(
            col("scope").alias(level), col("scope").alias(f"large_{level}")
        )
        passed = passed.join(model.if_small(scope_lookup), level, "left")
    scoped = passed.withColumn(
        "scope", coalesce("large_group", "large_language", _scope_key())
    )
    scored = model.with_distance(scoped).select("row", "base_failed", "distance")

    threshold = chi_squared_quantile(rules.confidence, len(FEATURES))
    result_columns = {
        "distance": sqrt("distance"),
        "kept": F.expr(f"({threshold}D >= distance) IS TRUE"),
    }
    failed = rows.filter("base_failed").select(
        "row", "base_failed", lit(None).alias("distance")
    )
    return flatten_row_struct(
        scored.union(failed).withColumns(result_columns),
        "base_failed",
        "distance",
        "kept",
    )


def _scope_key(*columns: str) -> Column:
    """Hash ``columns`` into a group key. Null flags are included because xxhash64 skips nulls."""
    return xxhash64(lit(len(columns)), *columns, *map(isnull, columns))
