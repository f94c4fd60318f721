"""Join helpers that handle skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from staycurve.runtime import materialize

# Memory limit for a join's broadcast table or per-task hash table.
MEMORY_BYTES = 64 * 1024 * 1024

# Number of 64-bit words in the Bloom filter bitmap. Its non-zero words fit in ``MEMORY_BYTES``.
SIEVE_WORDS = 2**21

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    DayTimeIntervalType,
    NumericType,
    TimestampNTZType,
)


def fits_broadcast(df: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a DataFrame is guaranteed to be small enough to broadcast.

    Counts the rows unless ``n_rows`` gives an upper bound. Returns False if any column has a
    variable-width type, or if broadcast joins are disabled for the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (
        _estimate_size_bytes(df, df.count() if n_rows is None else n_rows)
        <= MEMORY_BYTES
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes :func:`fits_broadcast`."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    fact_id: str,
    fact_counts: DataFrame | None = None,
    thin_out: Callable[[DataFrame], DataFrame] = lambda facts: facts,
) -> DataFrame:
    """Inner-join a large fact table to a dimension using a broadcast or salted join.

    The dimension should have few rows per key and be cheap to read twice. If small enough, it is
    broadcast to avoid shuffling the facts. Otherwise, keys with more facts than an average
    partition are salted by ``fact_id``, and their dimension rows are replicated for each salt.

    ``fact_counts``, a ``count`` for every fact key, saves the scan that finds the hot keys. It
    only affects partitioning, so estimates are sufficient. ``thin_out`` is a pre-shuffle filter
    for facts that the caller would discard anyway.
    """
    n_rows = dimension.count()
    if fits_broadcast(dimension, n_rows):
        return facts.join(broadcast(dimension), key)

    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        materialize(facts.groupBy(key).count()) if fact_counts is None else fact_counts
    )
    hot_keys = broadcast(materialize(_hot_keys(counts, key, partitions)))
    n_salts = coalesce(col("_slices"), lit(1))
    salted_facts = (
        thin_out(facts)
        .join(hot_keys, key, "left")
        .withColumn("_slice", pmod(xxhash64(fact_id), n_salts))
    )
    salted_dimension = dimension.join(hot_keys, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), n_salts - 1))
    )
    # Use a shuffle hash join if a dimension partition fits in memory, to avoid sorting the facts.
    join_hint = (
        "shuffle_hash"
        if _estimate_size_bytes(dimension, n_rows) / partitions <= MEMORY_BYTES
        else "merge"
    )
    return salted_facts.join(salted_dimension.hint(join_hint), [key, "_slice"]).drop(
        "_slice", "_slices"
    )


def prefilter_by_keys(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``filter_keys``, allowing some false positives.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter). Only the bitmap is
    broadcast, regardless of the number of keys, and ``rows`` is not shuffled. The key columns must
    have the same types in both DataFrames.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", expr("1L"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def _hot_keys(counts: DataFrame, key: str, partitions: int) -> DataFrame:
    """Return the keys with more rows than an average partition, and their salt counts.

    There are always fewer than ``partitions`` such keys.
    """
    avg_partition_rows = (counts.agg(F.sum("count")).first()[0] or 1) / partitions
    n_salts = ceil(col("count") / avg_partition_rows).alias("_slices")
    return counts.filter(col("count") > avg_partition_rows).select(key, n_salts)


def _estimate_size_bytes(df: DataFrame, n_rows: int) -> float:
    row_bytes = _estimate_type_bytes(df.schema)
    return n_rows * row_bytes if row_bytes < math.inf else row_bytes


def _estimate_type_bytes(kind: DataType) -> float:
    if isinstance(kind, StructType):
        return 8 + sum(_estimate_type_bytes(field.dataType) for field in kind)
    return 8 if isinstance(kind, _FIXED_WIDTH_TYPES) else math.inf
