"""Sum aggregations for high-cardinality keys that are nearly unique per row.

A plain ``groupBy`` holds all keys of an input split in one hash table, and a compressed split can
have tens of millions. These helpers scale the task count with the row count to keep each hash
table small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from staycurve.runtime import choose_task_count

# Approximate maximum number of rows per aggregation or sort task.
TASK_ROWS = 1_000_000

_SPLIT_COLUMN = "_split"


def estimate_aggregation_tasks(*tables: DataFrame, copies: int = 1) -> int:
    """Estimate the task count needed to aggregate ``copies`` rows per row of ``tables``."""
    n_rows = copies * sum(table.count() for table in tables)
    return choose_task_count(
        tables[0].sparkSession, n_rows, fewest=50_000, most=TASK_ROWS
    )


def compute_partial_sums(
    rows: DataFrame, key: Sequence[str], n_tasks: int
) -> DataFrame:
    """Sum non-key columns per key and input partition, reducing each hot key to a few rows."""
    salted_df = rows.withColumn(_SPLIT_COLUMN, spark_partition_id()).repartition(
        n_tasks, *key, _SPLIT_COLUMN
    )
    return sum_columns(salted_df, [*key, _SPLIT_COLUMN]).drop(_SPLIT_COLUMN)


def sum_by_key(rows: DataFrame, key: Sequence[str], n_tasks: int) -> DataFrame:
    """Sum non-key columns per key in two stages, returning ``n_tasks`` partitions hashed by key."""
    return sum_columns(
        compute_partial_sums(rows, key, n_tasks).repartition(n_tasks, *key), key
    )


def sum_columns(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum non-key columns per key. Input already partitioned by the key is not shuffled."""
    value_columns = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_columns))
