"""Document labels and size-limited labelled samples for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    nvl,
    octet_length,
    xxhash64,
)

from staycurve.functions.arrays import columns_to_numpy


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on the training data collected into a single process."""

    max_documents: int = 20_000
    max_bytes: int = 48 << 20


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic 25% evaluation holdout. False for null ids."""
    return (crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, payload_col: str = "text"
) -> DataFrame:
    """Sample labelled rows of ``docs`` in ``doc_id`` hash order and add their ``label``.

    An id is skipped if its row count or the byte size of its ``payload_col`` would push the sample
    over ``limit``. Only ids and sizes are shuffled.
    """
    sizes = docs.groupBy("doc_id").agg(
        count("*").alias("n_rows"),
        F.sum(nvl(octet_length(payload_col), lit(0))).alias("size"),
    )
    candidates_df = (
        sizes.join(labels, "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(limit.max_documents)
    )
    candidates = candidates_df.toArrow()
    remaining = np.array([limit.max_documents, limit.max_bytes])
    keep_mask = []
    for required in np.column_stack(columns_to_numpy(candidates, "n_rows", "size")):
        keep_mask.append((required <= remaining).all())
        remaining -= required * keep_mask[-1]
    selected = candidates.filter(np.array(keep_mask, bool)).select(["doc_id", "label"])
    return docs.join(broadcast(docs.sparkSession.createDataFrame(selected)), "doc_id")
