"""Packing of document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Nearly full sequences are final. Underfilled sequences from several partitions are
merged into one partition at the next level and repacked as items, until one partition remains.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from staycurve.functions.arrays import columns_to_numpy
from staycurve.llm.rows import flatten_row_struct, row_struct
from staycurve.runtime import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.998,
    part_items: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    Rows in a sequence are contiguous from offset 0, up to ``capacity``. A sequence is final once
    its fill ratio reaches ``fill_threshold``. Partitions hold about ``part_items`` items at every
    level, because each passes only its ``part_items / fan_in`` least-filled sequences to the next
    level; the rest are finalised unchanged.

    Every row, including duplicates, is placed exactly once. Empty input gives empty output. A null
    length counts as 0. A negative length, or one above ``capacity``, raises an error.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    # Materialize the rows to keep their ids stable across retries. Only ids and lengths are packed.
    item_id = monotonically_increasing_id().alias("item")
    rows = materialize(pieces.select(row_struct(pieces), item_id))
    n_partitions = max(math.ceil(rows.count() / part_items), 1)
    pending = rows.selectExpr(
        "item",
        "coalesce(bigint(row.length), 0) AS length",
        "item AS sequence_id",
        "0L AS offset",
        "false AS is_final",
        f"int(pmod(xxhash64(item), {n_partitions})) AS part",
    )

    def pack_partition(items: pa.Table) -> pa.Table:
        return _merge_sequences(
            items, capacity, fill_threshold, max(part_items // fan_in, 1)
        )

    def pack_level(items: DataFrame, n_tasks: int) -> DataFrame:
        partitions = items.repartitionById(n_tasks, "part").groupBy("part")
        return partitions.applyInArrow(pack_partition, items.schema)

    finished = []
    while n_partitions > 1:
        level = materialize(pack_level(pending, n_partitions))
        finished.append(level.filter("is_final"))
        n_partitions = math.ceil(n_partitions / fan_in)
        pending = level.filter("NOT is_final").withColumn(
            "part", col("part") % n_partitions
        )
    placements = reduce(DataFrame.union, finished, pack_level(pending, 1))
    return flatten_row_struct(
        rows.join(placements.hint("shuffle_hash"), "item"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing: largest first, each into the fullest bin it fits.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins = np.arange(len(sizes))
    offsets = np.zeros(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id = item
        free_space = capacity
        best_index = bisect_left(free_spaces, size)
        if best_index < len(free_spaces):
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return bins, offsets


def _merge_sequences(
    rows: pa.Table, capacity: int, fill_threshold: float, max_pending: int
) -> pa.Table:
    """Run one round of best-fit packing, treating each sequence in ``rows`` as a single item."""
    lengths, sequence_ids, offsets = columns_to_numpy(
        rows, "length", "sequence_id", "offset"
    )
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"Only lengths from 0 to {capacity} can be packed.")
    unique_ids, item_indices = np.unique(sequence_ids, return_inverse=True)
    sizes = np.bincount(item_indices, lengths).astype(np.int64)
    bins, bin_offsets = best_fit(sizes, capacity)

    bin_loads = np.bincount(bins, sizes)
    used_bins = np.unique(bins)
    least_filled = used_bins[
        np.argsort(bin_loads[used_bins], kind="stable")[:max_pending]
    ]
    underfilled = least_filled[bin_loads[least_filled] < fill_threshold * capacity]
    placement = {
        "sequence_id": unique_ids[bins[item_indices]],
        "offset": offsets + bin_offsets[item_indices],
        "is_final": ~np.isin(bins[item_indices], underfilled),
    }
    return pa.table(dict(zip(rows.column_names, rows.columns)) | placement)
