"""Harrell's concordance index for censored durations, computed without enumerating the pairs.

A pair is comparable if one subject has an event and the other survives longer, or is censored at
the same time. It is tied if their risks differ by at most ``TIE_TOLERANCE``, and otherwise
concordant if the earlier subject has the higher risk.

Pairs are counted over weighted *entries*. Each has a time sort key (``place``), a risk and three
weights: ``as_later`` for subjects that can be the later member of a pair, and ``as_lower`` and
``as_upper`` for events that query the number of later subjects below the lower or upper bound of
their tie range.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    isnan,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from staycurve.forest.parcels import pack_records, unpack_records
from staycurve.functions.arrays import Batches, columns_to_numpy, run_starts
from staycurve.runtime import materialize, choose_task_count

TIE_TOLERANCE = 1e-8

# Maximum number of subjects per pair-counting task. Larger groups are split.
TASK_ROWS = 250_000

# Pair counts overflow a bigint at about 2 ** 32 subjects, so they are stored as decimals.
_PAIR_COUNT_COLUMNS = ("comparable", "below", "not_above")
_DECIMAL_PRECISION = 38
_COUNTS_SCHEMA = ", ".join(
    [
        "n_rows bigint",
        *(f"{name} decimal({_DECIMAL_PRECISION})" for name in _PAIR_COUNT_COLUMNS),
    ]
)

# Maps each weight to the offset from the entry's risk at which it applies.
_WEIGHT_RISK_OFFSETS = {
    "as_later": 0.0,
    "as_lower": -TIE_TOLERANCE,
    "as_upper": TIE_TOLERANCE,
}
_ENTRY_DTYPE = np.dtype(
    [("place", "i8"), ("risk", "f8"), *((name, "i8") for name in _WEIGHT_RISK_OFFSETS)]
)

# Sentinel block ID that collects the totals of all risk blocks in a group.
_CROSS_BLOCK = -1

RiskVariantsFn = Callable[[pa.RecordBatch], np.ndarray]


def concordance(
    subjects: DataFrame,
    by: Sequence[str] = (),
    *,
    sizes: tuple[int, int] | None = None,
    task_rows: int = TASK_ROWS,
    variants: RiskVariantsFn | None = None,
) -> DataFrame:
    """Compute exact pair counts and ``c_index`` for ``risk`` per group, skipping null risks.

    ``sizes`` gives upper bounds on the largest group's row count and the total row count. If
    omitted, they are computed with a second scan of ``subjects``. Groups can be any size, but
    selecting a pair count that overflows a bigint raises an error.

    ``variants`` replaces ``risk`` when each subject has several risk scores. It maps a batch of
    subjects to a matrix with one row per subject, and each column is evaluated as a ``variant``.
    """
    if variants is not None:
        sizes = sizes or compute_group_sizes(subjects, by)
        unit_weighted = subjects.withColumn("count", lit(1))
        return aggregate_pair_counts(
            _count_pairs_in_blocks(unit_weighted, variants, by, sizes, task_rows),
            [*by, "variant"],
        )

    scored = subjects.filter(col("risk").isNotNull() & ~isnan("risk")).select(
        *by, "time_us", "event", col("risk").cast("double")
    )
    max_group_rows, total_rows = sizes or compute_group_sizes(scored, by)
    if max_group_rows <= task_rows:
        n_tasks = choose_task_count(
            subjects.sparkSession, total_rows, fewest=20_000, most=4 * task_rows
        )
        pair_counts = count_pairs(
            to_weighted_entries(scored.withColumn("count", lit(1))), by, n_tasks
        )
    else:
        subject_counts = scored.groupBy(*by, "time_us", "event", "risk").count()
        pair_counts = _count_pairs_in_blocks(
            subject_counts,
            _extract_risk_matrix,
            by,
            (max_group_rows, total_rows),
            task_rows,
        )
    return aggregate_pair_counts(pair_counts, by)


def aggregate_pair_counts(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the results of :func:`count_pairs` into the output of :func:`concordance`."""

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    def to_bigint(n_pairs: Column) -> Column:
        overflow_error = raise_error(
            "The pairs outnumber a bigint; select only n_rows and c_index."
        )
        return coalesce(n_pairs.try_cast("bigint"), overflow_error)

    comparable, below, not_above = map(sum_or_zero, _PAIR_COUNT_COLUMNS)
    score = (below + not_above).cast("double") / 2
    return pair_counts.groupBy(*by).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        to_bigint(comparable).alias("comparable"),
        to_bigint(below).alias("concordant"),
        to_bigint(comparable - not_above).alias("discordant"),
        to_bigint(not_above - below).alias("tied"),
        try_divide(score, comparable.cast("double")).alias("c_index"),
    )


def compute_group_sizes(df: DataFrame, by: Sequence[str]) -> tuple[int, int]:
    """Return the largest group's row count and the total row count."""
    max_group_rows, total_rows = (
        df.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_group_rows or 0, total_rows or 0


def to_weighted_entries(subject_counts: DataFrame) -> DataFrame:
    """Convert each row, representing ``count`` identical subjects, to an entry with all weights."""
    n_events = when(col("event"), col("count")).otherwise(0)
    return subject_counts.withColumns(
        {
            "place": col("time_us") * 2 + (~col("event")).cast("int"),
            "as_later": col("count"),
            "as_lower": n_events,
            "as_upper": n_events,
        }
    )


def count_pairs(entries: DataFrame, by: Sequence[str], n_tasks: int) -> DataFrame:
    """Count the pairs within each group of entries. The caller must bound the group sizes."""
    keys = [*by, "_whole"]
    projected = entries.withColumn("_whole", lit(True)).select(
        *keys, *_ENTRY_DTYPE.names
    )

    def count_group_pairs(group: pa.Table) -> pa.Table:
        pair_counts = _counts(
            *_sweep_pair_counts(*columns_to_numpy(group, *_ENTRY_DTYPE.names))
        )
        return pa.table(_get_key_values(group, by, 0) | pair_counts)

    groups = projected.repartition(n_tasks, *keys).groupBy(*keys)
    return groups.applyInArrow(
        count_group_pairs, _build_keyed_schema(projected, by, _COUNTS_SCHEMA)
    )


def _count_pairs_in_blocks(
    subject_counts: DataFrame,
    risk_fn: RiskVariantsFn,
    by: Sequence[str],
    sizes: tuple[int, int],
    task_rows: int,
) -> DataFrame:
    """Count pairs by partitioning the entries into time blocks and then into risk blocks.

    Pairs within a time block are counted first, then the remaining pairs within a risk block.
    All other pairs are ordered by block ID alone. The subjects are shuffled once, regardless of
    the number of variants. Later stages exchange the entries as packed binary records.
    """
    (max_group_rows, total_rows), keys = sizes, [*by, "variant"]
    # Blocks of n ** (2/3) rows keep the table of block pairs about as large as one block.
    block_rows = max(task_rows, math.ceil(max_group_rows ** (2 / 3)))
    n_blocks = choose_task_count(
        subject_counts.sparkSession, total_rows, fewest=500, most=block_rows
    )
    # The hash allows rows with tied times to be split across partitions.
    partitioned = to_weighted_entries(subject_counts).repartitionByRange(
        n_blocks, *by, "place", xxhash64(*subject_counts.columns)
    )
    time_blocks = materialize(
        partitioned.withColumn("_whole", lit(True)).mapInArrow(
            lambda batches: _process_time_block(
                batches, risk_fn, by, math.isqrt(block_rows)
            ),
            _build_keyed_schema(
                subject_counts,
                by,
                f"variant bigint, {_COUNTS_SCHEMA}, marks array<double>, entries binary",
            ),
        )
    )

    def split_by_risk(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, (packed, edges) in enumerate(
                zip(batch["entries"], batch["edges"])
            ):
                blocks = _assign_risk_blocks(
                    unpack_records([packed], _ENTRY_DTYPE),
                    np.array(edges.as_py() or []),
                )
                for block_id, entries in blocks:
                    payload = {
                        "risk_block": [block_id],
                        "entries": [pack_records(entries)],
                    }
                    yield pa.record_batch(
                        _get_key_values(batch, keys, row_index) | payload
                    )

    def count_block_pairs(block: pa.Table) -> pa.Table:
        n_rows, comparable, *risk_order_counts = _count_entry_pairs(
            unpack_records(block["entries"], _ENTRY_DTYPE)
        )
        totals = (
            (n_rows, comparable)
            if block["risk_block"][0].as_py() == _CROSS_BLOCK
            else (0, 0)
        )
        return pa.table(
            _get_key_values(block, keys, 0) | _counts(*totals, *risk_order_counts)
        )

    cross_time_counts = (
        _with_risk_edges(time_blocks, keys, math.isqrt(block_rows))
        .mapInArrow(
            split_by_risk,
            _build_keyed_schema(time_blocks, keys, "risk_block bigint, entries binary"),
        )
        .repartition(n_blocks, *keys, "risk_block")
        .groupBy(*keys, "risk_block")
        .applyInArrow(
            count_block_pairs, _build_keyed_schema(time_blocks, keys, _COUNTS_SCHEMA)
        )
    )
    return cross_time_counts.union(time_blocks.select(cross_time_counts.columns))


def _process_time_block(
    batches: Batches, risk_fn: RiskVariantsFn, by: Sequence[str], stride: int
) -> Batches:
    """Yield interior pair counts, entries and every ``stride``-th risk per group and variant.

    Other blocks may share the minimum and maximum ``place``, so only entries strictly between
    them are interior. Once their pairs are counted, they are collapsed to a single ``place``.
    """
    columns = [*by, "_whole", "place", *_WEIGHT_RISK_OFFSETS]
    # Copy the required columns so that the rest of each batch can be freed.
    scored_batches = [
        (batch.select(columns).take(np.arange(len(batch))), risk_fn(batch))
        for batch in batches
    ]
    if not scored_batches:
        return
    block = pa.Table.from_batches(batch for batch, _ in scored_batches)
    indexed = block.append_column("_row", pa.array(np.arange(len(block))))
    groups = indexed.group_by([*by, "_whole"], use_threads=False).aggregate(
        [("_row", "list")]
    )
    all_entries = np.empty(len(block), _ENTRY_DTYPE)
    for name in ("place", *_WEIGHT_RISK_OFFSETS):
        all_entries[name] = block[name].to_numpy()
    for variant in range(scored_batches[0][1].shape[1]):
        all_entries["risk"] = np.concatenate(
            [risk_matrix[:, variant] for _, risk_matrix in scored_batches]
        )
        for group_index, group_rows in enumerate(groups["_row_list"]):
            row_indices = group_rows.values.to_numpy()
            entries = all_entries.take(
                row_indices[~np.isnan(all_entries["risk"][row_indices])]
            )
            if not len(entries):
                continue
            time_keys = entries["place"]
            interior_indices = np.flatnonzero(
                (time_keys > time_keys.min()) & (time_keys < time_keys.max())
            )
            _, *pair_counts = _count_entry_pairs(entries.take(interior_indices))
            time_keys[interior_indices] = time_keys.min() + 1
            entries = _merge_duplicate_entries(entries)
            risk_samples = np.ascontiguousarray(entries["risk"][stride - 1 :: stride])
            key_values = _get_key_values(groups, by, group_index) | {
                "variant": [variant]
            }
            payload = {"marks": [risk_samples], "entries": [pack_records(entries)]}
            yield from pa.table(
                key_values | _counts(0, *pair_counts) | payload
            ).to_batches()


def _with_risk_edges(
    time_blocks: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    """Add each group's risk block ``edges``, taking every ``stride``-th sorted risk sample."""
    risk_samples = sort_array(flatten(collect_list("marks")))
    edges = F.filter(risk_samples, lambda _, index: index % stride == stride - 1)
    keyed = time_blocks.withColumn("_group", struct(*keys))
    group_edges = (
        keyed.groupBy("_group").agg(edges.alias("edges")).filter(size("edges") > 0)
    )
    return keyed.join(broadcast(group_edges), "_group", "left").select(
        *keys, "entries", "edges"
    )


def _assign_risk_blocks(
    entries: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Assign risk-sorted entries to the blocks where their weights apply, then yield block totals."""
    block_ids = {
        name: edges.searchsorted(entries["risk"] + offset)
        for name, offset in _WEIGHT_RISK_OFFSETS.items()
    }
    for block_id in np.flatnonzero(
        np.bincount(np.concatenate(list(block_ids.values())))
    ).tolist():
        start = block_ids["as_upper"].searchsorted(block_id)
        stop = block_ids["as_lower"].searchsorted(block_id, "right")
        block_entries = entries[start:stop].copy()
        for name in _WEIGHT_RISK_OFFSETS:
            block_entries[name] *= block_ids[name][start:stop] == block_id
        yield block_id, block_entries

    def sum_block_weights(name: str) -> np.ndarray:
        starts = run_starts(block_ids[name], entries["place"])
        runs = np.zeros(len(starts), _ENTRY_DTYPE)
        runs["place"], runs[name] = entries["place"][starts], np.add.reduceat(
            entries[name], starts
        )
        # Shift events down by half a block so that they count only subjects in strictly lower blocks.
        runs["risk"] = block_ids[name][starts] - (
            0.5 if _WEIGHT_RISK_OFFSETS[name] else 0
        )
        return _merge_duplicate_entries(runs)

    yield _CROSS_BLOCK, np.concatenate(
        [sum_block_weights(name) for name in _WEIGHT_RISK_OFFSETS]
    )


def _merge_duplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Sort by ``(risk, place)`` and sum the weights of duplicates so that ties cannot skew a block."""
    entries = entries.take(np.lexsort((entries["place"], entries["risk"])))
    starts = run_starts(entries["risk"], entries["place"])
    merged = entries.take(starts)
    for name in _WEIGHT_RISK_OFFSETS:
        merged[name] = np.add.reduceat(entries[name], starts)
    return merged


def _extract_risk_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["risk"].to_numpy()[:, None]


def _build_keyed_schema(
    df: DataFrame, keys: Sequence[str], value_ddl: str
) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(value_ddl)]
    )


def _get_key_values(
    table: pa.RecordBatch | pa.Table, keys: Sequence[str], row_index: int
) -> dict[str, pa.Array]:
    return {key: table[key].slice(row_index, 1) for key in keys}


def _counts(n_rows: int, *pair_counts: int) -> dict[str, pa.Array]:
    decimals = (
        pa.array([count], pa.decimal128(_DECIMAL_PRECISION)) for count in pair_counts
    )
    return {
        "n_rows": pa.array([n_rows], pa.int64()),
        **dict(zip(_PAIR_COUNT_COLUMNS, decimals)),
    }


def _count_entry_pairs(entries: np.ndarray) -> tuple[int, int, int, int]:
    return _sweep_pair_counts(*(entries[name] for name in _ENTRY_DTYPE.names))


def _sweep_pair_counts(
    time_keys: np.ndarray,
    risks: np.ndarray,
    later_weights: np.ndarray,
    lower_weights: np.ndarray,
    upper_weights: np.ndarray,
) -> tuple[int, int, int, int]:
    """Compute the subject count and ``_PAIR_COUNT_COLUMNS`` for one task's entries in O(n log n)."""
    latest_first = np.flatnonzero(later_weights)
    latest_first = latest_first[np.argsort(-time_keys[latest_first])]
    weights = later_weights[latest_first].astype(np.int64)
    unique_risks, ranks = np.unique(risks[latest_first], return_inverse=True)

    lower_queries = np.flatnonzero(lower_weights)
    upper_queries = np.flatnonzero(upper_weights)
    n_later = np.searchsorted(
        -time_keys[latest_first], -time_keys[np.r_[lower_queries, upper_queries]]
    )
    rank_bounds = np.r_[
        np.searchsorted(
            unique_risks, risks[lower_queries] - TIE_TOLERANCE, side="left"
        ),
        np.searchsorted(
            unique_risks, risks[upper_queries] + TIE_TOLERANCE, side="right"
        ),
    ]
    weights_below = _sum_weights_below(
        ranks, weights, n_later, rank_bounds, len(unique_risks).bit_length()
    )
    n_lower = len(lower_queries)
    lower_weights = lower_weights[lower_queries].tolist()
    upper_weights = upper_weights[upper_queries].tolist()
    return (
        weights.sum(),
        math.sumprod(lower_weights, _prefix_sums(weights)[n_later[:n_lower]].tolist()),
        math.sumprod(lower_weights, weights_below[:n_lower].tolist()),
        math.sumprod(upper_weights, weights_below[n_lower:].tolist()),
    )


def _sum_weights_below(
    ranks: np.ndarray,
    weights: np.ndarray,
    prefix_lengths: np.ndarray,
    rank_bounds: np.ndarray,
    n_bits: int,
) -> np.ndarray:
    """For each (prefix length, bound) query, sum the weights in the prefix ranked below the bound.

    The ranks are partitioned bit by bit, as in a wavelet matrix. At each level, a query's index
    range is mapped to the partition that matches the next bit of its bound.
    """
    start, stop, totals = (
        np.zeros_like(prefix_lengths),
        prefix_lengths,
        np.zeros_like(prefix_lengths),
    )
    for bit in reversed(range(n_bits)):
        rank_is_low, bound_is_high = (ranks >> bit) & 1 == 0, (
            rank_bounds >> bit
        ) & 1 == 1
        n_low, low_weight_sums = _prefix_sums(rank_is_low), _prefix_sums(
            weights * rank_is_low
        )
        totals += bound_is_high * (low_weight_sums[stop] - low_weight_sums[start])
        start, stop = (
            np.where(bound_is_high, n_low[-1] + index - n_low[index], n_low[index])
            for index in (start, stop)
        )
        partition_order = np.argsort(~rank_is_low, kind="stable")
        ranks = ranks[partition_order]
        weights = weights[partition_order]
    return totals


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
