"""Sums of a function of the risk set over all event times.

Cox regression and the exact search for log-rank splits both need, at every event time, a long
vector of counts over the subjects at risk. These vectors are never materialized. Subjects are
sorted once by descending duration and range-partitioned into blocks; each task then streams
through its block, starting from the totals of the preceding blocks.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from staycurve.functions.arrays import (
    Batches,
    columns_to_numpy,
    lists_to_matrix,
    run_starts,
)
from staycurve.operators.ordered import range_partition
from staycurve.runtime import choose_task_count

# Cap the number of blocks, since one vector per block and group is collected to the driver.
MAX_BLOCKS = 2048
MIN_BLOCK_ROWS = 2_000

# A slice is the part of a group within one block, keyed by (block, group).
_SliceKey = tuple[int, int]
_SliceBatches = Iterator[tuple[_SliceKey, pa.RecordBatch]]
_SliceResults = Iterator[tuple[_SliceKey, np.ndarray]]


class RiskSets:
    """Risk sets for a small number of subject groups.

    ``subjects_df`` has an integer ``group`` and ``traits``, an array of ``n_traits`` small
    integers. ``encode`` maps a matrix of traits to the indicator vectors to count. ``members`` and
    ``events`` hold each group's vector sum over all its subjects and its events, respectively.
    """

    def __init__(
        self,
        subjects_df: DataFrame,
        n_rows: int,
        n_traits: int,
        encode: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        # Each event time ends with a subtotal row (null traits) that counts all its events, so any
        # number of tied rows can span multiple blocks.
        time_keys = ["group", "time_us"]
        trait_keys = ["group", "time_us", "traits"]
        counts_df = (
            subjects_df.groupingSets([time_keys, trait_keys], *trait_keys)
            .agg(count("*").alias("n_subjects"), count_if("event").alias("n_events"))
            .filter(col("traits").isNotNull() | (col("n_events") > 0))
        )
        n_blocks = choose_task_count(
            subjects_df.sparkSession, n_rows, MIN_BLOCK_ROWS, most=500_000
        )
        order = ["group", desc("time_us"), asc_nulls_last("traits")]
        self._blocks = range_partition(
            counts_df, order, "block", min(n_blocks, MAX_BLOCKS)
        )

        def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            has_traits = batch["traits"].is_valid().to_numpy(zero_copy_only=False)
            return has_traits, encode(
                lists_to_matrix(batch["traits"], n_traits)
            ).astype(float)

        def compute_counts(slices: _SliceBatches) -> _SliceResults:
            for slice_key, batch in slices:
                has_traits, encoded = encode_batch(batch)
                weights = np.array(
                    columns_to_numpy(batch, "n_subjects", "n_events"), dtype=float
                )
                yield slice_key, weights[:, has_traits] @ encoded

        self._vectors = encode_batch
        self._at_start: dict[_SliceKey, np.ndarray] = {}
        self.members: dict[int, np.ndarray] = {}
        self.events: dict[int, np.ndarray] = {}
        for (block, group), sums in self._per_piece(compute_counts):
            subject_counts, event_counts = sums.reshape(2, -1)
            self._at_start[block, group] = self.members.get(
                group, np.zeros_like(subject_counts)
            )
            self.members[group] = self._at_start[block, group] + subject_counts
            self.events[group] = self.events.get(group, 0) + event_counts

    def total(
        self, term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Sum ``term_fn`` over each group's event times in one pass.

        ``term_fn`` takes the at-risk vectors for a batch of event times, one per row, and their
        event counts, and returns the sum of their contributions as a flat array.
        """
        encode_batch = self._vectors
        initial_counts = self._at_start

        def compute_contributions(slices: _SliceBatches) -> _SliceResults:
            running_counts = {}
            for slice_key, batch in slices:
                has_traits, encoded = encode_batch(batch)
                n_subjects, n_events = columns_to_numpy(batch, "n_subjects", "n_events")
                start = running_counts.get(slice_key, initial_counts[slice_key])
                at_risk = np.vstack(
                    [start, encoded * n_subjects[has_traits, None]]
                ).cumsum(axis=0)
                running_counts[slice_key] = at_risk[-1].copy()
                yield slice_key, term_fn(
                    at_risk[has_traits.cumsum()[~has_traits]], n_events[~has_traits]
                )

        totals = defaultdict(float)
        for (_, group), sums in self._per_piece(compute_contributions):
            totals[group] += sums
        return dict(totals)

    def _per_piece(
        self, compute: Callable[[_SliceBatches], _SliceResults]
    ) -> list[tuple[_SliceKey, np.ndarray]]:
        """Run ``compute`` over each block's rows in order and collect the sums per slice."""

        def aggregate_partition(batches: Batches) -> Batches:
            sums = defaultdict(float)
            for slice_key, result in compute(_iter_slices(batches)):
                sums[slice_key] += result.ravel()
            for (block, group), total in sums.items():
                row = {"block": block, "group": group, "sums": total.tobytes()}
                yield pa.RecordBatch.from_pylist([row])

        rows = self._blocks.mapInArrow(
            aggregate_partition, "block bigint, group bigint, sums binary"
        ).collect()
        return [
            ((block, group), np.frombuffer(sums)) for block, group, sums in sorted(rows)
        ]


def _iter_slices(batches: Batches) -> _SliceBatches:
    for batch in batches:
        blocks, groups = columns_to_numpy(batch, "block", "group")
        starts = run_starts(blocks, groups)
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield (int(blocks[start]), int(groups[start])), batch.slice(
                start, stop - start
            )
