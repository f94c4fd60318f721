"""Train all trees of a forest together, following PLANET (Panda et al. 2009).

Large nodes are split level by level: tasks build partial histograms, which are shuffled and summed
per node, and only the best splits are collected to the driver. Once every pending node fits in a
single task, its binned rows are shuffled to that task and the rest of its subtree is built locally.
Every pass starts from the checkpointed training rows, so lineage does not grow.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycurve.forest.draws import bootstrap_weights
from staycurve.forest.parcels import (
    PAYLOAD_SCHEMA,
    deliver,
    open_parcel,
    build_payload_batch,
    unpack_records,
)
from staycurve.forest.splitting import SPLIT_DTYPE, SplitSearch
from staycurve.forest.training_set import CHUNK_ROWS, TrainingSet
from staycurve.forest.trees import ROOT, Trees
from staycurve.functions.arrays import (
    Batches,
    columns_to_numpy,
    lists_to_matrix,
    group_indices,
    rebatch,
    unpack,
)
from staycurve.operators.binning import compute_bin_indices


def grow_trees(training: TrainingSet) -> Trees:
    """Grow every tree until it meets the configured stopping criteria."""
    settings = training.settings
    thresholds = training.thresholds
    search = SplitSearch(settings, len(thresholds))
    trees = Trees.unsplit(settings.n_trees, settings.max_depth)
    # Number of distinct in-bag rows per node. Roots use the total row count as an upper bound.
    sizes = np.zeros(trees.feature.shape, dtype=np.int64)
    sizes[:, ROOT] = training.n_rows
    searched = np.zeros(sizes.shape, dtype=bool)

    def get_pending_nodes() -> np.ndarray:
        return search.may_split(np.arange(trees.width), sizes) & ~searched

    while (large_nodes := get_pending_nodes() & (sizes > settings.task_rows)).any():
        step = _TrainingPass(
            search, trees, large_nodes, thresholds, training.time_edges
        )
        _record(step.split_large(training.rows), thresholds, trees, sizes)
        searched |= large_nodes
    if (small_nodes := get_pending_nodes()).any():
        step = _TrainingPass(
            search, trees, small_nodes, thresholds, training.time_edges
        )
        _record(
            step.finish_small(training.rows, int(sizes[small_nodes].sum())),
            thresholds,
            trees,
            sizes,
        )
    return trees


@dataclass(frozen=True)
class _TrainingPass:
    """A single pass over the training rows that splits the leaves in the ``chosen`` mask."""

    search: SplitSearch
    trees: Trees
    chosen: np.ndarray
    thresholds: list[np.ndarray]
    time_edges: np.ndarray

    def split_large(self, df: DataFrame) -> DataFrame:
        """Find the best split for each node from its aggregated histograms."""
        offsets = np.cumsum(self.search.histogram_sizes)

        def find_best_split(
            group_key: tuple[pa.Scalar, ...], batches: Batches
        ) -> Batches:
            tree, node = (scalar.as_py() for scalar in group_key)
            total = np.zeros((1, offsets[-1]))
            for batch in batches:
                for count_bytes in map(open_parcel, batch["parcel"]):
                    total += count_bytes.ravel().view(f"u{count_bytes.shape[1]}")
            splits = self.search.best_splits(
                tree, np.array([node]), np.hsplit(total, offsets[:-1])
            )
            yield pa.record_batch({"splits": [splits.tobytes()]})

        # Merging one histogram costs about as much as growing a subtree on 20 rows.
        estimated_cost = 20 * int(self.chosen.sum()) * df.rdd.getNumPartitions()
        payloads = df.mapInArrow(self._histogram_parcels, PAYLOAD_SCHEMA)
        return deliver(payloads, estimated_cost).applyInArrow(
            find_best_split, "splits binary"
        )

    def finish_small(self, df: DataFrame, n_in_bag: int) -> DataFrame:
        """Build each node's full subtree from its in-bag rows and return the splits."""

        def build_subtree(
            group_key: tuple[pa.Scalar, ...], payloads: pa.Table
        ) -> pa.Table:
            tree, node = (scalar.as_py() for scalar in group_key)
            in_bag = unpack_records(payloads["parcel"], self.search.row_type)
            return pa.table(
                {"splits": [self.search.grow_subtree(tree, node, in_bag).tobytes()]}
            )

        payloads = df.mapInArrow(self._row_parcels, PAYLOAD_SCHEMA)
        return deliver(payloads, n_in_bag).applyInArrow(build_subtree, "splits binary")

    def _histogram_parcels(self, batches: Batches) -> Batches:
        for tree, node, in_bag in self._drawn_rows(batches):
            has_rows = np.bincount(node) > 0
            nodes = np.flatnonzero(has_rows)
            node_idx = (has_rows.cumsum() - 1)[node]
            counts = np.hstack(self.search.histograms(tree, nodes, node_idx, in_bag))
            downcast_counts = counts.astype(np.min_scalar_type(int(counts.max())))
            yield build_payload_batch(tree, dict(zip(nodes, downcast_counts)))

    def _row_parcels(self, batches: Batches) -> Batches:
        for tree, node, in_bag in self._drawn_rows(batches):
            groups = group_indices(node.astype(self.trees.node_type))
            yield build_payload_batch(
                tree, {node_id: in_bag.take(idx) for node_id, idx in groups}
            )

    def _drawn_rows(
        self, batches: Batches
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (tree, node ids, in-bag rows) per chunk and tree, for rows in a ``chosen`` node."""
        for chunk in rebatch(batches, CHUNK_ROWS):
            row_hashes, times, events = columns_to_numpy(
                chunk, "draw", "time_us", "event"
            )
            values = lists_to_matrix(chunk["values"], len(self.thresholds))
            binned = np.zeros(len(values), self.search.row_type)
            binned["bins"], binned["event"] = (
                compute_bin_indices(values, self.thresholds),
                events,
            )
            binned["time_bin"] = len(self.time_edges) - self.time_edges.searchsorted(
                times, "right"
            )
            # Sort the rows so that payloads compress better. Row order does not affect the counts.
            order = np.lexsort(
                binned["bins"].T[np.argsort([-len(t) for t in self.thresholds])]
            )
            binned = binned.take(order)
            row_hashes = row_hashes[order]
            values = values[order]
            for tree in np.flatnonzero(self.chosen.any(axis=1)).tolist():
                binned["weight"] = weights = bootstrap_weights(row_hashes, tree)
                in_bag_idx = np.flatnonzero(weights)
                node = self.trees.route(tree, values, in_bag_idx)
                is_chosen = self.chosen[tree, node]
                if is_chosen.any():
                    yield tree, node[is_chosen], binned.take(in_bag_idx[is_chosen])


def _record(
    splits_df: DataFrame, thresholds: list[np.ndarray], trees: Trees, sizes: np.ndarray
) -> None:
    """Collect a pass's splits (at most one per node) and update ``trees`` and ``sizes`` in place."""
    splits = unpack(splits_df.toArrow()["splits"], SPLIT_DTYPE)
    tree, node = splits["tree"], splits["node"]
    feature_offsets = np.cumsum([0, *map(len, thresholds)])[splits["feature"]]
    trees.feature[tree, node] = splits["feature"]
    trees.threshold[tree, node] = np.concatenate(thresholds)[
        feature_offsets + splits["last_bin"]
    ]
    sizes[tree, 2 * node], sizes[tree, 2 * node + 1] = (
        splits["n_left"],
        splits["n_right"],
    )
