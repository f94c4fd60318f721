"""Histogram-based log-rank split search, run within a task.

A node's histogram has a fixed size regardless of its row count, and partial histograms can be
merged by addition. The same code therefore handles both distributed and task-local nodes, and
selects the same splits for both.
"""

from dataclasses import dataclass

import numpy as np

from staycurve.forest.draws import shuffled_features
from staycurve.forest.settings import ForestSettings

SPLIT_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("tree", "node", "feature", "last_bin", "n_left", "n_right")
    ]
)


@dataclass(frozen=True)
class SplitSearch:
    """Split search for one forest, over rows with binned features and durations."""

    settings: ForestSettings
    n_features: int

    @property
    def row_type(self) -> np.dtype:
        """The dtype of an in-bag row. ``time_bin`` is numbered in descending order of duration."""
        scalar_fields = [(name, np.uint8) for name in ("time_bin", "event", "weight")]
        return np.dtype([("bins", np.uint8, (self.n_features,)), *scalar_fields])

    @property
    def histogram_sizes(self) -> list[int]:
        """The number of cells per node in each array returned by :meth:`histograms`."""
        n_bins = self.settings.n_bins
        n_candidates = self.settings.tried_features(self.n_features) * n_bins
        return [n_candidates * n_bins, n_candidates, n_candidates, n_bins]

    def may_split(self, nodes: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose row count and depth allow a split."""
        return (n_rows >= self.settings.min_split_rows) & (
            nodes < 2**self.settings.max_depth
        )

    def histograms(
        self, tree: int, nodes: np.ndarray, node_idx: np.ndarray, rows: np.ndarray
    ) -> list[np.ndarray]:
        """Aggregate ``rows`` into per-node histograms. ``nodes[node_idx]`` gives each row's node.

        Returns four arrays with one row per node: weight by feature, bin and time; distinct rows
        by feature and bin; event weight by feature and bin; and event weight by time.
        """
        n_bins = self.settings.n_bins
        candidate_features = self._tried(tree, nodes)
        weight = rows["weight"].astype(float)
        time_bin = rows["time_bin"].astype(np.intp)
        events = weight * rows["event"]
        node_offset = node_idx * n_bins

        def count_by_node(
            cells: np.ndarray, weights: np.ndarray | None, size: int
        ) -> np.ndarray:
            return np.bincount(cells, weights, len(nodes) * size).reshape(
                len(nodes), size
            )

        def build_feature_histograms(
            feature_by_node: np.ndarray,
        ) -> tuple[np.ndarray, ...]:
            cells = node_offset + _get_feature_bins(rows, feature_by_node[node_idx])
            bin_counts = count_by_node(cells, None, n_bins), count_by_node(
                cells, events, n_bins
            )
            cells *= n_bins
            cells += time_bin
            return count_by_node(cells, weight, n_bins * n_bins), *bin_counts

        components = zip(*map(build_feature_histograms, candidate_features.T))
        return [
            *map(np.hstack, components),
            count_by_node(node_offset + time_bin, events, n_bins),
        ]

    def best_splits(
        self, tree: int, nodes: np.ndarray, histograms: list[np.ndarray]
    ) -> np.ndarray:
        """Return each node's valid split with the highest log-rank statistic, if it has one."""
        n_bins = self.settings.n_bins
        weights, row_counts, events_by_bin, events_by_time = histograms
        row_counts = row_counts.reshape(len(nodes), -1, n_bins)
        n_left = row_counts.cumsum(axis=2)
        n_right = n_left[:, :, -1:] - n_left
        # Skip empty bins, which would duplicate the previous bin's split.
        is_valid = (row_counts > 0) & (
            np.minimum(n_left, n_right) >= self.settings.min_leaf_rows
        )
        statistic = np.full(row_counts.shape, -1.0)
        statistic[is_valid] = _log_rank_statistics(
            weights.reshape(*row_counts.shape, n_bins),
            events_by_bin.reshape(row_counts.shape),
            events_by_time,
            is_valid,
        )

        max_statistic = statistic.max(axis=(1, 2))
        is_best = statistic.reshape(len(nodes), -1) >= max_statistic[:, None] * (
            1 - 1e-9
        )
        node_idx = np.flatnonzero(max_statistic >= 0)
        best_idx = node_idx, *np.divmod(is_best[node_idx].argmax(axis=1), n_bins)
        splits = np.empty(len(node_idx), SPLIT_DTYPE)
        splits["tree"], splits["node"] = tree, nodes[node_idx]
        splits["feature"], splits["last_bin"] = (
            self._tried(tree, nodes)[best_idx[:2]],
            best_idx[2],
        )
        splits["n_left"], splits["n_right"] = n_left[best_idx], n_right[best_idx]
        return splits

    def grow_subtree(self, tree: int, root: int, rows: np.ndarray) -> np.ndarray:
        """Grow the subtree at ``root`` from all of its in-bag rows and return its splits."""
        width = 2 ** (self.settings.max_depth + 1)
        node = np.full(len(rows), root)
        level_splits = [np.empty(0, SPLIT_DTYPE)]
        while True:
            is_splittable = self.may_split(
                np.arange(width), np.bincount(node, minlength=width)
            )
            is_splittable[0] = False
            active_idx = np.flatnonzero(is_splittable[node])
            if not len(active_idx):
                return np.concatenate(level_splits)
            node = node[active_idx]
            rows = rows.take(active_idx)
            nodes = np.flatnonzero(is_splittable)
            node_idx = (is_splittable.cumsum() - 1)[node]
            splits = self.best_splits(
                tree, nodes, self.histograms(tree, nodes, node_idx, rows)
            )
            level_splits.append(splits)

            # Rows in nodes with no valid split move to sentinel node 0, which is never split.
            split_by_node = np.zeros(width, SPLIT_DTYPE)
            split_by_node["last_bin"] = self.settings.n_bins
            split_by_node[splits["node"]] = splits
            goes_right = (
                _get_feature_bins(rows, split_by_node["feature"][node])
                > split_by_node["last_bin"][node]
            )
            node = 2 * split_by_node["node"][node] + goes_right

    def _tried(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        shuffled = shuffled_features(self.settings.seed, tree, nodes, self.n_features)
        return shuffled[:, : self.settings.tried_features(self.n_features)]


def _log_rank_statistics(
    weights: np.ndarray,
    events_by_bin: np.ndarray,
    events_by_time: np.ndarray,
    mask: np.ndarray,
) -> np.ndarray:
    """Compute the log-rank statistic for each (node, feature, last bin) selected by ``mask``.

    Splits with zero variance score -1.
    """
    # A triangular matrix of ones computes cumulative sums: over bins here, over time below.
    lower_tri = np.tri(weights.shape[-1])
    left_weights = lower_tri @ weights
    at_risk = np.maximum(left_weights[:, 0, -1] @ lower_tri.T, 1)
    variance_factor = (
        events_by_time
        * (at_risk - events_by_time)
        / np.maximum(at_risk - 1, 1)
        / at_risk**2
    )

    node = np.nonzero(mask)[0]
    left_at_risk = left_weights[mask] @ lower_tri.T
    excess_events = events_by_bin.cumsum(axis=2)[mask] - np.einsum(
        "ct,ct->c", left_at_risk, (events_by_time / at_risk)[node]
    )
    variance = np.einsum(
        "ct,ct,ct->c", left_at_risk, at_risk[node] - left_at_risk, variance_factor[node]
    )
    return np.divide(
        excess_events**2, variance, out=np.full(len(node), -1.0), where=variance > 0
    )


def _get_feature_bins(rows: np.ndarray, feature_idx: np.ndarray) -> np.ndarray:
    """Return the bin of ``feature_idx[i]`` for each row i. Bins must be a row's leading bytes."""
    return rows.view(np.uint8).take(
        np.arange(0, rows.nbytes, rows.itemsize) + feature_idx
    )
