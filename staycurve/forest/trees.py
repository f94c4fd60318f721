"""Forest splits stored as arrays that every task holds. Their size depends only on the settings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from staycurve.functions.arrays import CACHE_BLOCK_ROWS, chunks

ROOT = 1
NO_SPLIT = -1


@dataclass(frozen=True)
class Trees:
    """Split features and thresholds, indexed by tree and node.

    At node k, values at or below the threshold go to child 2k and all others to child 2k + 1.
    """

    feature: np.ndarray
    threshold: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, max_depth: int) -> Trees:
        """Create trees that contain only a root node."""
        shape = (n_trees, 2 ** (max_depth + 1))
        return cls(np.full(shape, NO_SPLIT, dtype=np.int16), np.full(shape, np.inf))

    def __len__(self) -> int:
        return len(self.feature)

    @property
    def width(self) -> int:
        """The exclusive upper bound on node indices, so ``tree * width + node`` is a unique id."""
        return self.feature.shape[1]

    @property
    def node_type(self) -> np.dtype:
        """The smallest dtype that can hold any node index."""
        return np.min_scalar_type(self.width)

    @property
    def is_node(self) -> np.ndarray:
        """A boolean mask of the nodes that exist."""
        exists = (self.feature != NO_SPLIT).take(np.arange(self.width) // 2, axis=1)
        exists[:, ROOT] = True
        return exists

    @property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the nodes that exist and have no split."""
        return self.is_node & (self.feature == NO_SPLIT)

    def cut_back(self, n_trees: int, max_depth: int) -> Trees:
        """Return the first ``n_trees`` trees, truncated to ``max_depth``."""
        pruned = Trees.unsplit(n_trees, max_depth)
        internal_nodes = np.s_[:n_trees, : 2**max_depth]
        pruned.feature[internal_nodes] = self.feature[internal_nodes]
        pruned.threshold[internal_nodes] = self.threshold[internal_nodes]
        return pruned

    def route(
        self, tree: int, values: np.ndarray, row_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf for each row of a feature matrix, or only for those in ``row_idx``."""
        is_split = self.feature[tree] != NO_SPLIT
        threshold = self.threshold[tree]
        feature_idx = np.where(is_split, self.feature[tree], 0).astype(np.intp)
        # A leaf maps to itself, since no value exceeds its infinite threshold.
        left_child = np.arange(self.width) << is_split
        flat_values = values.ravel()
        row_offsets = (
            np.arange(len(values)) if row_idx is None else row_idx
        ) * values.shape[1]
        depth = int(np.flatnonzero(is_split).max(initial=0)).bit_length()
        leaves = np.empty(len(row_offsets), dtype=np.intp)
        for chunk in chunks(len(row_offsets), CACHE_BLOCK_ROWS):
            offsets, node = row_offsets[chunk], ROOT
            for _ in range(depth):
                node = left_child[node] + (
                    flat_values[offsets + feature_idx[node]] > threshold[node]
                )
            leaves[chunk] = node
        return leaves

    def features_on_path(self, tree: int, n_features: int) -> np.ndarray:
        """Return a (node, feature) mask of the features that each node's ancestors split on."""
        is_split_feature = self.feature[tree, :, None] == np.arange(n_features)
        on_path = np.zeros_like(is_split_feature)
        for depth in range(1, self.width.bit_length() - 1):
            parents = slice(2 ** (depth - 1), 2**depth)
            on_path[2**depth : 2 ** (depth + 1)] = (
                on_path[parents] | is_split_feature[parents]
            ).repeat(2, axis=0)
        return on_path
