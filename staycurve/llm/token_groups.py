"""Task-local overlap bounds and exact overlaps for one group of the token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staycurve.functions.arrays import chunks
from staycurve.llm.ragged import counts_to_offsets, parent_indices, chunk_slices, sums

_GROUP_TOKENS = 1 << 17
_DENSE_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, each stored as weighted tokens sorted rarest first."""

    rows: pa.StructArray
    sizes: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> ShingleSets:
        """Build a batch from structs with ``size``, ``tokens`` and ``weights`` fields."""
        counts = rows.field("tokens").value_lengths().to_numpy()
        tokens, weights = (
            rows.field(name).flatten().to_numpy() for name in ("tokens", "weights")
        )
        sizes = rows.field("size").to_numpy()
        return cls(
            rows,
            sizes,
            tokens,
            weights,
            counts_to_offsets(counts),
            parent_indices(counts),
        )

    @classmethod
    def in_groups(cls, rows: pa.StructArray, group_size: int) -> Iterator[ShingleSets]:
        """Yield groups of up to ``group_size`` consecutive sets, or fewer if the sets are large."""
        counts = rows.field("tokens").value_lengths().to_numpy()
        costs = np.maximum(counts, _GROUP_TOKENS // group_size)
        return (cls.of(rows[chunk]) for chunk in chunk_slices(costs, _GROUP_TOKENS))

    def probes(self, min_percent: int) -> np.ndarray:
        """Return a mask of each set's probe tokens for prefix filtering.

        The prefix holds enough of the rarest tokens that the rest alone cannot reach
        ``min_percent`` similarity.
        """
        cumulative_weights = counts_to_offsets(self.weights)
        suffix_weights = (
            cumulative_weights[self.offsets[1:]][self.holders] - cumulative_weights[:-1]
        )
        return 100 * suffix_weights >= min_percent * self.sizes[self.holders]

    def may_link(
        self, matched_probes: np.ndarray, min_size: int, max_size: int, min_percent: int
    ) -> np.ndarray:
        """Return whether each set could match a member of a group with the given size range.

        ``matched_probes`` are the probe tokens present in the group's union. The overlap with any
        member is bounded by the weight of the matched probes plus that of the unprobed tokens.
        """
        may_overlap = ~self.probes(min_percent) | np.isin(self.tokens, matched_probes)
        max_overlap = np.minimum(
            sums(self.weights * may_overlap, self.offsets), max_size
        )
        min_union = self.sizes + np.maximum(min_size - max_overlap, 0)
        return 100 * max_overlap >= min_percent * min_union

    def links(self, others: ShingleSets, min_percent: int) -> np.ndarray:
        """Return a ``self`` by ``others`` mask of pairs with Jaccard similarity >= ``min_percent``."""
        common = np.intersect1d(self.tokens, others.tokens)
        overlap = np.zeros((len(self.sizes), len(others.sizes)))
        for chunk in chunks(len(common), _DENSE_COLUMNS):
            overlap += (
                self._dense(common[chunk]) @ np.sign(others._dense(common[chunk])).T
            )
        return 100 * overlap >= min_percent * (
            self.sizes[:, None] + others.sizes - overlap
        )

    def _dense(self, tokens: np.ndarray) -> np.ndarray:
        columns = np.searchsorted(tokens[:-1], self.tokens)
        is_present = tokens[columns] == self.tokens
        matrix = np.zeros((len(self.sizes), len(tokens)))
        matrix[self.holders[is_present], columns[is_present]] = self.weights[is_present]
        return matrix


def local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
