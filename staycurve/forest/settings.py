"""Survival forest settings."""

import math
from dataclasses import dataclass

# Every task holds all trees, at 10 bytes per possible node. This caps them at 80 MB.
MAX_NODES = 2**23


@dataclass(frozen=True)
class ForestSettings:
    """Forest training parameters. Row limits count distinct in-bag rows."""

    n_trees: int = 100
    max_depth: int = 10
    min_split_rows: int = 20
    min_leaf_rows: int = 3
    features_per_node: int | None = None
    """Number of features sampled per node. Defaults to the square root of the feature count."""
    seed: int = 42
    n_bins: int = 32
    """Number of feature and duration bins used in the split search. Leaf curves stay exact."""
    task_rows: int = 250_000
    """Maximum rows per tree in a single task. Affects performance only, not the fitted trees."""

    def __post_init__(self) -> None:
        if (
            min(self.n_trees, self.min_split_rows, self.min_leaf_rows, self.task_rows)
            < 1
        ):
            raise ValueError(
                "The number of trees and the limits on rows must be positive."
            )
        if not 2 <= self.n_bins <= 256:
            raise ValueError("n_bins must be from 2 to 256.")
        if self.max_depth < 0 or self.n_trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"n_trees * 2 ** (max_depth + 1) must be from 2 to {MAX_NODES}."
            )

    def tried_features(self, n_features: int) -> int:
        """Return the number of candidate features per node, out of ``n_features``."""
        return min(self.features_per_node or math.isqrt(n_features), n_features)


DEFAULT_FOREST = ForestSettings()
