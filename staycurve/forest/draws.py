"""Hash-based random sampling for the forest, reproducible in any task without coordination."""

import math

import numpy as np

# SplitMix64 generator constants (Steele, Lea and Flood 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_SPLITMIX_MULTIPLIER_2 = 0x94D049BB133111EB

# The Poisson(1) CDF, scaled to the uint32 range.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)


def bootstrap_weights(row_hashes: np.ndarray, tree: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample.

    Independent Poisson(1) counts are the large-sample approximation of sampling n of n rows with
    replacement (Oza and Russell 2001).
    """
    uniform = (_splitmix64(row_hashes.view(np.uint64), tree) >> 32).astype(np.uint32)
    weights = np.zeros(len(uniform), dtype=np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS:
        weights += uniform >= threshold
    return weights


def shuffled_features(
    seed: int, tree: int, nodes: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a random permutation of the feature indices for each node."""
    keys = (nodes.astype(np.int64)[:, None] * n_features + np.arange(n_features)).view(
        np.uint64
    )
    return np.argsort(_splitmix64(_splitmix64(keys, seed), tree), axis=1)


def _splitmix64(values: np.ndarray, stream: int) -> np.ndarray:
    mixed = values + np.uint64((stream + 1) * _SPLITMIX_INCREMENT % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_SPLITMIX_MULTIPLIER_1)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SPLITMIX_MULTIPLIER_2)
    return mixed ^ (mixed >> 31)
