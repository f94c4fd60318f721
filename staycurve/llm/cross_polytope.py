"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each hash table applies a pseudo-random rotation (three rounds of sign flips and Hadamard
transforms) and buckets a vector by its nearest signed axis. A query probes its nearest axes.
"""

import numpy as np

from staycurve.functions.arrays import chunks
from staycurve.llm.ragged import counts_to_offsets, concat_ranges

_MIN_WIDTH = 32
_VALUES_PER_CHUNK = 1 << 17
_COSINES = np.linspace(0, 1, 51)
_TRIALS = 4096


class CrossPolytopeHasher:
    """Hashes vectors of dimension ``length`` into ``n_tables`` tables, with one rotation each."""

    def __init__(self, length: int, n_tables: int, seed: int) -> None:
        self.n_tables = n_tables
        self.width = max(1 << (length - 1).bit_length(), _MIN_WIDTH)
        shape = (3, self.width, 1, n_tables)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each signed axis, indexed by vector, table and axis."""
        rotated = np.zeros((self.width, len(vectors), self.n_tables), np.float32)
        rotated[: vectors.shape[1]] = (vectors / norms(vectors)[:, None]).T[:, :, None]
        for signs in self._signs:
            rotated = hadamard(rotated * signs)
        return np.concatenate([rotated, -rotated]).transpose(1, 2, 0)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash buckets (nearest signed axes), indexed by vector and table."""
        nearest = [
            self.closeness(vectors[chunk]).argmax(axis=2)
            for chunk in self.chunks(vectors)
        ]
        return np.concatenate(nearest).astype(np.int32)

    def chunks(self, vectors: np.ndarray) -> list[slice]:
        """Return slices of ``vectors`` small enough to rotate within the CPU cache."""
        return list(
            chunks(len(vectors), 1 + _VALUES_PER_CHUNK // (self.width * self.n_tables))
        )

    def probes_needed(self, recall: float) -> np.ndarray:
        """Estimate the probes per table needed to reach ``recall``, for cosines from 0 to 1.

        Under a random rotation the collision probability depends only on the angle, so an estimate
        from random pairs of unit vectors holds for any data.
        """
        target, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _TRIALS, self.width)
        )
        target /= norms(target)[:, None]
        orthogonal -= (orthogonal * target).sum(axis=1, keepdims=True) * target
        orthogonal /= norms(orthogonal)[:, None]
        target_axis = np.arange(_TRIALS), np.abs(target).argmax(axis=1)
        recall_per_table = 1 - (1 - recall) ** (1 / self.n_tables)
        counts = []
        for cosine in _COSINES:
            query = cosine * target + np.sqrt(1 - cosine**2) * orthogonal
            target_score = (query[target_axis] * np.sign(target[target_axis]))[:, None]
            probes = (query >= target_score).sum(axis=1) + (-query >= target_score).sum(
                axis=1
            )
            counts.append(np.quantile(probes, recall_per_table, method="higher"))
        return np.array(counts) if recall < 1 else np.full(len(counts), 2 * self.width)


class LSHIndex:
    """LSH tables over a set of vectors. Pass the vectors in the desired tie-breaking order."""

    def __init__(self, vectors: np.ndarray, buckets: np.ndarray, n_axes: int) -> None:
        self._vectors = vectors
        self._longest = norms(vectors).max()
        self._n_axes = n_axes
        n_tables = buckets.shape[1]
        self._table_starts = np.arange(n_tables) * n_axes
        slots = (buckets + self._table_starts).ravel()
        self._filed = np.argsort(slots, stable=True) // n_tables
        self._counts = np.bincount(slots, minlength=n_tables * n_axes)
        self._starts = counts_to_offsets(self._counts)

    def search(
        self,
        query: np.ndarray,
        axis_scores: np.ndarray,
        k: int,
        probe_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` candidates by exact inner product.

        Probing continues until a vector that could beat the ``k``-th best would likely be found.
        """
        slots = (
            np.argsort(-axis_scores, axis=1, stable=True) + self._table_starts[:, None]
        )
        is_seen = np.zeros(len(self._vectors), bool)
        max_score = norms(query) * self._longest
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        start = 0
        stop = 1
        while start < stop:
            probed = slots[:, start:stop].ravel()
            is_hit = np.zeros_like(is_seen)
            is_hit[
                self._filed[concat_ranges(self._starts[probed], self._counts[probed])]
            ] = True
            new_ids = np.flatnonzero(is_hit & ~is_seen)
            is_seen |= is_hit
            # Unlike matmul, einsum gives bit-identical scores for equal vectors.
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_ids, axis=0), query
            )
            top_ids, scores = _top_k(
                np.append(top_ids, new_ids), np.append(scores, new_scores), k
            )
            min_cosine = scores[-1] / max_score if len(top_ids) == k else 0
            cosine_index = np.searchsorted(_COSINES, min_cosine) - 1
            probe_limit = probe_counts[cosine_index] if min_cosine > 0 else self._n_axes
            start, stop = stop, min(2 * stop, probe_limit)
        return top_ids, scores


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0, of power-of-two length."""
    result = values / values.dtype.type(np.sqrt(len(values)))
    n_blocks = 1
    while n_blocks < len(values):
        halves = result.reshape(n_blocks, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        result = halves.reshape(values.shape)
        n_blocks = 2 * n_blocks
    return result


def norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling to avoid overflow when squaring."""
    scale = np.abs(vectors).max(axis=-1)
    return scale * np.linalg.norm(vectors / scale[..., None], axis=-1)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = ~(scores < np.partition(scores, -k)[-k])
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
