"""A small convolutional text classifier (Kim, 2014) on hashed words, trained in NumPy.

Each word is embedded using two hashes, one of the whole word and one of its prefix, so that unseen
inflections resemble known ones. The embeddings pass through convolutional filters of several
widths, global max pooling and a logistic output layer.

Max pooling propagates gradients to only a few words, so finding predictive words from random
embeddings takes a very large number of labels. Some embedding channels are therefore count-based
rather than learned: they measure each hash's association with the label in the training set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from staycurve.functions.arrays import CACHE_BLOCK_ROWS, run_starts
from staycurve.llm.learning import Adam, mini_batches, sigmoid
from staycurve.llm.ragged import counts_to_offsets, concat_ranges
from staycurve.llm.words import WHITE_SPACE, Words, ngram_hashes, mix64

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6

_STEM_BYTES = 6
_COUNTED, _CHANNELS = 4, 8
_SPAN = max(FILTER_WIDTHS)
_MAX_ROWS = 1 << 18
_MAX_COUNT_PER_TEXT = 4
_MARKER_PRIOR = 1e-4
_EMBEDDING_LEARNING_RATE = 2.0


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two case-insensitive 32-bit hashes per word, and the word count of each text."""
    words = Words.of(pc.utf8_lower(texts), WHITE_SPACE + punctuation.encode())
    hashes = np.empty((len(words.starts), 2), np.uint32)
    hashes[:, 0], hashes[:, 1] = words.hashes(), words.prefix_hashes(_STEM_BYTES)
    # The lowest bit encodes the hash type: 0 for a whole word, 1 for a prefix.
    return hashes << 1 | np.uint32([0, 1]), words.counts


@dataclass(frozen=True)
class ConvNet:
    """Fitted model parameters. Hashes not in ``known`` share the last embedding, which is zero."""

    known: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    """One weight per filter, followed by the intercept."""

    @classmethod
    def fit(cls, texts: Sequence[np.ndarray], labels: np.ndarray) -> ConvNet:
        """Train on texts encoded by :func:`hashed_words`. With no texts, all scores are 0.1."""
        unique_indices = _deduplicated_indices(texts, labels)
        texts, labels = [texts[i] for i in unique_indices], labels[unique_indices]
        vocab, n_total, n_positive = _count_hash_occurrences(texts, labels)
        base_rate = (labels.sum() + 0.1) / (len(labels) + 1)
        model = cls._initial(
            vocab, _count_based_features(n_total, n_positive, base_rate), base_rate
        )

        def get_example(i: int) -> tuple[np.ndarray, np.ndarray]:
            # Use leave-one-out counts to avoid target leakage and match inference on unseen texts.
            token_ids = model._rows(texts[i])
            ids, inverse, counts = np.unique(
                token_ids, return_inverse=True, return_counts=True
            )
            own_counts = np.minimum(counts, _MAX_COUNT_PER_TEXT) * (ids >= 0)
            other_counts = (
                n_total[ids] - own_counts,
                n_positive[ids] - own_counts * labels[i],
            )
            return token_ids, _count_based_features(*other_counts, base_rate)[
                inverse
            ].reshape(-1, _COUNTED)

        model._train(get_example, labels)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        hashes, lengths = hashed_words(texts)
        token_ids = _pad_sequences(self._rows(hashes), lengths, fill=-1)
        offsets = counts_to_offsets(lengths + _SPAN)
        max_activations = np.full((len(texts), len(self.filters)), -np.inf)
        for start in range(0, offsets[-1], CACHE_BLOCK_ROWS):
            windows = _sliding_windows(
                _embed(
                    self.embeddings, token_ids[start:][: CACHE_BLOCK_ROWS + _SPAN - 1]
                )
            )
            bounds = np.clip(offsets - start, 0, len(windows))
            text_indices = np.flatnonzero(np.diff(bounds))
            block_max = np.maximum.reduceat(
                self.filters @ windows.T, bounds[text_indices], axis=1
            )
            max_activations[text_indices] = np.maximum(
                max_activations[text_indices], block_max.T
            )
        return self._decide(max_activations)[1]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.known)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(hashes.ravel()).astype(np.int32).reshape(-1, 2)

    def _decide(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.filter_biases, 0)
        return pooled, sigmoid(pooled @ self.output[:-1] + self.output[-1])

    @classmethod
    def _initial(
        cls, vocab: np.ndarray, count_features: np.ndarray, base_rate: float
    ) -> ConvNet:
        """Initialize random weights, offset so every filter responds to the count features."""
        rng = np.random.default_rng(0)
        n_filters = len(_filter_mask())
        embeddings = rng.normal(0, 0.01, (len(vocab) + 1, _CHANNELS))
        is_stem = np.append(vocab & 1, 0)[:, None]
        embeddings[:, :_COUNTED] = np.hstack(
            [count_features * (1 - is_stem), count_features * is_stem]
        )
        embeddings[-1] = 0
        count_mask = np.tile(np.arange(_CHANNELS) < _COUNTED, _SPAN)
        filters = (
            rng.normal(0, 0.1, _filter_mask().shape) + 0.2 * count_mask
        ) * _filter_mask()
        output = np.append(np.full(n_filters, 0.2), np.log(base_rate / (1 - base_rate)))
        params = embeddings, filters, np.zeros(n_filters), output
        return cls(vocab, *(param.astype(np.float32) for param in params))

    def _train(self, get_example: Callable[[int], tuple], labels: np.ndarray) -> None:
        """Minimize the log loss. ``get_example`` returns a text's token IDs and count features."""
        optimizers = [
            Adam(param, 0.01)
            for param in (self.filters, self.filter_biases, self.output)
        ]
        for batch in mini_batches(len(labels), size=32, min_steps=300, min_epochs=1):
            token_ids, count_features = zip(*map(get_example, batch))
            token_ids, lengths = np.concatenate(token_ids), np.array(
                [len(ids) for ids in token_ids]
            )
            vectors = _embed(self.embeddings, token_ids)
            vectors[:, :_COUNTED] = np.concatenate(count_features)
            windows = _sliding_windows(_pad_sequences(vectors, lengths, 0))
            offsets = counts_to_offsets(lengths + _SPAN)
            activations = np.split(self.filters @ windows.T, offsets[1:-1], axis=1)
            argmax = (
                np.stack([a.argmax(axis=1) for a in activations]) + offsets[:-1, None]
            )
            pooled, scores = self._decide(
                np.einsum("tfc,fc->tf", windows[argmax], self.filters)
            )

            grad_logits = (scores - labels[batch]) / len(batch)
            grad_max = np.outer(grad_logits, self.output[:-1]) * (pooled > 0)
            grad_words = (grad_max[:, :, None] * self.filters).reshape(
                *argmax.shape, _SPAN, _CHANNELS
            )
            gradients = (
                np.einsum("tf,tfc->fc", grad_max, windows[argmax]) * _filter_mask(),
                grad_max.sum(axis=0),
                np.append(grad_logits @ pooled, grad_logits.sum()),
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
            active_ids = _pad_sequences(token_ids, lengths, fill=-1)[
                argmax[:, :, None] + np.arange(_SPAN)
            ]
            trainable = self.embeddings[:, _COUNTED:]
            np.subtract.at(
                trainable,
                active_ids,
                _EMBEDDING_LEARNING_RATE * grad_words[:, :, :, None, _COUNTED:],
            )
            trainable[-1] = 0


def _filter_mask() -> np.ndarray:
    """Return a mask of each filter's active weights, as all are padded to the maximum width."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(_SPAN * _CHANNELS) < _CHANNELS * widths[:, None]


def _embed(embeddings: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    return embeddings.take(token_ids[:, 0], axis=0) + embeddings.take(
        token_ids[:, 1], axis=0
    )


def _pad_sequences(values: np.ndarray, lengths: np.ndarray, fill: int) -> np.ndarray:
    """Pad the per-word rows of each text so that no window spans two texts."""
    offsets = counts_to_offsets(lengths + _SPAN)
    padded = np.full((offsets[-1] + _SPAN - 1, values.shape[1]), fill, values.dtype)
    padded[concat_ranges(offsets[:-1] + _SPAN - 1, lengths)] = values
    return padded


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Return one flattened row per window of ``_SPAN`` consecutive vectors."""
    windows = np.lib.stride_tricks.sliding_window_view(
        vectors.ravel(), _SPAN * _CHANNELS
    )
    return np.ascontiguousarray(windows[::_CHANNELS])


def _deduplicated_indices(texts: Sequence[np.ndarray], labels: np.ndarray) -> list[int]:
    """Return the indices left after approximate deduplication (MinHash LSH) within each label.

    Duplicate texts would make their rare words look predictive.
    """
    unique_indices, seen_bands = [], set()
    for i, text in enumerate(texts):
        shingles = ngram_hashes(np.append(text[:, 0], [0, 0, 0]).astype(np.uint64), 3)
        signature = mix64(shingles ^ np.arange(6, dtype=np.uint64)[:, None]).min(axis=1)
        bands = {(labels[i], *pair) for pair in signature.reshape(3, 2).tolist()}
        if seen_bands.isdisjoint(bands):
            unique_indices.append(i)
        seen_bands |= bands
    return unique_indices


def _count_hash_occurrences(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes that occur at least twice, with their counts in all and in positive texts.

    Each text contributes at most ``_MAX_COUNT_PER_TEXT`` per hash. Both count arrays end with a 0
    for out-of-vocabulary hashes.
    """

    def get_sorted_hashes(subset: list[np.ndarray]) -> np.ndarray:
        buffer = np.empty(sum(text.size for text in subset), np.uint32)
        offset = 0
        for text in subset:
            hashes, counts = np.unique(text, return_counts=True)
            capped = np.repeat(hashes, np.minimum(counts, _MAX_COUNT_PER_TEXT))
            buffer[offset : offset + len(capped)], offset = capped, offset + len(capped)
        buffer[:offset].sort()
        return buffer[:offset]

    all_hashes = get_sorted_hashes(texts)
    pos_hashes = get_sorted_hashes(list(compress(texts, labels)))
    starts = run_starts(all_hashes)
    n_total = np.diff(starts, append=len(all_hashes))
    hashes = all_hashes[starts[n_total > 1]]
    n_total = n_total[n_total > 1]
    n_positive = np.searchsorted(pos_hashes, hashes, "right") - np.searchsorted(
        pos_hashes, hashes
    )
    top_idx = np.lexsort((-n_total, -n_positive))[:_MAX_ROWS]
    return (
        hashes[top_idx],
        np.append(n_total[top_idx], 0),
        np.append(n_positive[top_idx], 0),
    )


def _count_based_features(
    n_total: np.ndarray, n_positive: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the two count-based features of each hash.

    The first is its smoothed positive rate in excess of the base rate. The second is the posterior
    probability that it is a marker of the positive class, assuming that markers are rare and 90% of
    their occurrences are in positive texts.
    """
    excess_rate = (n_positive - base_rate * n_total) / (
        n_total + 2 * _MAX_COUNT_PER_TEXT
    )
    log_odds = np.log(_MARKER_PRIOR) + n_positive * np.log(0.9 / base_rate)
    log_odds += (n_total - n_positive) * np.log(0.1 / (1 - base_rate))
    return np.column_stack([excess_rate, sigmoid(log_odds)])
