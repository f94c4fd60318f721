"""Two document feature views for co-training, and the linear model fitted on each.

The *content* view holds bag-of-words features. The *metadata* view uses no words, only the page's
source, size and layout. Each view is a packed array of ``FEATURE_DTYPE``.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import zstandard

from staycurve.llm.learning import mini_batches, sigmoid
from staycurve.llm.ragged import to_binary_array, counts_to_offsets, parent_indices
from staycurve.llm.words import Words, mix64

N_FEATURES = 1 << 16
FEATURE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f2")])

_CHARACTER_CLASSES = (ascii_uppercase, digits, punctuation, "\n")
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_BINS_PER_UNIT = np.array([1, 2, 4])
_WEIGHT_DECAY = 1e-4


def extract_views(texts: pa.Array, metadata_hashes: np.ndarray) -> pa.StructArray:
    """Extract the content and metadata views. ``metadata_hashes`` has one row per text."""
    words = Words.of(texts)
    # Repeat each metadata value to match the layout metrics, which appear once per bin resolution.
    repeated_hashes = metadata_hashes.view(np.uint64).repeat(
        len(_BINS_PER_UNIT), axis=1
    )
    metadata = np.column_stack([repeated_hashes, _layout_features(words)])
    views = {
        "content": _encode_feature_bags(
            np.column_stack(_lexical_features(words)), words.counts
        ),
        "metadata": _encode_feature_bags(metadata, np.ones(len(texts), np.int64)),
    }
    return pa.StructArray.from_arrays(views.values(), list(views))


def margins(weights: np.ndarray, views: Sequence[bytes]) -> np.ndarray:
    """Return the linear model's log-odds for each view. The last weight is the intercept."""
    features, doc_indices = _unpack_views(views)
    products = weights.take(features["index"]) * features["value"]
    return np.bincount(doc_indices, products, len(views)) + weights[-1]


def fit_view(views: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using gradient descent with momentum.

    If ``views`` is empty, the model always predicts the positive class.
    """
    weights, velocity = np.zeros((2, N_FEATURES + 1))
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 0.5))
    for batch in mini_batches(len(views), size=64, min_steps=300, min_epochs=1):
        batch_views = [views[row] for row in batch]
        errors = (sigmoid(margins(weights, batch_views)) - labels[batch]) / len(batch)
        features, doc_indices = _unpack_views(batch_views)
        gradient = np.bincount(
            features["index"], errors[doc_indices] * features["value"], len(weights)
        )
        gradient = gradient + _WEIGHT_DECAY * weights
        gradient[-1] = 0.1 * errors.sum()
        velocity = 0.9 * velocity - 2 * gradient
        weights += velocity
    return weights


def _lexical_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each word and its shape. Shape features generalize to unseen words."""
    hashes = words.hashes()
    char_classes = np.frombuffer(words.data.translate(_WORD_SHAPE_TABLE), "u1")
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    shapes = np.minimum((words.ends - words.starts) // 3, 5) << 1 | repeats_previous
    shapes = (shapes << 8 | char_classes[words.starts]) << 8 | char_classes[
        words.ends - 1
    ]
    return hashes, mix64(shapes.view(np.uint64))


def _layout_features(words: Words) -> np.ndarray:
    """Bin each text's layout metrics at several resolutions and hash each (metric, bin) pair."""
    boundaries = words.text_starts.tolist()
    texts = [
        words.data[start : end - 1] for start, end in zip(boundaries, boundaries[1:])
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    sizes = np.diff(boundaries)
    compressed_sizes = np.array([len(compressor.compress(text)) for text in texts])
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    ]
    metrics = np.column_stack(
        [
            np.log(sizes) / 2,
            2 * np.log(sizes / (words.counts + 1)),
            2 * np.log(compressed_sizes / sizes),
            *(4 * np.sqrt(count / sizes) for count in class_counts),
        ]
    )
    bins = (
        np.floor(metrics[:, :, None] * _BINS_PER_UNIT)
        .astype(np.int64)
        .reshape(len(sizes), -1)
    )
    return mix64((bins * bins.shape[1] + np.arange(bins.shape[1])).view(np.uint64))


def _encode_feature_bags(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode each document's ``counts`` rows of ``hashes`` as an L2-normalized sparse vector."""
    feature_indices = (hashes % N_FEATURES).view(np.int64)
    keys, frequencies = np.unique(
        parent_indices(counts)[:, None] * N_FEATURES + feature_indices,
        return_counts=True,
    )
    doc_indices = keys // N_FEATURES
    features = np.empty(len(keys), FEATURE_DTYPE)
    features["index"] = keys % N_FEATURES
    features["value"] = np.sqrt(frequencies / (hashes.shape[1] * counts[doc_indices]))
    offsets = FEATURE_DTYPE.itemsize * counts_to_offsets(
        np.bincount(doc_indices, minlength=len(counts))
    )
    return to_binary_array(features, offsets).cast(pa.binary())


def _unpack_views(views: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([len(view) // FEATURE_DTYPE.itemsize for view in views], np.int64)
    return np.frombuffer(b"".join(views), FEATURE_DTYPE), parent_indices(counts)
