"""Vectorized word splitting and hashing that avoids allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from staycurve.llm.ragged import byte_lengths, counts_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Process texts in chunks of this many bytes to bound the size of a task's temporary arrays.
CHUNK_BYTES = 1 << 20

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into a single buffer."""

    data: bytes
    text_starts: np.ndarray
    """Start offset of each space-separated text in ``data``, plus one for where the next would be."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Text ``i`` spans the word indices ``offsets[i]:offsets[i + 1]``."""

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split on ``separators``, which must be ASCII and include a space. Nulls have no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.translate(table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = counts_to_offsets(byte_lengths(texts) + 1) + 1
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = self.prefix_hashes(8)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = self._load(
                self.starts[pending] + offset, np.minimum(lengths[pending] - offset, 8)
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return mix64(hashes + lengths.view(np.uint64))

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes of each word. ``n_bytes`` must be at most 8."""
        return mix64(
            self._load(self.starts, np.minimum(self.ends - self.starts, n_bytes))
        )

    def _load(self, positions: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[n_bytes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection where each input bit affects all output bits."""
    values = values + _GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each window of ``width`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, width):
        ngrams *= _GOLDEN_RATIO
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
