"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with batched search.

Neither the text nor its suffix array is stored. The index holds only the Burrows-Wheeler transform
in a wavelet tree, at 1.5 bits per symbol per level, and one offset per distinct symbol.
"""

import numpy as np


class BitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumulative_sum(
            popcounts, dtype=np.int32, include_initial=True
        )
        self.zeros = len(bits) - int(self._before[-1])
        self.nbytes = self._words.nbytes + self._before.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the rank of each position: the number of set bits before it."""
        word_index = positions >> 6
        prefix_bits = self._words.take(word_index) << (64 - (positions & 63)).view(
            np.uint64
        )
        return self._before.take(word_index) + np.bitwise_count(prefix_bits)


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) > 0
            self.levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its occurrence count before the given position."""
        for bit, level in enumerate(self.levels):
            ones = level.ones_before(positions)
            positions = positions - ones
            positions += (symbols >> bit & 1) * (level.zeros + ones - positions)
        return positions


class FMIndex:
    """Counts occurrences of phrases of up to ``depth`` symbols in a text.

    Symbols must be positive. Zero is the passage separator and must also terminate the text.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.size, self.depth = len(text), depth
        self._tree = WaveletTree(text[_sort_suffixes(text, depth) - 1])
        counts = np.bincount(text)
        leaf_offsets = self._tree.descend(np.arange(len(counts)), np.zeros_like(counts))
        self._leaf_to_row = (np.cumsum(counts) - counts - leaf_offsets).astype(np.int32)

    @property
    def nbytes(self) -> int:
        """The size of the index in bytes."""
        return self._leaf_to_row.nbytes + sum(
            level.nbytes for level in self._tree.levels
        )

    def matching_statistics(
        self, query: np.ndarray, end_positions: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search from each of the inclusive ``end_positions`` in ``query``.

        Returns the length of the longest phrase, up to ``depth``, that ends at each position and
        occurs at least ``occurrences`` times in the text, and the first row of its suffix array
        interval. Phrases of the same length are equal if and only if those rows are equal. The
        query must use the text's alphabet and also end with a zero.
        """
        lengths, first_rows = np.zeros((2, len(end_positions)), np.int64)
        active = np.arange(len(end_positions))
        intervals = np.repeat([[0], [self.size]], len(end_positions), axis=1)
        for length in range(self.depth):
            symbols = query[end_positions[active] - length].astype(np.int64)
            intervals = (
                self._tree.descend(symbols, intervals) + self._leaf_to_row[symbols]
            )
            is_match = (intervals[1] - intervals[0] >= occurrences) & (symbols > 0)
            active = active.compress(is_match)
            intervals = intervals.compress(is_match, axis=1)
            lengths[active], first_rows[active] = length + 1, intervals[0]
        return lengths, first_rows


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling."""
    order = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    while True:
        pairs = ranks << 32
        pairs[: max(len(text) - prefix_length, 0)] |= ranks[prefix_length:]
        pairs = pairs[order]
        # The pairs are nearly sorted after the first round, which favours a stable merge sort.
        permutation = np.argsort(pairs, stable=prefix_length > 1)
        order = order[permutation]
        pairs = pairs[permutation]
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumulative_sum(pairs[1:] != pairs[:-1], include_initial=True)
