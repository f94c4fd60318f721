"""Splitting of texts into passages so that identical word windows share the same anchor hash.

A window's *anchor* is the minimum hash of the shorter n-grams it contains, as in winnowing
(Schleimer et al., 2003), so it depends only on the window's words. Adjacent windows usually
share an anchor, and each such run of windows forms a *passage*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycurve.functions.arrays import run_starts
from staycurve.llm.ragged import to_binary_array, parent_indices, concat_ranges, sums
from staycurve.llm.words import Words, ngram_hashes, mix64

_MAX_WINDOWS = 64


@dataclass(frozen=True)
class Passages:
    """Passages from a batch of texts, in text order. Each window belongs to exactly one passage."""

    words: Words
    width: int
    texts: np.ndarray
    """Index of the text containing each passage."""
    starts: np.ndarray
    """Index of each passage's first word, counted across all texts."""
    n_windows: np.ndarray
    anchors: np.ndarray
    """Anchor hashes, rehashed because minimum hashes are not uniformly distributed."""
    echoes: np.ndarray
    """Whether the anchor repeats within the passage, as it must if two of its windows are equal."""

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Passages:
        """Split ``texts`` into passages using sliding windows of ``width`` words."""
        words = Words.of(texts)
        ngram_width = anchor_width(width)
        counts = np.maximum(words.counts - width + 1, 0)
        windows = concat_ranges(words.offsets[:-1], counts)
        text_indices = parent_indices(counts)
        hashes = ngram_hashes(words.hashes(), ngram_width)
        anchors = _sliding_minimum(hashes, width - ngram_width + 1)[windows]

        runs = run_starts(text_indices, anchors)
        passages_per_run = -(-np.diff(runs, append=len(windows)) // _MAX_WINDOWS)
        first_windows = np.repeat(
            runs, passages_per_run
        ) + _MAX_WINDOWS * concat_ranges(np.zeros_like(runs), passages_per_run)
        ends_on_anchor = hashes[windows + width - ngram_width] == anchors
        ends_on_anchor[first_windows] = False
        offsets = np.append(first_windows, len(windows))
        columns = (
            text_indices[first_windows],
            windows[first_windows],
            np.diff(offsets),
            mix64(anchors[first_windows]),
        )
        return cls(words, width, *columns, sums(ends_on_anchor, offsets) > 0)

    def take(self, indices: np.ndarray) -> Passages:
        """Return the passages at the given indices."""
        columns = self.texts, self.starts, self.n_windows, self.anchors, self.echoes
        return Passages(
            self.words, self.width, *(column[indices] for column in columns)
        )

    def single_windows(self) -> Passages:
        """Return one passage per window, using the hash of the full window as its anchor."""
        starts = concat_ranges(self.starts, self.n_windows)
        text_indices = np.repeat(self.texts, self.n_windows)
        anchors = ngram_hashes(self.words.hashes(), self.width)[starts]
        ones = np.ones_like(starts)
        return Passages(
            self.words,
            self.width,
            text_indices,
            starts,
            ones,
            anchors,
            echoes=ones == 0,
        )

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end word index of each passage."""
        return self.starts + self.n_windows + self.width - 1

    def wordings(self) -> pa.Array:
        """Return each passage's words joined by single spaces."""
        boundaries = np.column_stack([self.words.starts, self.words.ends]).ravel()
        words_and_gaps = to_binary_array(
            np.frombuffer(self.words.data, np.uint8), boundaries
        )
        lengths = self.ends - self.starts
        passage_words = words_and_gaps.take(2 * concat_ranges(self.starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(lengths)), passage_words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


def anchor_width(width: int) -> int:
    """Return the anchor n-gram size: long enough to be rare, short enough to fit many windows."""
    return max(2 * width // 5, 1)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
