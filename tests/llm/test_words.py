"""Tests for the word splitter shared by several operators."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from staycurve.llm.ragged import chunk_slices
from staycurve.llm.words import Words
from tests.llm.brute_force import words_of
from tests.llm.made_up import EDGE_CASE_TEXTS


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é \n") | st.text(), max_size=8))
@example(EDGE_CASE_TEXTS)
@example([" ".join("x" * n + suffix for n in range(80) for suffix in "ab")])
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_chunk_slices_cover_all_rows_and_isolate_oversized_row():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([4, 6, 0, 99, 1, 1]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]
