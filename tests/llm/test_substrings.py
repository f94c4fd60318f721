"""Tests for the FM-index and substring deduplication against a brute-force reference."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycurve.llm import census
from staycurve.llm.fm_index import FMIndex
from staycurve.llm.queries import repeat_removal
from staycurve.llm.substrings import remove_repeats
from tests.llm.brute_force import deduplicate_substrings, words_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@settings(deadline=None, database=None)
@given(st.text("01223", max_size=150), st.text("0123", max_size=40), st.integers(1, 9))
def test_matching_statistics(text, query, depth):
    text, query = text + "30", query + "0"
    index = FMIndex(np.array([*map(int, text)]), depth)
    lengths, _ = index.matching_statistics(
        np.array([*map(int, query)]), np.arange(len(query))
    )
    for end, length in enumerate(lengths, start=1):
        suffixes = (query[end - n : end] for n in range(min(depth, end) + 1))
        assert length == max(
            len(suffix) for suffix in suffixes if suffix in text and "0" not in suffix
        )


def test_index_is_smaller_than_source_text():
    text = make_prose(0, 100_000)
    symbols = np.unique(text.split(), return_inverse=True)[1] + 1
    assert FMIndex(np.append(symbols, 0), depth=20).nbytes < 0.6 * len(text)


def make_edge_case_corpus():
    passage = make_prose(1, 55)
    line = make_prose(2, 12)
    words = make_prose(3, 60).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x y z " * 7,
        "p q r " * 8,
        "k " * 20,
        "m " * 21,
    ]
    texts += [
        " ".join(words),
        "\t\n".join(words[:19]),
        "  ".join(words[30:50]) + " end",
    ]
    texts += [
        f"{make_prose(10 + n, n % 30)} {passage}\n{make_prose(500 + n, n % 7)}"
        for n in range(90)
    ]
    texts += [
        f"{make_prose(900 + n % 50, 9)} {line} {make_prose(700 + n % 40, 9)}"
        for n in range(120)
    ]
    texts += [replace_random_words(make_prose(4, 300), n % 9, n) for n in range(30)]
    texts += [
        f"{make_prose(5, 25)} {make_prose(6, 30_000)} {make_prose(5, 25)}",
        passage.upper(),
    ]
    return [*zip(range(len(texts) - 9, -9, -1), texts), (None, passage)]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("width", [20, 3])
def test_edge_cases_match_reference_with_many_shards_and_hot_anchors(
    spark, monkeypatch, width
):
    monkeypatch.setattr(census, "_PROBED_SHARE", 0.5)
    rows = make_edge_case_corpus()
    expected = deduplicate_substrings(rows, width)
    texts = dict(rows)
    docs = with_conflicting_columns(documents(spark, rows + rows[-4:]))
    actual = remove_repeats(docs, width, shard_passages=2000).collect()
    assert len(actual) == len(rows) + 4
    for doc_id, text, n_words, n_removed, removed_spans in actual:
        words = words_of(texts[doc_id])
        removed_positions = {
            position for start, end in removed_spans for position in range(start, end)
        }
        assert words_of(text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert words_of(text) == expected[doc_id]
        assert (n_words, n_removed) == (len(words), len(removed_positions))
        assert removed_positions or text == texts[doc_id]


def test_sample_documents_match_reference(spark, small_data):
    docs = pd.read_parquet(f"{small_data}/documents.parquet")
    remaining_words = deduplicate_substrings(zip(docs.doc_id, docs.text))
    expected = []
    for doc_id, n_words in zip(docs.doc_id, map(len, map(words_of, docs.text))):
        digest = hashlib.sha256(" ".join(remaining_words[doc_id]).encode()).hexdigest()
        expected.append(
            (doc_id, n_words, n_words - len(remaining_words[doc_id]), digest)
        )
    assert_rows_equal(repeat_removal(spark, small_data).drop("removed"), expected)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
