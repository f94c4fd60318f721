"""Tests for tokenization against the reference tokenizer and for lossless sequence packing."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from staycurve.llm.packing import best_fit, pack_pieces, assemble_sequences
from staycurve.llm.queries import packed_pieces
from staycurve.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, token_pieces
from staycurve.runtime import materialize, create_local_frame
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_pandas

EDGE_CASE_TEXT_STRATEGY = (
    st.text("abZ'st1é., \n\t \u0085 　\x1c") | st.text() | st.none()
)


def definition(filename=DEFAULT_TOKENIZER):
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text(encoding="utf-8")


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset", "length"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        ordered.offset + ordered.length == end_offsets
    ).all() and end_offsets.max() <= capacity


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizer_pair(request):
    return CachingEncoder(definition(request.param)), Tokenizer.from_str(
        definition(request.param)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
@example([*EDGE_CASE_TEXTS, "the end  <|endoftext|> it's"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_pair, texts):
    encoder, tokenizer = tokenizer_pair
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == [encode_without_special_tokens(tokenizer, text) for text in texts]


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit(np.array([1, 4, 7, 5, 3]), capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([3, 3, 2, 3, 2], [9, 5, 0, 0, 7])


@pytest.mark.usefixtures("spread_out")
def test_documents_round_trip_through_multi_level_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(make_prose(n, n % 45) for n in range(150)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    pieces = token_pieces(
        with_conflicting_columns(documents(spark, rows)), max_length=64
    )
    packed = materialize(pack_pieces(pieces, capacity=64, part_items=40, fan_in=3))
    placements = to_sorted_pandas(packed, "doc_id", "piece")
    assert_contiguous(placements, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokenizer = Tokenizer.from_str(definition())
    for (_, group), text in zip(placements.groupby("doc_id"), texts, strict=True):
        token_slices = [
            sequences[p.sequence_id][p.offset : p.offset + p.length]
            for p in group.itertuples()
        ]
        assert np.concatenate(token_slices).tolist() == [
            *encode_without_special_tokens(tokenizer, text),
            0,
        ]
        assert set(group.length[1:]) <= {64} and group.start.equals(
            group.length.cumsum() - group.length
        )
    assert placements.doc_id.isna().sum() == 2


def test_merges_underfilled_sequences_across_partitions(spark):
    pieces = with_conflicting_columns(
        create_local_frame(spark, [(1,)] * 90 + [(None,)], "length int")
    )
    packed = to_sorted_pandas(
        pack_pieces(pieces, capacity=100, part_items=10, fan_in=3)
    )
    assert (
        len(packed) == 91
        and packed.sequence_id.nunique() == 1
        and set(packed.part) == {"extra"}
    )


def test_pieces_over_half_capacity_get_separate_sequences(spark):
    lengths = [(random.Random(n).randint(51, 60),) for n in range(200)]
    packed = pack_pieces(
        create_local_frame(spark, lengths, "length int"), 100, part_items=50, fan_in=4
    )
    assert to_sorted_pandas(packed).sequence_id.nunique() == 200


def test_packs_sample_documents_with_minimal_padding(spark, small_data):
    packed = to_sorted_pandas(packed_pieces(spark, small_data))
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 2048
    tokenizer = Tokenizer.from_str(definition())
    texts = pd.read_parquet(f"{small_data}/documents.parquet").set_index("doc_id").text
    tokens = {
        doc_id: np.uint32([*encode_without_special_tokens(tokenizer, text), 0])
        for doc_id, text in texts.items()
    }
    assert packed.length.sum() == sum(map(len, tokens.values()))
    for piece in packed.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start :][: piece.length]
        )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(token_pieces(documents(spark, []))).collect() == []
    with pytest.raises(PythonException, match="from 0 to 10"):
        pack_pieces(
            create_local_frame(spark, [(11,)], "length int"), capacity=10
        ).collect()
