"""Tokenize texts and count their tokens using a ``tokenizers`` file."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from staycurve.functions.arrays import Batches
from staycurve.llm.ragged import (
    to_binary_array,
    byte_lengths,
    counts_to_offsets,
    parent_indices,
    chunk_slices,
    release_memory,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 2 << 20
_BYTES_PER_CALL = 1 << 14
_MAX_CACHE_BYTES = 16 << 20
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_PLAIN_TOKEN = re.compile(r"[\w<>|/\[\]]+", re.ASCII)


def token_count(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null or empty.

    ``tokenizer_path`` defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    tokenizer_broadcast = _broadcast_tokenizer(spark, tokenizer_path)

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_worker_encoder(tokenizer_broadcast)
        for texts in batches:
            for rows in chunk_slices(byte_lengths(texts), _CHUNK_BYTES):
                yield pa.array(np.diff(encoder.encode(texts[rows])[1]))
                release_memory()

    return count_tokens(text)


def token_pieces(
    docs: DataFrame,
    max_length: int = 2048,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only sequences longer than ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed as
    little-endian uint32). Every piece except a document's first has ``max_length`` tokens. A null
    or empty text yields one piece containing only ``eos_id``. Each row produces its own pieces,
    even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = _get_worker_encoder(tokenizer_broadcast)
        for batch in batches:
            for rows in chunk_slices(byte_lengths(batch["text"]), _CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
                release_memory()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, schema
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    With a byte-level tokenizer, no token spans a word and the whitespace or period after it, so
    splitting or concatenating texts at those boundaries preserves their ids. Other tokenizers
    bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._tokenize(texts.fill_null("").to_pylist())
        data, text_offsets = _concat_texts(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        slices = chunk_slices(byte_lengths(misses), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._work_out(misses[rows]) for rows in slices)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _work_out(self, words: pa.Array) -> pa.LargeListArray:
        """Concatenate words to tokenize them faster, then split the ids by byte offset."""
        data, offsets = _concat_texts(words)
        boundaries = offsets[~_safe_split_mask(data)[offsets]]
        ids, _ = self._tokenize(
            to_binary_array(data, boundaries).cast(pa.large_string()).to_pylist()
        )
        id_offsets = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy()


def _broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    return spark.sparkContext.broadcast(
        {"definition": file.read_text(encoding="utf-8")}
    )


def _get_worker_encoder(tokenizer_broadcast: Broadcast) -> CachingEncoder:
    """Return the encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = CachingEncoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length per token id for a plain byte-level tokenizer, otherwise ``None``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            _PLAIN_TOKEN.fullmatch(t.content) and not (t.lstrip or t.rstrip)
            for t in added_tokens
        )
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(data, np.uint8), counts_to_offsets(byte_lengths(texts))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline after non-whitespace, and each period or comma after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    current = data[3:]
    after_letter = (data[2:-1] | 0x20) - ord("a") < 26
    is_boundary[3:-1] = after_letter & ((current == ord(".")) | (current == ord(",")))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    after_non_whitespace = (
        (data[2:-1] > ord(" ")) & (data[1:-2] != 0xC2) & (data[:-3] - 0xE1 > 2)
    )
    is_boundary[3:-1] |= after_non_whitespace & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = parent_indices(piece_counts)
    piece = np.arange(len(doc_indices)) - counts_to_offsets(piece_counts)[doc_indices]
    end = (
        doc_lengths[doc_indices] - (piece_counts[doc_indices] - 1 - piece) * max_length
    )
    start = np.maximum(end - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                ids, counts_to_offsets(end - start) * ids.itemsize
            ).cast(pa.binary()),
        }
    )
