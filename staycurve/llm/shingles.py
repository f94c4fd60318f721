"""Compute document shingle sets, keeping only the shingles shared with other documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staycurve.functions.arrays import run_starts
from staycurve.llm.census import KeyCounter, BatchKeys
from staycurve.llm.ragged import (
    to_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    sums,
)
from staycurve.llm.rows import identity_columns
from staycurve.llm.words import Words, ngram_hashes

_BYTES_PER_WORD = 6
_SCHEMA = "id bigint, text_hash int, size bigint, digest bigint, tokens array<bigint>, weights array<int>"


def shingle_sets(texts: pa.Array, width: int) -> BatchKeys:
    """Return each text's distinct ``width``-word shingles as 64-bit hashes in ascending order.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none. The per-text metadata holds each set's ``size`` and content ``digest``.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = counts_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    doc_indices = parent_indices(counts)
    for doc_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    distinct = run_starts(doc_indices, shingles)
    shingles = shingles[distinct]
    doc_indices = doc_indices[distinct]
    sizes = np.bincount(doc_indices, minlength=len(texts))
    digests = sums(shingles, counts_to_offsets(sizes)).view(np.int64)
    return BatchKeys(shingles, doc_indices, {"size": sizes, "digest": digests})


def shared_tokens(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each row's identity columns, shingle set ``size`` and ``digest``, and shared tokens.

    Shingles unique to one document cannot contribute to an overlap and are dropped. Shingles that
    occur in exactly the same documents are merged into one token, weighted by their count. The
    overlap of two documents is therefore the total weight of their common ``tokens``, which are
    sorted rarest first. A document that shares less than ``min_percent`` of its set with all other
    documents combined gets no tokens.
    """

    def append_tokens(doc_table: pa.Table, shared_keys: np.ndarray) -> pa.Table:
        shared_weight = np.bincount(
            shared_keys["holder"], shared_keys["weight"], len(doc_table)
        )
        is_candidate = 100 * shared_weight >= min_percent * doc_table["size"].to_numpy()
        shared_keys = shared_keys[is_candidate[shared_keys["holder"]]]
        offsets = counts_to_offsets(
            np.bincount(shared_keys["holder"], minlength=len(doc_table))
        )
        doc_table = doc_table.append_column(
            "tokens", to_list_array(shared_keys["token"].copy(), offsets)
        )
        return doc_table.append_column(
            "weights", to_list_array(shared_keys["weight"].copy(), offsets)
        )

    texts = docs.select(*identity_columns(), "text")
    key_counter = KeyCounter.plan(
        texts, partial(shingle_sets, width=width), _BYTES_PER_WORD
    )
    return key_counter.take(append_tokens, _SCHEMA)
