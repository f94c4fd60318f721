"""Exact substring deduplication using one FM-index per shard.

Searching every shard for every document would be quadratic in the corpus size, so the data is
sharded by content. Documents are split into passages (see :mod:`staycurve.llm.passages`), and each
passage is routed by its anchor, which co-locates all occurrences of a window.

1. Count the anchors and filter out passages that cannot have a match.
2. Each shard builds an FM-index of its distinct passages and queries it with them in corpus
   order. Backward search gives the matching statistic at the end of each window.
3. Matches that reach the length threshold, other than first occurrences, are emitted as intervals
   and removed from their documents.

Hashes are used only for routing. Matching compares the actual words, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, collect_list, size, struct

from staycurve.functions.arrays import (
    CACHE_BLOCK_ROWS,
    Batches,
    chunks,
    columns_to_numpy,
    run_starts,
)
from staycurve.llm.census import KeyCounter, HotKeys, BatchKeys
from staycurve.llm.fm_index import FMIndex
from staycurve.llm.passages import Passages, anchor_width
from staycurve.llm.ragged import (
    to_list_array,
    byte_lengths,
    counts_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    sums,
)
from staycurve.llm.rows import IDENTITY_COLUMNS, to_doc_id, identity_columns
from staycurve.llm.words import CHUNK_BYTES, Words
from staycurve.runtime import materialize, choose_task_count

_BYTES_PER_WORD = 6
_INTERVAL_COLUMNS = [*IDENTITY_COLUMNS, "start", "end"]
_INTERVAL_SCHEMA = "id bigint, text_hash int, start int, end int"


def remove_repeats(
    docs: DataFrame, min_words: int = 20, shard_passages: int = 30_000
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word sequence that also starts earlier.

    "Earlier" means in a document with a smaller id or at a lower offset in the same document, and
    is evaluated against the input. Returns one row per input row: ``doc_id``, ``text`` (the
    remaining text, with its whitespace preserved), ``n_words`` (before removal), ``n_removed`` and
    ``removed`` (word index ranges). Each shard gets about ``shard_passages`` passages, which
    affects performance but never the result.

    A null text stays null and has no words. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and different texts with the same id are ordered
    by hash. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    texts = docs.select(*identity_columns(), "text")
    windows_per_passage = (min_words - anchor_width(min_words) + 2) / 2
    extract_anchors = partial(_extract_anchor_keys, width=min_words)
    key_counter = KeyCounter.plan(
        texts, extract_anchors, _BYTES_PER_WORD * windows_per_passage
    )
    shared_flags = materialize(
        key_counter.take(
            _flag_shared_passages, "id bigint, text_hash int, is_shared array<boolean>"
        )
    )
    n_shared = (
        shared_flags.agg(F.sum(size(array_remove("is_shared", False)))).first()[0] or 0
    )
    n_shards = choose_task_count(
        docs.sparkSession, n_shared, shard_passages // 16 + 1, shard_passages
    )
    hot_keys = key_counter.hot

    def route_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            yield from _route_to_shards(
                batch, min_words, n_shards, hot_keys
            ).to_batches()

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shard, min_words)

    def apply_removals(batches: Batches) -> Batches:
        return map(_remove_intervals, _split_batches(batches))

    # Both joins reuse the same shuffle of the texts.
    intervals = (
        texts.join(
            shared_flags.dropDuplicates(IDENTITY_COLUMNS).hint("shuffle_hash"),
            IDENTITY_COLUMNS,
        )
        .mapInArrow(route_batches, f"{_INTERVAL_SCHEMA}, wording binary, shard int")
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, _INTERVAL_SCHEMA)
        .groupBy(IDENTITY_COLUMNS)
        .agg(collect_list(struct("start", "end")).alias("removed"))
    )
    result = texts.join(
        intervals.hint("shuffle_hash"), IDENTITY_COLUMNS, "left"
    ).mapInArrow(
        apply_removals,
        "doc_id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>",
    )
    return result.withColumn("doc_id", to_doc_id("doc_id"))


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES)
        )


def _extract_anchor_keys(texts: pa.Array, width: int) -> BatchKeys:
    """Return each passage's anchor, emitted twice if the passage can match itself."""
    passages = Passages.of(texts, width)
    passage_indices = parent_indices(1 + passages.echoes)
    counts = np.bincount(passages.texts, minlength=len(texts))
    return BatchKeys(
        passages.anchors[passage_indices], passage_indices, {"n_passages": counts}
    )


def _flag_shared_passages(roll: pa.Table, answers: np.ndarray) -> pa.Table:
    """Return the documents that have a shared anchor, with an ``is_shared`` flag per passage."""
    offsets = counts_to_offsets(roll["n_passages"].to_numpy())
    is_shared = np.zeros(offsets[-1], bool)
    is_shared[answers["holder"]] = True
    flagged = roll.select(IDENTITY_COLUMNS).append_column(
        "is_shared", to_list_array(is_shared, offsets)
    )
    return flagged.filter(sums(is_shared, offsets) > 0)


def _route_to_shards(
    docs: pa.RecordBatch, width: int, n_shards: int, hot_keys: HotKeys
) -> pa.Table:
    """Assign a shard to each shared passage in a batch of documents.

    Duplicates within the batch are emitted as intervals without text and partitioned by document,
    so a frequent passage cannot skew its shard. Passages with a hot anchor are split into windows
    that are routed individually.
    """

    def to_table(passages: Passages) -> pa.Table:
        first_word = passages.words.offsets[passages.texts]
        columns = {
            "start": (passages.starts - first_word).astype(np.int32),
            "end": (passages.ends - first_word).astype(np.int32),
            "wording": passages.wordings(),
            "shard": (passages.anchors % n_shards).astype(np.int32),
            "number": np.arange(len(first_word)),
        }
        return pa.table(
            {name: docs[name].take(passages.texts) for name in IDENTITY_COLUMNS}
            | columns
        )

    shared = Passages.of(docs["text"], width).take(
        np.flatnonzero(docs["is_shared"].flatten())
    )
    distinct, duplicates = _deduplicate_passages(to_table(shared))
    indices = distinct["number"].to_numpy()
    if (is_hot := hot_keys.frequency(shared.anchors[indices]) > 0).any():
        windows, duplicate_windows = _deduplicate_passages(
            to_table(shared.take(indices[is_hot]).single_windows())
        )
        distinct = pa.concat_tables([distinct.filter(~is_hot), windows])
        duplicates = pa.concat_tables([duplicates, duplicate_windows])
    shards = (
        duplicates["id"].to_numpy() ^ duplicates["text_hash"].to_numpy()
    ) % n_shards
    duplicates = duplicates.append_column("shard", pa.array(shards, pa.int32()))
    return pa.concat_tables(
        [distinct.drop("number"), duplicates], promote_options="default"
    )


def _deduplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each passage's first occurrence in corpus order, and the intervals of duplicates."""
    sort_keys = [*IDENTITY_COLUMNS, "start"]
    passages = passages.sort_by([(name, "ascending") for name in sort_keys])
    passages = passages.take(run_starts(*columns_to_numpy(passages, *sort_keys)))
    codes = passages["wording"].combine_chunks().dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first occurrence.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return passages.filter(is_first), _merge(
        passages.select(_INTERVAL_COLUMNS).filter(~is_first)
    )


def _merge(intervals: pa.Table) -> pa.Table:
    """Merge overlapping intervals. Starts and ends must be ascending within each document."""
    ids, hashes, starts, ends = columns_to_numpy(intervals, *_INTERVAL_COLUMNS)
    group_ids = np.cumsum(starts > np.roll(ends, 1))
    group_starts = run_starts(ids, hashes, group_ids)
    return intervals.take(group_starts).set_column(
        3, "end", pa.array(np.maximum.reduceat(ends, group_starts))
    )


def _find_repeated_intervals(shard: pa.Table, width: int) -> pa.Table:
    """Return the intervals in a shard that duplicate earlier text."""
    has_text = shard["wording"].is_valid()
    distinct, duplicates = _deduplicate_passages(shard.filter(has_text))
    intervals = [
        shard.select(_INTERVAL_COLUMNS).filter(pc.invert(has_text)),
        duplicates,
    ]
    if len(distinct):
        passage_indices, window_offsets = _repeated_windows(
            distinct["wording"].combine_chunks(), width
        )
        windows = distinct.select(IDENTITY_COLUMNS).take(passage_indices)
        starts = (
            distinct["start"].to_numpy()[passage_indices] + window_offsets
        ).astype(np.int32)
        windows = windows.append_column("start", pa.array(starts))
        intervals.append(_merge(windows.append_column("end", pa.array(starts + width))))
    return pa.concat_tables(intervals)


def _repeated_windows(
    passage_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and in-passage offset of each window equal to an earlier one."""
    words = pc.split_pattern(passage_texts, " ")
    offsets = words.offsets.to_numpy()
    word_ids = np.insert(
        words.values.dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    index = FMIndex(word_ids, depth=width)

    counts = np.diff(offsets) - width + 1
    passage_indices = parent_indices(counts)
    window_offsets = concat_ranges(np.zeros_like(counts), counts)
    last_positions = (
        offsets[passage_indices] + passage_indices + window_offsets + width - 1
    )
    is_repeat = np.zeros(len(last_positions), bool)
    was_seen = np.zeros(index.size, bool)
    for chunk in chunks(len(last_positions), CACHE_BLOCK_ROWS):
        # The query text is itself indexed, so a match requires two occurrences.
        lengths, rows = index.matching_statistics(
            word_ids, last_positions[chunk], occurrences=2
        )
        matches = np.flatnonzero(lengths == width)
        window_ids, first_indices = np.unique(rows[matches], return_index=True)
        is_repeat[chunk][matches] = True
        is_repeat[chunk][matches[first_indices]] = was_seen[window_ids]
        was_seen[window_ids] = True
    return passage_indices[is_repeat], window_offsets[is_repeat]


def _remove_intervals(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Delete the ``removed`` intervals, including their trailing whitespace, from each text."""
    words = Words.of(docs["text"])
    # Pad each text by one word position so that intervals from adjacent texts cannot merge.
    doc_offsets = words.offsets + np.arange(len(words.offsets))
    base_offsets = np.repeat(
        doc_offsets[:-1], docs["removed"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(base_offsets + endpoints.to_numpy(), minlength=doc_offsets[-1])
        for endpoints in docs["removed"].flatten().flatten()
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    offsets = np.searchsorted(boundaries[0::2], doc_offsets)
    doc_indices = parent_indices(np.diff(offsets))
    starts = boundaries[0::2] - doc_offsets[doc_indices]
    ends = boundaries[1::2] - doc_offsets[doc_indices]

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.offsets[doc_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[doc_indices] + ends],
        words.text_starts[doc_indices + 1] - 1,
    )
    segment_starts = np.insert(byte_ends, offsets[:-1], words.text_starts[:-1]).tolist()
    segment_ends = np.insert(
        byte_starts, offsets[1:], words.text_starts[1:] - 1
    ).tolist()
    segments = pa.array(
        [words.data[a:b] for a, b in zip(segment_starts, segment_ends)], pa.binary()
    )
    remaining_texts = pc.binary_join(
        to_list_array(segments, offsets + np.arange(len(offsets))), b""
    )
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": docs["id"],
            "text": pc.if_else(
                docs["text"].is_valid(), remaining_texts.view(pa.string()), None
            ),
            "n_words": words.counts,
            "n_removed": sums(ends - starts, offsets),
            "removed": to_list_array(removed, offsets),
        }
    )
