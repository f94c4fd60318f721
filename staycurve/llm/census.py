"""Find which of each document's hashed keys also occur elsewhere in the corpus.

A corpus has about as many shingles as words, too many to shuffle as individual rows. Instead, each
*bundle* (a size-limited batch of documents) sends one binary payload of keys to each partition of
the key space. Each partition counts its keys and responds only for the shared ones. The document
text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from staycurve.functions.arrays import Batches, columns_to_numpy, run_starts
from staycurve.llm.ragged import byte_lengths, chunk_slices, release_memory
from staycurve.llm.rows import IDENTITY_COLUMNS
from staycurve.llm.words import mix64

KEYS_PER_PARTITION = 1_000_000
MAX_HOT_KEYS = 1 << 20

_BUNDLE_BYTES = 4 << 20
_PROBED_SHARE = 1 / 64
_REQUEST_DTYPE = np.dtype([("key", "<u8"), ("holder", "<u4")])
RESPONSE_DTYPE = np.dtype([("holder", "<u4"), ("token", "<i8"), ("weight", "<i4")])
"""A response record: the owner ``holder`` has ``weight`` shared keys identified by ``token``.

Keys with exactly the same owners may share a token. Keys with fewer owners get smaller tokens.
"""
_PAYLOAD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "bundle": pa.int64(),
        "is_roll": pa.bool_(),
        "parcel": pa.binary(),
    }
)


class BatchKeys(NamedTuple):
    """The keys extracted from a bundle of texts."""

    keys: np.ndarray
    holders: np.ndarray
    """The index of each key's owner (such as a text) within the bundle."""
    notes: dict[str, np.ndarray]
    """Per-text metadata columns, returned with the responses."""


@dataclass(frozen=True)
class HotKeys:
    """High-frequency keys that would cause skew if routed to a single task."""

    listed: Broadcast[tuple[np.ndarray, np.ndarray]]
    """The sorted keys and their estimated frequencies."""

    def frequency(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated frequency of each key, or 0 if it is not a hot key."""
        hot_keys, frequencies = self.listed.value
        if not len(hot_keys):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(hot_keys[:-1], keys)
        return np.where(hot_keys[indices] == keys, frequencies[indices], 0)


@dataclass(frozen=True)
class KeyCounter:
    """Counts the keys that ``keys_of`` extracts from rows of ``IDENTITY_COLUMNS`` and ``text``."""

    texts: DataFrame
    keys_of: Callable[[pa.Array], BatchKeys]
    n_parts: int
    hot: HotKeys

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key_fn: Callable[[pa.Array], BatchKeys],
        bytes_per_key: float,
    ) -> KeyCounter:
        """Choose the partition count and detect hot keys that would cause skew.

        At most ``MAX_HOT_KEYS`` hot keys are selected from a sample. They are known to be shared,
        so they need not be co-located in one partition. All other keys are counted exactly, so
        sampling does not affect which keys are reported as shared.
        """
        spark = df.sparkSession
        n_keys = (df.agg(F.sum(octet_length("text"))).first()[0] or 0) / bytes_per_key
        n_parts = max(
            math.ceil(n_keys / KEYS_PER_PARTITION),
            spark.sparkContext.defaultParallelism,
        )
        hot_keys = _hot_keys(df, key_fn, at_least=n_keys / n_parts / 64)
        return cls(df, key_fn, n_parts, hot_keys)

    def take(
        self, result_fn: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``result_fn`` to each bundle's manifest and ``RESPONSE_DTYPE`` records.

        The manifest holds the identity columns and ``notes`` of each text. Responses are sorted by
        ``(holder, token)``, with one record per pair.
        """
        key_fn = self.keys_of
        n_parts = self.n_parts
        hot_keys = self.hot

        def emit_requests(batches: Batches) -> Batches:
            bundle_ids = count(TaskContext.get().partitionId() << 32)
            for bundle_id, bundle in zip(bundle_ids, _split_batches(batches)):
                yield _build_requests(
                    bundle_id, bundle, key_fn(bundle["text"]), n_parts, hot_keys
                )

        def process_requests(messages: pa.Table) -> pa.Table:
            is_manifest = messages["is_roll"].to_numpy()
            responses = _build_responses(messages.filter(~is_manifest), hot_keys)
            release_memory()
            return pa.concat_tables(
                [messages.filter(is_manifest).cast(_PAYLOAD_SCHEMA), responses]
            )

        def process_responses(messages: pa.Table) -> pa.Table:
            is_manifest, payloads = columns_to_numpy(messages, "is_roll", "parcel")
            manifest = pa.ipc.open_stream(payloads[is_manifest][0]).read_all()
            return result_fn(
                manifest,
                _merge_responses(_unpack(payloads[~is_manifest], RESPONSE_DTYPE)),
            )

        # Sort the rows so a retried task produces the same bundles as its first attempt.
        sorted_df = self.texts.sortWithinPartitions(IDENTITY_COLUMNS)
        payload_schema = from_arrow_schema(_PAYLOAD_SCHEMA)
        requests_df = sorted_df.mapInArrow(
            emit_requests, payload_schema
        ).repartitionById(n_parts, "part")
        responses_df = requests_df.groupBy("part").applyInArrow(
            process_requests, payload_schema
        )
        return responses_df.groupBy("bundle").applyInArrow(process_responses, schema)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(byte_lengths(batch["text"]), _BUNDLE_BYTES)
        )
        release_memory()


def _hot_keys(
    df: DataFrame, key_fn: Callable[[pa.Array], BatchKeys], at_least: float
) -> HotKeys:
    def extract_keys(batches: Batches) -> Batches:
        for bundle in _split_batches(batches):
            yield pa.record_batch({"key": key_fn(bundle["text"]).keys.view(np.int64)})

    keys_df = (
        df.select("text")
        .sample(_PROBED_SHARE, seed=0)
        .mapInArrow(extract_keys, "key bigint")
    )
    frequent_df = (
        keys_df.groupBy("key")
        .count()
        .where(col("count") >= max(at_least * _PROBED_SHARE, 8))
    )
    top_keys = frequent_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).toArrow()
    keys, counts = columns_to_numpy(top_keys, "key", "count")
    order = np.argsort(keys.view(np.uint64))
    lookup = keys.view(np.uint64)[order], (counts[order] / _PROBED_SHARE).astype(
        np.int64
    )
    return HotKeys(df.sparkSession.sparkContext.broadcast(lookup))


def _build_requests(
    number: int,
    bundle: pa.RecordBatch,
    batch_keys: BatchKeys,
    n_parts: int,
    hot_keys: HotKeys,
) -> pa.RecordBatch:
    """Serialize a bundle's keys by partition, plus its manifest. Hot keys are routed by owner."""
    routing_keys = batch_keys.keys.copy()
    is_hot = hot_keys.frequency(batch_keys.keys) > 0
    routing_keys[is_hot] = _hash_owners(np.array([number]), batch_keys.holders[is_hot])
    sort_keys = np.sort(
        routing_keys >> 32 << 32 | np.arange(len(routing_keys), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    partition_ids = (sort_keys >> 32) * n_parts >> 32
    requests = np.rec.fromarrays(
        [batch_keys.keys[order], batch_keys.holders[order]], _REQUEST_DTYPE
    )

    manifest = pa.table({n: bundle[n] for n in IDENTITY_COLUMNS} | batch_keys.notes)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, manifest.schema) as writer:
        writer.write(manifest)
    rows = [
        (part, number, False, payload)
        for part, payload in _pack(requests, partition_ids)
    ]
    rows.append(
        (sum(divmod(number, 1 << 32)) % n_parts, number, True, bytes(sink.getvalue()))
    )
    return pa.record_batch(list(zip(*rows)), schema=_PAYLOAD_SCHEMA)


def _build_responses(messages: pa.Table, hot_keys: HotKeys) -> pa.Table:
    """Find the shared keys in one partition and build a response for each bundle that has any."""
    message_bundle_ids, payloads = columns_to_numpy(messages, "bundle", "parcel")
    requests = _unpack(payloads, _REQUEST_DTYPE)
    bundle_ids = np.repeat(
        message_bundle_ids, [len(p) // _REQUEST_DTYPE.itemsize for p in payloads]
    )

    order = np.argsort(requests["key"], kind="stable")
    keys = requests["key"][order]
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys))
    is_shared = (counts > 1) | (hot_keys.frequency(keys) > 0)
    order = order[np.repeat(is_shared, counts)]
    keys = keys[is_shared]
    counts = counts[is_shared]

    owner_hashes = _hash_owners(bundle_ids[order], requests["holder"][order])
    estimates = hot_keys.frequency(keys)
    signatures = np.where(
        estimates, keys, np.add.reduceat(owner_hashes, np.cumsum(counts) - counts)
    )
    log_frequencies = (16 * np.log2(np.where(estimates, estimates, counts))).astype(
        np.int64
    )
    tokens = np.zeros(len(requests), np.int64)
    tokens[order] = np.repeat(
        log_frequencies << 53 | (signatures >> 11).view(np.int64), counts
    )

    shared_idx = np.flatnonzero(tokens)
    columns = [
        requests["holder"][shared_idx],
        tokens[shared_idx],
        np.ones(len(shared_idx), np.int32),
    ]
    responses = _pack(
        np.rec.fromarrays(columns, RESPONSE_DTYPE),
        bundle_ids[shared_idx],
        _merge_responses,
    )
    rows = [
        {"bundle": bundle_id, "is_roll": False, "parcel": p}
        for bundle_id, p in responses
    ]
    return pa.Table.from_pylist(rows, _PAYLOAD_SCHEMA)


def _hash_owners(bundle_ids: np.ndarray, owners: np.ndarray) -> np.ndarray:
    return mix64(mix64(bundle_ids.view(np.uint64)) + owners.astype(np.uint64))


def _merge_responses(answers: np.ndarray) -> np.ndarray:
    """Sum the weights per ``(holder, token)`` and return the records sorted by that key."""
    answers = answers[np.lexsort((answers["token"], answers["holder"]))]
    starts = run_starts(answers["holder"], answers["token"])
    merged = answers[starts]
    merged["weight"] = np.add.reduceat(answers["weight"], starts)
    return merged


def _pack(
    records: np.ndarray,
    dest_ids: np.ndarray,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Iterator[tuple[int, bytes]]:
    """Yield one payload per run of equal destination IDs, byte-transposed to compress better."""
    starts = run_starts(dest_ids)
    for dest_id, run in zip(
        dest_ids[starts].tolist(), np.split(np.asarray(records), starts[1:])
    ):
        yield dest_id, preprocess(run).view(np.uint8).reshape(
            -1, records.itemsize
        ).T.tobytes()


def _unpack(payloads: np.ndarray, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(p, np.uint8).reshape(dtype.itemsize, -1) for p in (b"", *payloads)
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_planes, axis=1).T).view(dtype).ravel()
    )
