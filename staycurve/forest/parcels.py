"""Serialize arrays into binary payloads and shuffle them by tree and part."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from staycurve.runtime import choose_task_count

PAYLOAD_SCHEMA = "tree int, part int, parcel binary"

# The payload header holds the record size and record count as two 32-bit integers.
_HEADER_BYTES = 8


def build_payload_batch(
    tree: int, records_by_part: dict[int, np.ndarray]
) -> pa.RecordBatch:
    """Build a ``PAYLOAD_SCHEMA`` batch for one tree, with one row per given part."""
    return pa.record_batch(
        {
            "tree": pa.array([tree] * len(records_by_part), pa.int32()),
            "part": pa.array(list(records_by_part), pa.int32()),
            "parcel": pa.array(
                [pack_records(records) for records in records_by_part.values()],
                pa.binary(),
            ),
        }
    )


def open_parcel(parcel: pa.BinaryScalar) -> np.ndarray:
    """Decompress a payload into a byte matrix with one record per row."""
    buffer = parcel.as_buffer()
    record_size, n_records = np.frombuffer(buffer[:_HEADER_BYTES], np.uint32).tolist()
    byte_planes = pa.decompress(
        buffer[_HEADER_BYTES:], record_size * n_records, "zstd", asbytes=True
    )
    return np.ascontiguousarray(
        np.frombuffer(byte_planes, np.uint8).reshape(record_size, n_records).T
    )


def unpack_records(payloads: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """Deserialize payloads into a single array of ``dtype`` records."""
    empty = np.empty((0, dtype.itemsize), np.uint8)
    return np.concatenate([empty, *map(open_parcel, payloads)]).ravel().view(dtype)


def deliver(addressed: DataFrame, n_records: int, by: str = "tree") -> GroupedData:
    """Repartition and group by ``by`` and ``part``, with a partition count based on ``n_records``.

    By default Spark sizes partitions by bytes, which underestimates the work in these payloads.
    """
    n_tasks = choose_task_count(
        addressed.sparkSession, n_records, fewest=5_000, most=4_000_000
    )
    return addressed.repartition(n_tasks, by, "part").groupBy(by, "part")


def pack_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records, since bytes at the same offset tend to be similar."""
    byte_planes = records.view(np.uint8).reshape(len(records), records.itemsize).T
    header = np.array(byte_planes.shape, np.uint32).tobytes()
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def pack_ordered(numbers: np.ndarray) -> bytes:
    """Delta-encode and pack monotonic integers, whose deltas are much smaller than their values."""
    return pack_records(np.diff(numbers.astype(np.int64), prepend=0))


def unpack_ordered(payloads: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decode and concatenate payloads produced by :func:`pack_ordered`."""
    decoded = (
        unpack_records([payload], np.dtype(np.int64)).cumsum() for payload in payloads
    )
    return np.concatenate([np.empty(0, np.int64), *decoded])
