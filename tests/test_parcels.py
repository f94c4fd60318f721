"""Tests that serialized payloads are compact and round-trip without loss."""

import numpy as np

from staycurve.forest.parcels import build_payload_batch, unpack_records


def test_low_cardinality_records_compress_and_round_trip():
    rng = np.random.default_rng(0)
    records = np.zeros(5000, [("leaf", "i4"), ("time_us", "i8"), ("weight", "i4")])
    records["leaf"], records["weight"] = np.arange(5000) // 20, rng.poisson(1, 5000)
    records["time_us"] = rng.integers(2**32, size=5000)
    payloads = build_payload_batch(
        3, {0: records[:4000], 1: records[:0], 2: records[4000:]}
    )["parcel"]
    assert payloads.nbytes < records.nbytes / 3
    np.testing.assert_array_equal(unpack_records(payloads, records.dtype), records)
    assert len(unpack_records([], records.dtype)) == 0
