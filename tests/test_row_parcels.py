"""Tests that bootstrap rows are serialized compactly and losslessly for subtree training tasks."""

import numpy as np
import pyarrow as pa

from staycurve.forest import growth
from staycurve.forest.draws import bootstrap_weights
from staycurve.forest.parcels import build_payload_batch, unpack_records
from staycurve.forest.settings import ForestSettings
from staycurve.forest.splitting import SplitSearch
from staycurve.forest.trees import Trees
from staycurve.functions.arrays import matrix_to_lists


def test_row_payloads_round_trip_and_compress_better_than_input_order():
    row_ids = np.arange(20_000)
    root_only_tree = Trees.unsplit(1, 1)
    search = SplitSearch(ForestSettings(n_trees=1, max_depth=1), n_features=6)
    rows = np.zeros(len(row_ids), search.row_type)
    rows["bins"] = np.random.default_rng(0).integers(32, size=rows["bins"].shape)
    rows["event"], rows["weight"] = row_ids % 2, bootstrap_weights(row_ids, 0)
    columns = {"draw": row_ids, "time_us": row_ids, "event": rows["event"] == 1}
    batch = pa.record_batch(
        columns | {"values": matrix_to_lists(rows["bins"].astype(float))}
    )

    training_pass = growth._TrainingPass(
        search,
        root_only_tree,
        root_only_tree.is_leaf,
        [np.arange(0.5, 31)] * 6,
        np.empty(0),
    )
    (payload_batch,), sampled_rows = (
        training_pass._row_parcels([batch]),
        rows[rows["weight"] > 0],
    )
    assert payload_batch.nbytes < 0.8 * build_payload_batch(0, {1: sampled_rows}).nbytes
    unpacked_rows = unpack_records(payload_batch["parcel"], search.row_type)
    assert sorted(row.tobytes() for row in unpacked_rows) == sorted(
        row.tobytes() for row in sampled_rows
    )
