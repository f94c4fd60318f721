"""Tests that a task's peak memory does not grow with the number of training rows it reads."""

import tracemalloc

import numpy as np
import pyarrow as pa

from staycurve.forest import growth, leaves
from staycurve.forest.settings import ForestSettings
from staycurve.forest.splitting import SplitSearch
from staycurve.forest.trees import Trees
from staycurve.functions.arrays import matrix_to_lists

N_FEATURES = 4
SINGLE_LEAF_TREE = Trees.unsplit(1, 1)
NO_EDGES = np.empty(0, np.int64)


def measure_peak_memory(process_batches, n_batches):
    row_ids = np.arange(10_000)
    values = matrix_to_lists(np.zeros((len(row_ids), N_FEATURES)))
    columns = {
        "draw": row_ids,
        "time_us": row_ids,
        "event": row_ids % 2 == 0,
        "values": values,
    }
    tracemalloc.start()
    try:
        assert sum(map(len, process_batches([pa.record_batch(columns)] * n_batches)))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_binning_peak_memory_does_not_grow_with_row_count():
    search = SplitSearch(ForestSettings(n_trees=1, max_depth=1), N_FEATURES)
    training_pass = growth._TrainingPass(
        search,
        SINGLE_LEAF_TREE,
        SINGLE_LEAF_TREE.is_leaf,
        [NO_EDGES] * N_FEATURES,
        NO_EDGES,
    )
    assert 1.2 * measure_peak_memory(
        training_pass._row_parcels, 10
    ) > measure_peak_memory(training_pass._row_parcels, 40)


def test_routing_peak_memory_does_not_grow_with_row_count():
    def route_to_leaves(batches):
        return leaves._build_outcome_payloads(
            batches, SINGLE_LEAF_TREE, NO_EDGES, N_FEATURES
        )

    assert 1.2 * measure_peak_memory(route_to_leaves, 10) > measure_peak_memory(
        route_to_leaves, 40
    )
