"""Leaf statistics for a forest: exact survival curves, risk scores and row counts."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    floor,
    inline,
    lead,
    lit,
    product,
    sequence,
    when,
)

from staycurve.forest.draws import bootstrap_weights
from staycurve.forest.parcels import (
    deliver,
    unpack_ordered,
    pack_records,
    pack_ordered,
    unpack_records,
)
from staycurve.forest.timeline import period_length, period_starts
from staycurve.forest.training_set import CHUNK_ROWS, TrainingRows
from staycurve.forest.trees import ROOT, Trees
from staycurve.functions.arrays import (
    Batches,
    columns_to_numpy,
    lists_to_matrix,
    group_indices,
    rebatch,
    run_starts,
)
from staycurve.runtime import materialize, create_local_frame
from staycurve.schemas import to_ddl

# One row per leaf and event time. Values are valid until ``until_us``, or indefinitely if null.
LEAF_CURVE_COLUMNS = {
    "tree": "int",
    "leaf": "int",
    "time_us": "bigint",
    "until_us": "bigint",
    "at_risk": "bigint",
    "n_events": "bigint",
    "survival": "double",
    "cumulative_hazard": "double",
}

# In-bag rows aggregated by leaf and by event or censoring time.
_OUTCOME_DTYPE = np.dtype(
    [("leaf", "i4"), ("time_us", "i8"), ("weight", "i4"), ("events", "i4")]
)

# State that a leaf's curve carries over from other periods, with defaults for when there are none.
_CARRYOVER_DEFAULTS = {
    "later_weight": 0,
    "survival_before": 1.0,
    "hazard_before": 0.0,
    "next_event_us": -1,
}

_PERIOD_CURVE_SCHEMA = f"part int, {to_ddl(LEAF_CURVE_COLUMNS)}"

# Trees per group (``bundle``). A group shares one outcome payload and one copy of a period's
# event times.
_TREES_PER_GROUP = 5

# Each payload row includes its distinct ``times`` and the total weight of each of its leaves.
_WEIGHTED_PAYLOAD_SCHEMA = "bundle int, part int, times binary, parcel binary, leaf_id array<int>, weight array<bigint>"

# An outcome as serialized in a payload. Its key is ``leaf_id * len(times)`` plus its time index.
# Keys are delta-encoded: ``gap`` is the difference from the previous key.
_ENCODED_OUTCOME_DTYPE = np.dtype([("gap", "i8"), ("events", "i4"), ("censored", "i4")])


@dataclass(frozen=True)
class LeafOutcomes:
    """Survival statistics for each leaf, computed from the unbinned durations of its in-bag rows.

    A single leaf may hold most of the data, so the work is partitioned by tree group and time
    period, with about ``task_rows`` rows per period. With multiple periods, the rows are routed
    once and the result is reused. Everything is computed lazily.
    """

    training: TrainingRows
    trees: Trees

    def curves(self) -> DataFrame:
        """Return each leaf's Kaplan-Meier and Nelson-Aalen curves, as ``LEAF_CURVE_COLUMNS``.

        With multiple periods, a first pass computes the state carried over into each period.
        """
        width = self.trees.width
        payloads = self._by_bundle(self._parcels)
        if not len(self._edges):
            full_curves = payloads.applyInArrow(
                lambda group: _period_curves(group, pa.table({}), width),
                _PERIOD_CURVE_SCHEMA,
            )
            return full_curves.drop("part")

        def compute_curves(carryover: DataFrame) -> DataFrame:
            return payloads.cogroup(self._by_bundle(carryover)).applyInArrow(
                lambda group, state: _period_curves(group, state, width),
                _PERIOD_CURVE_SCHEMA,
            )

        full_carryover = _with_carryover(
            self._outlasting, compute_curves(self._outlasting)
        )
        return compute_curves(materialize(full_carryover)).drop("part")

    def risks(self, depths: Sequence[int]) -> np.ndarray:
        """Return leaf risks indexed by tree and node, for the trees pruned to each of ``depths``.

        Each hazard increment is weighted by the number of training event times at or after it.
        """
        edges, width = self._edges, self.trees.width

        def compute_period_risks(payloads: pa.Table, side_input: pa.Table) -> pa.Table:
            # The remaining count decreases with time, so sorting in opposite orders realigns them.
            event_times = np.sort(unpack_ordered(side_input["event_times"].drop_null()))
            n_remaining = np.sort(
                unpack_ordered(side_input["event_times_left"].drop_null())
            )[::-1]

            def sum_risk(
                starts: np.ndarray, times: np.ndarray, hazards: np.ndarray
            ) -> np.ndarray:
                return np.add.reduceat(
                    hazards * n_remaining[event_times.searchsorted(times)], starts
                )

            return _node_values(payloads, side_input, width, depths, sum_risk)

        event_times = (
            self.training.timeline.filter("n_events > 0")
            .select("time_us", "event_times_left")
            .mapInArrow(
                lambda batches: _pack_event_times(batches, edges),
                "part int, event_times binary, event_times_left binary",
            )
            .withColumn(
                "bundle",
                explode(lit(list(range(0, len(self.trees), _TREES_PER_GROUP)))),
            )
        )
        return self._by_node(compute_period_risks, event_times, F.sum, 0.0)

    def final_survival(self) -> np.ndarray:
        """Return the final Kaplan-Meier estimate by tree and node, including internal nodes."""
        width = self.trees.width
        depths = range(self.trees.width.bit_length() - 1)

        def kaplan_meier(
            starts: np.ndarray, _: np.ndarray, hazards: np.ndarray
        ) -> np.ndarray:
            return np.multiply.reduceat(1 - hazards, starts)

        def compute_period_survival(
            payloads: pa.Table, side_input: pa.Table
        ) -> pa.Table:
            return _node_values(payloads, side_input, width, depths, kaplan_meier)

        return self._by_node(compute_period_survival, None, product, 1.0)

    def _by_node(
        self,
        period_fn: Callable[[pa.Table, pa.Table], pa.Table],
        shared_df: DataFrame | None,
        combine: Callable[[str], Column],
        default: float,
    ) -> np.ndarray:
        """Aggregate per-period values into one value per node and collect them to the driver.

        ``period_fn`` receives a tree group's payloads and a side input: the union of the weights
        still at risk after the period and the group's rows from ``shared_df``.
        """
        side_input = self._outlasting
        if shared_df is not None:
            side_input = side_input.unionByName(shared_df, allowMissingColumns=True)
        left, right = map(self._by_bundle, (self._parcels, side_input))
        partials = left.cogroup(right).applyInArrow(
            period_fn, "tree int, node int, value double"
        )
        combined = (
            partials.groupBy("tree", "node")
            .agg(combine("value").alias("value"))
            .toArrow()
        )
        tree, node, value = columns_to_numpy(combined, "tree", "node", "value")
        values = np.full(self.trees.feature.shape, default)
        values[tree, node] = value
        return values

    def _by_bundle(self, df: DataFrame) -> GroupedData:
        return deliver(df, self.training.n_rows * len(self.trees), by="bundle")

    @cached_property
    def _edges(self) -> np.ndarray:
        """Start times of all periods except the first."""
        length = period_length(self.training.n_rows, self.training.settings.task_rows)
        if self.training.n_rows <= length:
            return np.empty(0, np.int64)
        return period_starts(self.training.timeline, length)[1:]

    @cached_property
    def _weighed_parcels(self) -> DataFrame:
        trees = self.trees
        edges = self._edges
        n_features = len(self.training.scaler.features)
        payloads = self.training.rows.mapInArrow(
            lambda batches: _build_outcome_payloads(batches, trees, edges, n_features),
            _WEIGHTED_PAYLOAD_SCHEMA,
        )
        return materialize(payloads) if len(edges) else payloads

    @property
    def _parcels(self) -> DataFrame:
        return self._weighed_parcels.drop("leaf_id", "weight")

    @cached_property
    def _outlasting(self) -> DataFrame:
        """Weight at risk after each period (``later_weight``), per leaf with rows in or after it."""
        if len(self._edges):
            return materialize(
                _at_risk_after_period(self._weighed_parcels, self.trees.width)
            )
        schema = "bundle int, tree int, part int, leaf int, later_weight bigint"
        return create_local_frame(self.training.rows.sparkSession, [], schema)


def node_counts(training: TrainingRows, trees: Trees) -> DataFrame:
    """Return ``n_rows`` and ``n_events`` per node, counting both in-bag and out-of-bag rows."""
    n_features = len(training.scaler.features)

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros((2, len(trees), trees.width), dtype=np.int64)
        for chunk in rebatch(batches, CHUNK_ROWS):
            values, (events,) = lists_to_matrix(
                chunk["values"], n_features
            ), columns_to_numpy(chunk, "event")
            for tree in range(len(trees)):
                leaf = trees.route(tree, values)
                totals[0, tree] += np.bincount(leaf, minlength=trees.width)
                totals[1, tree] += np.bincount(leaf[events], minlength=trees.width)
        for parent in range(trees.width // 2 - 1, 0, -1):
            totals[:, :, parent] += (
                totals[:, :, 2 * parent] + totals[:, :, 2 * parent + 1]
            )
        tree, node = np.array(np.nonzero(totals[0]), dtype=np.int32)
        yield pa.record_batch(
            [tree, node, *totals[:, tree, node]], ["tree", "node", "n", "events"]
        )

    return (
        training.rows.mapInArrow(
            count_partition, "tree int, node int, n bigint, events bigint"
        )
        .groupBy("tree", "node")
        .agg(F.sum("n").alias("n_rows"), F.sum("events").alias("n_events"))
    )


def _build_outcome_payloads(
    batches: Batches, trees: Trees, edges: np.ndarray, n_features: int
) -> Batches:
    """Yield one ``_WEIGHTED_PAYLOAD_SCHEMA`` row per training chunk, period and tree group."""
    for period, rows in _by_period(batches, edges):
        row_hashes, durations, events = columns_to_numpy(
            rows, "draw", "time_us", "event"
        )
        values = lists_to_matrix(rows["values"], n_features)
        times, time_idx = np.unique(durations, return_inverse=True)
        packed_times = pack_ordered(times)
        for group_start in range(0, len(trees), _TREES_PER_GROUP):
            tree_ids = range(
                group_start, min(group_start + _TREES_PER_GROUP, len(trees))
            )
            routed = (
                _in_bag_rows_by_leaf(trees, tree, row_hashes, values)
                for tree in tree_ids
            )
            in_bag_idx, leaf_id, weight = map(np.concatenate, zip(*routed))
            if not len(in_bag_idx):
                continue
            keys = leaf_id * len(times) + time_idx[in_bag_idx]
            starts = run_starts(leaf_id)
            yield pa.record_batch(
                {
                    "bundle": pa.array([group_start], pa.int32()),
                    "part": pa.array([period], pa.int32()),
                    "times": [packed_times],
                    "parcel": [
                        pack_records(
                            _aggregate_outcomes(keys, weight, events[in_bag_idx])
                        )
                    ],
                    "leaf_id": [leaf_id[starts].astype(np.int32)],
                    "weight": [np.add.reduceat(weight, starts, dtype=np.int64)],
                }
            )


def _by_period(batches: Batches, edges: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Split each chunk by period and yield (period, rows), with the rows sorted by time."""
    for chunk in rebatch(batches, CHUNK_ROWS):
        ordered = chunk.sort_by("time_us")
        for period, idx in group_indices(
            edges.searchsorted(ordered["time_us"].to_numpy(), "right")
        ):
            yield period, ordered.slice(idx[0], len(idx))


def _in_bag_rows_by_leaf(
    trees: Trees, tree: int, row_hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, leaf ids and weights of a tree's in-bag rows, sorted by leaf and index."""
    weights = bootstrap_weights(row_hashes, tree)
    in_bag_idx = np.flatnonzero(weights)
    leaf = trees.route(tree, values, in_bag_idx)
    order = np.argsort(leaf.astype(trees.node_type), kind="stable")
    return (
        in_bag_idx[order],
        tree * trees.width + leaf[order],
        weights[in_bag_idx[order]],
    )


def _aggregate_outcomes(
    keys: np.ndarray, weight: np.ndarray, event: np.ndarray
) -> np.ndarray:
    """Aggregate in-bag rows by leaf and time before the shuffle, so tied times are not hot keys."""
    starts = run_starts(keys)
    outcomes = np.empty(len(starts), _ENCODED_OUTCOME_DTYPE)
    outcomes["gap"] = np.diff(keys[starts], prepend=0)
    outcomes["events"] = np.add.reduceat(weight * event, starts, dtype=np.int32)
    outcomes["censored"] = np.add.reduceat(weight * ~event, starts, dtype=np.int32)
    return outcomes


def _pack_event_times(batches: Batches, edges: np.ndarray) -> Batches:
    for period, rows in _by_period(batches, edges):
        times, n_remaining = map(
            pack_ordered, columns_to_numpy(rows, "time_us", "event_times_left")
        )
        columns = [pa.array([period], pa.int32()), [times], [n_remaining]]
        yield pa.record_batch(columns, ["part", "event_times", "event_times_left"])


def _at_risk_after_period(payloads: DataFrame, width: int) -> DataFrame:
    """Compute the weight still at risk in each leaf after each period.

    Includes periods in which the leaf has only later rows, because its ancestors need that weight.
    """
    latest_first = Window.partitionBy("tree", "leaf").orderBy(desc("ending"))
    at_risk = F.sum("weight").over(latest_first)
    first_period = lead("ending", default=-1).over(latest_first) + 1
    exited = when(col("part") == col("ending"), col("weight")).otherwise(0)
    leaf_id = col("leaf_id")
    return (
        payloads.select("bundle", "part", inline(arrays_zip("leaf_id", "weight")))
        .withColumns(
            {"tree": floor(leaf_id / width).cast("int"), "leaf": leaf_id % width}
        )
        .groupBy("bundle", "tree", "leaf", col("part").alias("ending"))
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"reaching": at_risk, "since": first_period})
        .withColumn("part", explode(sequence("since", "ending")))
        .select(
            "bundle",
            "tree",
            "part",
            "leaf",
            (col("reaching") - exited).alias("later_weight"),
        )
    )


def _with_carryover(at_risk_df: DataFrame, partial_curves: DataFrame) -> DataFrame:
    """Add each period's carryover columns, derived from curves that restart in every period."""
    join_keys = ["tree", "part", "leaf"]
    period_stats = partial_curves.groupBy(*join_keys).agg(
        F.min("survival").alias("kept"),
        F.max("cumulative_hazard").alias("hazard"),
        F.min("time_us").alias("first_event_us"),
    )
    window = Window.partitionBy("tree", "leaf").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_periods = window.orderBy("part")
    later_periods = window.orderBy(desc("part"))
    return at_risk_df.join(period_stats, join_keys).select(
        *at_risk_df.columns,
        product("kept").over(earlier_periods).alias("survival_before"),
        F.sum("hazard").over(earlier_periods).alias("hazard_before"),
        F.min("first_event_us").over(later_periods).alias("next_event_us"),
    )


def _event_steps(
    outcomes: np.ndarray, leaf_to_node: np.ndarray, later_weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the node, time, at-risk weight and event count of each survival curve step.

    ``outcomes`` must be sorted by time. Each leaf is rolled up into its node in ``leaf_to_node``.
    The steps are ordered by node, then by time.
    """
    nodes = leaf_to_node[outcomes["leaf"]]
    order = np.argsort(nodes, kind="stable")
    nodes = nodes[order]
    outcomes = outcomes.take(order)
    starts = run_starts(nodes, outcomes["time_us"])
    n_events = np.add.reduceat(outcomes["events"], starts, dtype=np.int64)
    starts = starts[n_events > 0]
    n_events = n_events[n_events > 0]
    node = nodes[starts].astype(np.int32)
    node_later_weight = np.zeros_like(later_weight)
    np.add.at(node_later_weight, leaf_to_node, later_weight)

    cum_weight = np.r_[0, outcomes["weight"].cumsum(dtype=np.int64)]
    node_end = np.bincount(nodes, minlength=len(leaf_to_node)).cumsum()[node]
    at_risk = cum_weight[node_end] - cum_weight[starts] + node_later_weight[node]
    return node, outcomes["time_us"][starts], at_risk, n_events


def _iter_outcomes_by_tree(
    payloads: pa.Table, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Decode a tree group's payloads and yield each tree with its outcomes sorted by time."""
    chunks_by_tree = defaultdict(list)
    for packed_times, payload in zip(payloads["times"], payloads["parcel"]):
        times = unpack_ordered([packed_times])
        encoded = unpack_records([payload], _ENCODED_OUTCOME_DTYPE)
        leaf_id, time_idx = np.divmod(encoded["gap"].cumsum(), len(times))
        outcomes = np.empty(len(encoded), _OUTCOME_DTYPE)
        tree_ids, outcomes["leaf"] = np.divmod(leaf_id, width)
        outcomes["time_us"], outcomes["events"] = times[time_idx], encoded["events"]
        outcomes["weight"] = encoded["events"] + encoded["censored"]
        for tree, idx in group_indices(tree_ids):
            chunks_by_tree[tree].append(outcomes.take(idx))
    for tree in sorted(chunks_by_tree):
        outcomes = np.concatenate(chunks_by_tree.pop(tree))
        yield tree, outcomes.take(np.argsort(outcomes["time_us"]))


def _ancestors_at_depth(width: int, depth: int) -> np.ndarray:
    """Map each node to its ancestor at ``depth``, or to itself if it is no deeper than that."""
    nodes = [node >> max(node.bit_length() - 1 - depth, 0) for node in range(width)]
    return np.array(nodes, np.min_scalar_type(width))


def _node_values(
    payloads: pa.Table,
    side_input: pa.Table,
    width: int,
    depths: Sequence[int],
    reduce_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Table:
    """Compute a period's value for each node that has events in it and is a leaf at any of ``depths``.

    ``reduce_fn`` receives the start offset of each node's steps, and the steps' times and hazards.
    """
    ancestor_maps = [_ancestors_at_depth(width, depth) for depth in depths]
    tables = []
    for tree, outcomes in _iter_outcomes_by_tree(payloads, width):
        carryover = _filter_by_tree(side_input, tree)
        later_weight = _index_by_leaf(carryover, "later_weight", 0, width)
        values = np.full(width, np.nan)
        for leaf_to_node in ancestor_maps:
            node, times, at_risk, n_events = _event_steps(
                outcomes, leaf_to_node, later_weight
            )
            starts = run_starts(node)
            values[node[starts]] = reduce_fn(starts, times, n_events / at_risk)
        node = np.flatnonzero(~np.isnan(values)).astype(np.int32)
        columns = [np.full_like(node, tree), node, values[node]]
        tables.append(pa.table(columns, ["tree", "node", "value"]))
    return pa.concat_tables(tables) if tables else pa.table({})


def _period_curves(payloads: pa.Table, carryover: pa.Table, width: int) -> pa.Table:
    """Compute the leaf curves for one tree group and period."""
    if not len(payloads):
        return pa.table({})
    curves = pa.concat_tables(
        _tree_curves(tree, outcomes, _filter_by_tree(carryover, tree), width)
        for tree, outcomes in _iter_outcomes_by_tree(payloads, width)
    )
    return curves.add_column(0, "part", pa.repeat(payloads["part"][0], len(curves)))


def _tree_curves(
    tree: int, outcomes: np.ndarray, carryover: pa.Table, width: int
) -> pa.Table:
    later_weight, *curve_state = (
        _index_by_leaf(carryover, name, default, width)
        for name, default in _CARRYOVER_DEFAULTS.items()
    )
    leaves = np.arange(width, dtype=np.min_scalar_type(width))
    leaf, times, at_risk, n_events = _event_steps(outcomes, leaves, later_weight)
    survival_before, hazard_before, next_event_us = (
        values[leaf] for values in curve_state
    )
    hazards = np.split(n_events / at_risk, run_starts(leaf)[1:])
    until_us = np.where(
        np.diff(leaf, append=-1) == 0, np.roll(times, -1), next_event_us
    )
    columns = [
        np.full_like(leaf, tree),
        leaf,
        times,
        pa.array(until_us, mask=until_us < 0),
        at_risk,
        n_events,
        survival_before
        * np.concatenate([(1 - hazard).cumprod() for hazard in hazards]),
        hazard_before + np.concatenate([hazard.cumsum() for hazard in hazards]),
    ]
    return pa.table(columns, list(LEAF_CURVE_COLUMNS))


def _filter_by_tree(table: pa.Table, tree: int) -> pa.Table:
    return table.filter(pc.equal(table["tree"], tree)) if len(table) else table


def _index_by_leaf(
    carryover: pa.Table, column: str, default: float, width: int
) -> np.ndarray:
    values = np.full(width, default)
    if column in carryover.column_names:
        values[carryover["leaf"].to_numpy()] = (
            carryover[column].fill_null(default).to_numpy()
        )
    return values
