"""Exact log-rank splits on unrounded durations: best split per feature and single-tree fitting."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from staycurve.functions.arrays import columns_to_numpy, lists_to_matrix, run_starts
from staycurve.operators.binning import bin_indices_column, compute_quantile_cuts
from staycurve.operators.risk_sets import RiskSets
from staycurve.runtime import materialize, create_local_frame

N_BINS = 32
MIN_LEAF_ROWS = 3
MIN_SPLIT_ROWS = 20
MAX_DEPTH = 10

# Maximum node size, in rows, for growing the entire subtree in a single task.
TASK_ROWS = 30_000

# Relative tolerance for thresholds (values within it go left); absolute tolerance for score ties.
_SCORE_TOLERANCE = 1e-9

_NODE_SCHEMA = "node int, depth int, feature string, threshold double, n_rows bigint, n_events bigint"


@dataclass(frozen=True)
class _SplitCandidates:
    """Candidate split thresholds, ordered by feature and then by value."""

    features: Sequence[str]
    position: np.ndarray
    last_bin: np.ndarray
    threshold: np.ndarray

    def sides(self, bins: np.ndarray) -> np.ndarray:
        """Return a row-by-candidate left-child mask, plus a final all-true column for totals."""
        goes_left = bins.take(self.position, axis=1) <= self.last_bin
        return np.column_stack([goes_left, np.ones(len(bins), dtype=bool)])

    def describe(self, candidate: int | None) -> tuple[str | None, float | None]:
        """Return a candidate's feature name and threshold."""
        if candidate is None:
            return None, None
        return self.features[self.position[candidate]], float(self.threshold[candidate])


def best_splits(subjects: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's best quantile threshold, its log-rank score and the child sizes."""
    candidates, binned_df = _bin_features(subjects, features)
    risk_sets = RiskSets(binned_df, binned_df.count(), len(features), candidates.sides)
    scores = _score_splits_by_group(risk_sets).get(1, np.empty(0))
    results = []
    for feature_index, feature in enumerate(features):
        best = _select_best_split(
            np.where(candidates.position == feature_index, scores, -np.inf)
        )
        if best is None:
            results.append((feature, None, None, None, None))
        else:
            n_left, n_rows = map(int, risk_sets.members[1][[best, -1]])
            results.append(
                (*candidates.describe(best), scores[best], n_left, n_rows - n_left)
            )
    schema = (
        "feature string, threshold double, score double, n_left bigint, n_right bigint"
    )
    return create_local_frame(subjects.sparkSession, results, schema)


def grow_tree(
    subjects: DataFrame,
    features: Sequence[str],
    max_depth: int = MAX_DEPTH,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Grow a survival tree using the best split at each node. Node k has children 2k and 2k + 1.

    Nodes with more than ``task_rows`` rows are split across the cluster, one level at a time. Rows
    in the smaller nodes are then shuffled once, and each subtree is grown in a single task.
    """
    candidates, binned_df = _bin_features(subjects, features)
    n_rows, n_events = binned_df.agg(count("*"), count_if("event")).first()
    level = {1: (n_rows, n_events)}
    top_nodes, subtree_roots = [], []
    while level:
        small_nodes = [
            node for node, (size, _) in level.items() if 0 < size <= task_rows
        ]
        remaining = {
            node: counts for node, counts in level.items() if node not in small_nodes
        }
        node_sizes = {
            node: n
            for node, (n, _) in remaining.items()
            if _can_split(node, n, max_depth)
        }
        splits, level = _split_level(binned_df, node_sizes, candidates)
        top_nodes += [
            _build_node_row(node, candidates, splits.get(node), *remaining[node])
            for node in remaining
        ]
        subtree_roots += small_nodes
        if splits:
            binned_df = _assign_child_nodes(binned_df, splits, candidates)

    def build_subtree_table(group: pa.Table) -> pa.Table:
        nodes = _grow_subtree(
            group.sort_by([("time_us", "descending")]), candidates, max_depth
        )
        arrow_types = [
            pa.int32(),
            pa.int32(),
            pa.string(),
            pa.float64(),
            pa.int64(),
            pa.int64(),
        ]
        return pa.table(list(map(pa.array, zip(*nodes), arrow_types)), column_names)

    top_nodes_df = create_local_frame(subjects.sparkSession, top_nodes, _NODE_SCHEMA)
    column_names = top_nodes_df.columns
    subtrees = binned_df.filter(col("group").isin(subtree_roots))
    subtrees = subtrees.repartition(max(len(subtree_roots), 1), "group").groupBy(
        "group"
    )
    return top_nodes_df.unionByName(
        subtrees.applyInArrow(build_subtree_table, _NODE_SCHEMA)
    )


def _bin_features(
    subjects: DataFrame, features: Sequence[str]
) -> tuple[_SplitCandidates, DataFrame]:
    """Return the split candidates and the binned subjects, all assigned to the root (node 1)."""
    cuts = [
        feature_cuts.values
        for feature_cuts in compute_quantile_cuts(subjects, features, N_BINS)
    ]
    candidates = _SplitCandidates(
        features,
        position=np.repeat(np.arange(len(cuts)), [len(values) for values in cuts]),
        last_bin=np.concatenate(
            [np.arange(len(values), dtype=np.int16) for values in cuts]
        ),
        threshold=np.concatenate(cuts),
    )
    edges = [
        values + _SCORE_TOLERANCE * np.maximum(1, np.abs(values)) for values in cuts
    ]
    bin_indices = bin_indices_column(features, edges).alias("traits")
    binned_df = subjects.select(lit(1).alias("group"), "time_us", "event", bin_indices)
    return candidates, materialize(binned_df)


def _split_level(
    binned_df: DataFrame, node_sizes: dict[int, int], candidates: _SplitCandidates
) -> tuple[dict[int, int], dict[int, Sequence[int]]]:
    """Return the best split candidate per node and the row and event counts per child."""
    splits, child_counts = {}, {}
    if not node_sizes:
        return splits, child_counts
    level_df = binned_df.filter(col("group").isin(list(node_sizes)))
    risk_sets = RiskSets(
        level_df, sum(node_sizes.values()), len(candidates.features), candidates.sides
    )
    for node, scores in _score_splits_by_group(risk_sets).items():
        if (best := _select_best_split(scores)) is not None:
            counts = np.array(
                [risk_sets.members[node], risk_sets.events[node]], dtype=np.int64
            )
            splits[node] = best
            child_counts[2 * node] = counts[:, best].tolist()
            child_counts[2 * node + 1] = (counts[:, -1] - counts[:, best]).tolist()
    return splits, child_counts


def _assign_child_nodes(
    binned_df: DataFrame, splits: dict[int, int], candidates: _SplitCandidates
) -> DataFrame:
    splits_df = create_local_frame(
        binned_df.sparkSession,
        [
            (node, candidates.position[c], candidates.last_bin[c])
            for node, c in splits.items()
        ],
        "group int, position int, last_bin int",
    )
    goes_right = col("traits")[col("position")] > col("last_bin")
    child = coalesce(2 * col("group") + goes_right.cast("int"), "group")
    assigned_df = binned_df.join(broadcast(splits_df), "group", "left").withColumn(
        "group", child
    )
    return assigned_df.select(*binned_df.columns)


def _grow_subtree(
    time_desc_table: pa.Table, candidates: _SplitCandidates, max_depth: int
) -> list[tuple]:
    times, events = columns_to_numpy(time_desc_table, "time_us", "event")
    left_masks = candidates.sides(
        lists_to_matrix(time_desc_table["traits"], len(candidates.features))
    )
    stack = [(time_desc_table["group"][0].as_py(), np.arange(len(times)))]
    nodes = []
    while stack:
        node, indices = stack.pop()
        best = None
        if _can_split(node, len(indices), max_depth):
            best = _select_best_split(
                _score_sorted_splits(
                    left_masks[indices], times[indices], events[indices]
                )
            )
        nodes.append(
            _build_node_row(
                node, candidates, best, len(indices), int(events[indices].sum())
            )
        )
        if best is not None:
            goes_left = left_masks[indices, best]
            stack += [
                (2 * node, indices[goes_left]),
                (2 * node + 1, indices[~goes_left]),
            ]
    return nodes


def _score_sorted_splits(
    left_masks: np.ndarray, times: np.ndarray, events: np.ndarray
) -> np.ndarray:
    start_indices = run_starts(times)
    n_events = np.add.reduceat(events.astype(np.int64), start_indices)
    end_indices = np.r_[start_indices[1:], len(times)] - 1
    at_risk = left_masks.cumsum(axis=0, dtype=np.int32)
    moments = _moments(
        at_risk[end_indices[n_events > 0]].astype(float), n_events[n_events > 0]
    )
    return _compute_split_scores(at_risk[-1], left_masks[events].sum(axis=0), moments)


def _score_splits_by_group(risk_sets: RiskSets) -> dict[int, np.ndarray]:
    return {
        group: _compute_split_scores(
            risk_sets.members[group], risk_sets.events[group], moments
        )
        for group, moments in risk_sets.total(_moments).items()
    }


def _moments(at_risk: np.ndarray, n_events: np.ndarray) -> np.ndarray:
    """Return the expected event count of each candidate's left child, followed by the variances."""
    n_left, n_total = at_risk[:, :-1], at_risk[:, -1]
    variance_weights = (
        n_events * (n_total - n_events) / np.maximum(n_total - 1, 1) / n_total**2
    )
    return np.r_[
        (n_events / n_total) @ n_left,
        variance_weights @ (n_left * (n_total[:, None] - n_left)),
    ]


def _compute_split_scores(
    n_rows: np.ndarray, n_events: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Return the square root of each candidate's chi-square statistic, or -inf if invalid."""
    expected, variance = np.split(moments, 2)
    min_child_rows = np.minimum(n_rows[:-1], n_rows[-1] - n_rows[:-1])
    is_valid = (min_child_rows >= MIN_LEAF_ROWS) & (variance > 0)
    scores = np.full(len(variance), -np.inf)
    return np.divide(
        np.abs(n_events[:-1] - expected), np.sqrt(variance), out=scores, where=is_valid
    )


def _select_best_split(scores: np.ndarray) -> int | None:
    max_score = scores.max(initial=-np.inf)
    return (
        None
        if max_score == -np.inf
        else int(np.argmax(scores >= max_score - _SCORE_TOLERANCE))
    )


def _can_split(node: int, n_rows: int, max_depth: int) -> bool:
    return n_rows >= MIN_SPLIT_ROWS and node < 2**max_depth


def _build_node_row(
    node: int,
    candidates: _SplitCandidates,
    best: int | None,
    n_rows: int,
    n_events: int,
) -> tuple:
    return node, node.bit_length() - 1, *candidates.describe(best), n_rows, n_events
