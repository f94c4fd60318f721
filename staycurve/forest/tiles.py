"""Tiled prediction for leaf curves that are too large to fit in a single task.

The time axis is partitioned into *periods*, each with a bounded number of curve steps, and the
rows that query a period are partitioned into *shards* of bounded size. A cogroup pairs one period's
steps with one shard's rows to form a *tile*. Nothing that grows with the data is broadcast or
collected, and heavily queried periods get more shards. Each row traverses the trees once, and only
its leaf assignments are needed in each period. A tile keeps its steps compressed and decompresses
them one tree at a time.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from staycurve.forest.model import SurvivalForest, evaluate_leaf_survival
from staycurve.forest.parcels import PAYLOAD_SCHEMA, build_payload_batch, unpack_records
from staycurve.forest.timeline import period_length, period_starts
from staycurve.forest.trees import Trees
from staycurve.functions.arrays import (
    Batches,
    accumulate_rows,
    chunks,
    columns_to_numpy,
    matrix_to_lists,
    group_indices,
    unpack,
)
from staycurve.operators.grids import TimeGrid
from staycurve.runtime import materialize, create_local_frame, choose_task_count
from staycurve.schemas import KEY

# Per-tile limits on the number of predictions (rows x time points) and input rows.
TILE_VALUES = 2**23
TILE_ROWS = 200_000

# Approximate number of predictions a tile computes at a time.
SLICE_VALUES = 2**21

# Training subjects per period. Each can add a step to one leaf of every tree.
SUBJECTS_PER_PERIOD = 16_384

_STEP_DTYPE = np.dtype(
    [("leaf_id", np.int32), ("time_us", np.int64), ("survival", np.float64)]
)

# Sentinel leaf id and tree index for the query times, which are shuffled along with the steps.
_QUERY_MARKER = -1


def predict_points(
    model: SurvivalForest, rows: DataFrame, grid: TimeGrid | None = None, key: str = KEY
) -> DataFrame:
    """Return one row per input row and time, replacing features with ``time_us`` and ``survival``.

    Times come from ``grid``, which can be any length, or default to all distinct training durations.
    """

    def append_predictions(
        shard: pa.Table, times: np.ndarray, survival: np.ndarray
    ) -> pa.Table:
        with_times = shard.append_column(
            "time_us", matrix_to_lists(np.broadcast_to(times, survival.shape))
        )
        return with_times.append_column("survival", matrix_to_lists(survival))

    passthrough_df = rows.drop(*model.scaler.features)
    schema = _extend_schema(
        passthrough_df, "time_us array<bigint>, survival array<double>"
    )
    curves = map_curves(model, rows, grid, append_predictions, schema, key)
    return curves.select(
        *passthrough_df.columns, inline(arrays_zip("time_us", "survival"))
    )


def predict_curves(
    model: SurvivalForest, rows: DataFrame, grid: TimeGrid, key: str = KEY
) -> DataFrame:
    """Replace each row's features with a predicted ``survival`` array. ``key`` must be unique."""

    def append_segment(
        shard: pa.Table, times: np.ndarray, survival: np.ndarray
    ) -> pa.Table:
        with_start = shard.append_column("_start_us", pa.repeat(times[0], len(shard)))
        return with_start.append_column("survival", matrix_to_lists(survival))

    passthrough_df = rows.drop(*model.scaler.features)
    schema = _extend_schema(passthrough_df, "_start_us bigint, survival array<double>")
    segments = map_curves(model, rows, grid, append_segment, schema, key)
    if grid.size <= _grid_period_length(model, grid):
        return segments.drop("_start_us")
    sorted_segments = sort_array(collect_list(struct("_start_us", "survival")))
    return segments.groupBy(passthrough_df.columns).agg(
        flatten(sorted_segments["survival"]).alias("survival")
    )


def map_curves(
    model: SurvivalForest,
    rows: DataFrame,
    grid: TimeGrid | None,
    summarize: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: StructType | str,
    key: str = KEY,
    *,
    sums_rows: bool = False,
) -> DataFrame:
    """Call ``summarize`` with the rows, times and predicted survival of each slice of a tile.

    Set ``sums_rows`` if it aggregates over rows. Tiles then retain no predictions and can hold more
    rows, so the steps are replicated to fewer tiles.
    """
    spark, trees = rows.sparkSession, model.trees
    if grid is None:
        (starts, length), times = _timeline_periods(model), model.durations
    else:
        # Encode times as grid indices, which compress much better than microseconds.
        length = _grid_period_length(model, grid)
        starts = np.arange(0, grid.size, length)
        times = spark.range(0, grid.size, numPartitions=1).toDF("time_us")
    query_times = times.select(
        lit(_QUERY_MARKER), "time_us", col("time_us") + 1, lit(1.0)
    )

    def evaluate(shard: pa.Table, payloads: pa.Table) -> pa.Table:
        tile_times = np.sort(_get_tree_steps(payloads, _QUERY_MARKER)["time_us"])
        times_us = (
            tile_times if grid is None else grid.start_us + grid.step_us * tile_times
        )

        def evaluate_slice(chunk: pa.Table) -> pa.Table:
            survival = _predict_on_grid(trees, chunk["_leaves"], payloads, tile_times)
            return summarize(chunk.drop_columns("_leaves"), times_us, survival)

        row_slices = chunks(
            max(len(shard), 1), 1 + SLICE_VALUES // max(len(tile_times), 1)
        )
        return pa.concat_tables(
            evaluate_slice(shard[row_slice]) for row_slice in row_slices
        )

    max_tile_rows = (
        TILE_ROWS if sums_rows else min(TILE_ROWS, max(TILE_VALUES // length, 1))
    )
    n_rows = rows.count()
    n_shards = choose_task_count(
        spark, n_rows, fewest=1_500 * max(len(starts), 1), most=max_tile_rows
    )
    tiling = _Tiling(
        starts, dict.fromkeys(range(len(starts) if n_rows else 0), n_shards), key
    )
    routed_df = rows.withColumn("_leaves", model.leaves()).drop(*model.scaler.features)
    steps = model.steps(grid)
    if grid is None and n_rows * len(trees) < trees.is_leaf.sum():
        routed_df = materialize(routed_df)
        steps = steps.join(
            broadcast(_reached_leaves(routed_df, trees)), "leaf_id", "left_semi"
        )
    query_df = routed_df.withColumn(
        "_period", explode(sequence(lit(0), lit(len(starts) - 1)))
    )
    return tiling.run(query_df, steps.union(query_times), trees.width, evaluate, schema)


def predict_at_own_times(
    model: SurvivalForest, rows: DataFrame, key: str = KEY
) -> DataFrame:
    """Add a ``survival`` column with the prediction at each row's exact ``time_us``."""
    trees, (starts, _) = model.trees, _timeline_periods(model)

    def assign_period(times: pa.Array) -> pa.Array:
        return pa.array(starts[1:].searchsorted(times.to_numpy(), "right"), pa.int32())

    def evaluate(shard: pa.Table, payloads: pa.Table) -> pa.Table:
        survival = _predict_at_row_times(
            trees, shard["_leaves"], payloads, shard["time_us"].to_numpy()
        )
        return shard.drop_columns("_leaves").append_column(
            "survival", pa.array(survival)
        )

    query_df = materialize(
        rows.withColumn("_period", arrow_udf(assign_period, "int")("time_us"))
    )
    row_counts = query_df.groupBy("_period").count().collect()
    tiling = _Tiling(
        starts,
        {period: math.ceil(n_rows / TILE_ROWS) for period, n_rows in row_counts},
        key,
    )
    routed_df = query_df.withColumn("_leaves", model.leaves())
    schema = _extend_schema(rows, "survival double")
    return tiling.run(routed_df, model.steps(), trees.width, evaluate, schema)


@dataclass(frozen=True)
class _Tiling:
    """A tile layout, defined by the period ``starts`` and each queried period's shard count."""

    starts: np.ndarray
    n_shards: dict[int, int]
    key: str

    def run(
        self,
        rows: DataFrame,
        steps: DataFrame,
        tree_width: int,
        evaluate: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``evaluate`` on each tile's rows and steps. ``rows`` needs a ``_period`` column."""
        shard_counts = list(self.n_shards.values())
        tile_offsets = np.cumsum([0, *shard_counts])
        periods = create_local_frame(
            rows.sparkSession,
            zip(self.n_shards, tile_offsets, shard_counts),
            "_period int, _first_tile int, _n_shards int",
        )
        first_tile = col("_first_tile")
        n_shards = col("_n_shards")
        shards = rows.join(broadcast(periods), "_period").select(
            (first_tile + pmod(xxhash64(self.key), n_shards))
            .cast("int")
            .alias("_tile"),
            *rows.drop("_period").columns,
        )
        step_payloads = (
            steps.mapInArrow(
                lambda batches: self._by_period(batches, tree_width), PAYLOAD_SCHEMA
            )
            .withColumnRenamed("part", "_period")
            .join(broadcast(periods), "_period")
            .withColumn(
                "_tile", explode(sequence(first_tile, first_tile + n_shards - 1))
            )
            .select("_tile", "tree", "parcel")
        )

        def process_tile(shard: pa.Table, payloads: pa.Table) -> pa.Table:
            return evaluate(shard.drop_columns("_tile"), payloads)

        left, right = (
            df.repartitionById(max(sum(shard_counts), 1), col("_tile")).groupBy("_tile")
            for df in (shards, step_payloads)
        )
        return left.cogroup(right).applyInArrow(process_tile, schema)

    def _by_period(self, batches: Batches, tree_width: int) -> Batches:
        """Pack steps by tree and period, replicating each step to every period it overlaps."""
        for batch in batches:
            steps = np.rec.fromarrays(
                columns_to_numpy(batch, *_STEP_DTYPE.names), dtype=_STEP_DTYPE
            )
            end_times = batch["until_us"].fill_null(np.iinfo(np.int64).max).to_numpy()
            first_period = self.starts[1:].searchsorted(steps["time_us"], "right")
            n_periods = (
                self.starts[1:].searchsorted(end_times, "left") - first_period + 1
            )
            step_idx = np.repeat(np.arange(len(steps)), n_periods)
            period = (
                first_period[step_idx]
                + np.arange(len(step_idx))
                - (n_periods.cumsum() - n_periods)[step_idx]
            )
            replicated = steps.take(step_idx)
            for tree, tree_rows in group_indices(replicated["leaf_id"] // tree_width):
                period_groups = group_indices(period[tree_rows])
                yield build_payload_batch(
                    tree,
                    {
                        part: replicated.take(tree_rows[idx])
                        for part, idx in period_groups
                    },
                )


def _reached_leaves(routed_df: DataFrame, trees: Trees) -> DataFrame:
    """Return each row's ``leaf_id`` in every tree, so small inputs can skip unused leaf curves."""
    tree_offsets = np.arange(len(trees)) * trees.width
    node_type = trees.node_type

    def extract_leaf_ids(batches: Batches) -> Batches:
        for batch in batches:
            leaf_ids = (
                unpack(batch["_leaves"], node_type).reshape(-1, len(tree_offsets))
                + tree_offsets
            )
            yield pa.record_batch({"leaf_id": leaf_ids.ravel().astype(np.int32)})

    return routed_df.select("_leaves").mapInArrow(extract_leaf_ids, "leaf_id int")


def _grid_period_length(model: SurvivalForest, grid: TimeGrid) -> int:
    """Return the number of grid points per period."""
    n_cores = model.timeline.sparkSession.sparkContext.defaultParallelism
    return min(max(math.ceil(grid.size / n_cores), 64), model.max_grid_size)


def _timeline_periods(model: SurvivalForest) -> tuple[np.ndarray, int]:
    """Return the training timeline's period starts and maximum number of durations per period."""
    n_cores = model.timeline.sparkSession.sparkContext.defaultParallelism
    rows_per_core = max(math.ceil(model.n_rows / n_cores), 512)
    length = period_length(model.n_rows, min(rows_per_core, SUBJECTS_PER_PERIOD))
    return period_starts(model.timeline, length), length


def _predict_on_grid(
    trees: Trees, leaves: pa.Array, payloads: pa.Table, times: np.ndarray
) -> np.ndarray:
    """Predict survival for every row at every time point."""
    total = np.zeros((len(leaves), len(times)))
    for leaf_ids, tree_steps in _iter_tree_steps(trees, leaves, payloads):
        unique_leaf_ids, leaf_idx = np.unique(leaf_ids, return_inverse=True)
        matched_steps = tree_steps[np.isin(tree_steps["leaf_id"], unique_leaf_ids)]
        accumulate_rows(
            total,
            evaluate_leaf_survival(
                *(matched_steps[name] for name in _STEP_DTYPE.names),
                unique_leaf_ids,
                times,
            ),
            leaf_idx,
        )
    return total / len(trees)


def _predict_at_row_times(
    trees: Trees, leaves: pa.Array, payloads: pa.Table, times: np.ndarray
) -> np.ndarray:
    """Predict survival for each row at its corresponding entry in ``times``."""
    unique_times, time_rank = np.unique(times, return_inverse=True)
    stride = len(unique_times) + 1
    total = np.zeros(len(leaves))
    for leaf_ids, tree_steps in _iter_tree_steps(trees, leaves, payloads):
        sorted_steps = tree_steps.take(
            np.lexsort((tree_steps["time_us"], tree_steps["leaf_id"]))
        )
        step_leaves = sorted_steps["leaf_id"].astype(np.int64)
        step_keys = step_leaves * stride + unique_times.searchsorted(
            sorted_steps["time_us"]
        )
        step_idx = step_keys.searchsorted(leaf_ids * stride + time_rank, "right")
        has_step = np.r_[_QUERY_MARKER, step_leaves][step_idx] == leaf_ids
        total += np.where(has_step, np.r_[1.0, sorted_steps["survival"]][step_idx], 1.0)
    return total / len(trees)


def _iter_tree_steps(
    trees: Trees, leaves: pa.Array, payloads: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-row leaf ids and the leaf curve steps for each tree."""
    leaf_nodes = unpack(leaves, trees.node_type).reshape(-1, len(trees))
    for tree in range(len(trees)):
        yield tree * trees.width + leaf_nodes[:, tree].astype(
            np.int64
        ), _get_tree_steps(payloads, tree)


def _get_tree_steps(payloads: pa.Table, tree: int) -> np.ndarray:
    payload_col = payloads["parcel"]
    tree_rows = np.flatnonzero(payloads["tree"].to_numpy() == tree)
    return unpack_records((payload_col[row] for row in tree_rows.tolist()), _STEP_DTYPE)


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns)])
