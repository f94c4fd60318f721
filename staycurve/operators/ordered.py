"""Running totals, products and ranks over groups of any size.

A window partitioned by cohort would put each cohort into one task. Instead, rows are
range-partitioned into *blocks* by group and sort key, and the window runs within each block. A
second window over one summary row per block and group computes the *carry*: the contribution from
the group's other blocks. Only groups that span a block boundary have a carry, so the carry table
has at most two rows per block and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    spark_partition_id,
)

from staycurve.runtime import materialize

_BLOCK_COLUMN = "_block"
_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class Scan:
    """An order-dependent column computation, split into steps that can run block by block."""

    within: Callable[[WindowSpec], Column]
    """Compute the block-local value, treating the block as the entire group."""
    summary: Callable[[Column], Column]
    """Aggregate a block into a summary value, given the ``within`` column."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute a block's carry from the ordered summaries of its group's blocks."""
    combine: Callable[[Column, Column], Column]
    """Compute the final value from the ``within`` value and the carry (null if none)."""


def exclusive_prefix_sum(value: Column) -> Scan:
    """Build a scan that sums an integer column over the preceding rows."""
    return Scan(
        within=lambda row_window: F.sum(value).over(_cumulative_window(row_window))
        - value,
        summary=lambda _: F.sum(value),
        across=lambda total, block_window: F.sum(total).over(
            _preceding_window(block_window)
        ),
        combine=_add_carry,
    )


def suffix_sum(value: Column) -> Scan:
    """Build a scan that sums an integer column over the current and following rows."""
    return Scan(
        within=lambda row_window: _sum_following(value, row_window) + value,
        summary=lambda _: F.sum(value),
        across=_sum_following,
        combine=_add_carry,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum, including the current row."""
    return _build_running_scan(value, F.sum, _add_carry)


def running_product(value: Column) -> Scan:
    """Build a scan for the cumulative product, including the current row."""
    return _build_running_scan(
        value, product, lambda own, carry: own * coalesce(carry, lit(1.0))
    )


def latest(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return _build_running_scan(
        value, lambda column: F.last(column, ignorenulls=True), coalesce
    )


def following(value: Column) -> Scan:
    """Build a ``lead`` scan for a column without nulls. The last row of each group gets null."""
    return Scan(
        within=lambda row_window: lead(value).over(row_window),
        summary=lambda _: min_by(value, _POSITION_COLUMN),
        across=lambda first, block_window: lead(first).over(block_window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame partitioned into ordered blocks that multiple scans can reuse."""

    blocks: DataFrame
    n_blocks: int
    order: Sequence[Column | str]
    by: Sequence[str]
    is_placed: bool = False
    """Whether Spark knows that each block is in its own partition."""

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> OrderedFrame:
        """Range-partition ``df``. ``order`` should be unique per group, as ties share a block."""
        blocks_df = range_partition(df, [*by, *order], _BLOCK_COLUMN)
        return cls(blocks_df, blocks_df.rdd.getNumPartitions(), order, by)

    @classmethod
    def of_ranges(
        cls,
        partitioned_df: DataFrame,
        order: Sequence[Column | str],
        by: Sequence[str] = (),
    ) -> OrderedFrame:
        """Use existing partitions as blocks, given range partitioning on ``by``, then ``order``."""
        blocks_df = _with_partition_id(partitioned_df, [*by, *order], _BLOCK_COLUMN)
        ordered = cls(blocks_df, blocks_df.rdd.getNumPartitions(), order, by)
        return (
            replace(ordered, blocks=ordered._placed(), is_placed=True)
            if ordered.n_blocks > 1
            else ordered
        )

    @property
    def frame(self) -> DataFrame:
        """The underlying DataFrame, including all scan columns added so far."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def scan(self, **scans: Scan) -> OrderedFrame:
        """Add one column per scan, named after its keyword argument."""
        row_window = Window.partitionBy(_BLOCK_COLUMN, *self.by).orderBy(*self.order)
        local_cols = {name: scan.within(row_window) for name, scan in scans.items()}
        if self.n_blocks <= 1:
            return replace(self, blocks=self.blocks.withColumns(local_cols))

        numbered_df = self.blocks.withColumns(
            local_cols | {_POSITION_COLUMN: row_number().over(row_window)}
        )
        carries_df = self._carries(numbered_df, scans)
        join_condition = [
            col(key).eqNullSafe(col(f"_carry_{key}"))
            for key in (_BLOCK_COLUMN, *self.by)
        ]
        final_cols = {
            name: scan.combine(col(name), col(f"_carry_{name}"))
            for name, scan in scans.items()
        }
        joined_df = (
            self._placed()
            .withColumns(local_cols)
            .join(broadcast(carries_df), join_condition, "left")
        )
        scanned_df = joined_df.withColumns(final_cols).drop(*carries_df.columns)
        return replace(self, blocks=scanned_df, is_placed=True)

    def _placed(self) -> DataFrame:
        """Assign one block per task. The window's hash shuffle would give some tasks several."""
        if self.is_placed:
            return self.blocks
        return self.blocks.repartitionById(self.n_blocks, col(_BLOCK_COLUMN))

    def _carries(self, numbered_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        summaries_df = numbered_df.groupBy(_BLOCK_COLUMN, *self.by).agg(
            *(scan.summary(col(name)).alias(name) for name, scan in scans.items())
        )
        block_window = Window.partitionBy(*self.by).orderBy(_BLOCK_COLUMN)
        carry_cols = {
            name: scan.across(col(name), block_window) for name, scan in scans.items()
        }
        return (
            summaries_df.withColumns(
                {**carry_cols, "_spanned": count("*").over(_whole(block_window))}
            )
            .filter(col("_spanned") > 1)
            .select(
                [col(name).alias(f"_carry_{name}") for name in summaries_df.columns]
            )
        )


def range_partition(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    n_blocks: int | None = None,
) -> DataFrame:
    """Range-partition and sort ``df``, storing the ordered partition ID in ``output_col``.

    Range boundaries are sampled, so the result is checkpointed: a recomputed partition could
    otherwise be inconsistent with earlier totals. Without ``n_blocks``, Spark sizes the partitions.
    """
    partitioned_df = df.repartitionByRange(*([n_blocks] if n_blocks else []), *order)
    return _with_partition_id(partitioned_df, order, output_col)


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a ``bigint`` column of consecutive row numbers per group, starting at 1."""
    indexed_df = (
        OrderedFrame.of(df, order, by)
        .scan(**{output_col: exclusive_prefix_sum(lit(1))})
        .frame
    )
    return indexed_df.withColumn(output_col, col(output_col) + 1)


def _with_partition_id(
    partitioned_df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    return materialize(
        partitioned_df.sortWithinPartitions(*order).withColumn(
            output_col, spark_partition_id()
        )
    )


def _build_running_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> Scan:
    # Use the exact value of the block's last row as its summary, so floating-point rounding cannot
    # break monotonicity at a block boundary.
    return Scan(
        within=lambda row_window: aggregate(value).over(_cumulative_window(row_window)),
        summary=lambda own: max_by(own, _POSITION_COLUMN),
        across=lambda last, block_window: aggregate(last).over(
            _preceding_window(block_window)
        ),
        combine=combine,
    )


def _add_carry(own: Column, carry: Column) -> Column:
    return own + coalesce(carry, lit(0))


def _sum_following(value: Column, window: WindowSpec) -> Column:
    # Spark recomputes an unbounded-following frame for every row; subtracting takes linear time.
    return F.sum(value).over(_whole(window)) - F.sum(value).over(
        _cumulative_window(window)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
