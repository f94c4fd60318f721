"""Evenly spaced time grids and overlapping follow-up ranges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from staycurve.functions.times import DAY_US, ceil_steps


@dataclass(frozen=True)
class TimeGrid:
    """A grid of times spaced ``step_us`` apart over the half-open range ``[start_us, stop_us)``."""

    start_us: int
    stop_us: int
    step_us: int = DAY_US

    def __post_init__(self) -> None:
        if self.start_us < 0 or self.step_us <= 0:
            raise ValueError("A time grid starts at 0 or later and moves forward.")

    @classmethod
    def of_days(cls, start: float, stop: float, step: float = 1) -> TimeGrid:
        """Create a grid from a start, stop and step in days."""
        return cls(round(start * DAY_US), round(stop * DAY_US), round(step * DAY_US))

    @classmethod
    def endless(cls, step_us: int) -> TimeGrid:
        """Create an effectively unbounded grid from 0, for evaluating curves to their last row."""
        return cls(0, 2**62, step_us)

    @property
    def size(self) -> int:
        """The number of grid times."""
        return len(range(self.start_us, self.stop_us, self.step_us))

    @property
    def times_us(self) -> np.ndarray:
        """The grid times in microseconds."""
        return self.start_us + self.step_us * np.arange(self.size, dtype=np.int64)

    @property
    def days(self) -> list[float]:
        """The grid times in days."""
        return (self.times_us / DAY_US).tolist()

    def within(self, other: TimeGrid) -> TimeGrid:
        """Return this grid restricted to ``[other.start_us, other.stop_us)``."""
        n_skipped = len(range(self.start_us, other.start_us, self.step_us))
        start_us = self.start_us + n_skipped * self.step_us
        return TimeGrid(start_us, min(self.stop_us, other.stop_us), self.step_us)

    def steps_between(self, start: Column, stop: Column) -> tuple[Column, Column]:
        """Return the half-open index range of the grid times in ``[start, stop)``.

        A null ``stop`` means there is no upper bound.
        """
        start_step, stop_step = (
            least(ceil_steps(time - self.start_us, self.step_us), lit(self.size))
            for time in (start, coalesce(stop, lit(self.stop_us)))
        )
        return start_step, stop_step

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the grid as a DataFrame with a ``time_us`` column."""
        time_us = col("id") * self.step_us + self.start_us
        return spark.range(0, self.size, numPartitions=1).select(
            time_us.alias("time_us")
        )


def compute_followup_overlap(
    subjects: DataFrame, arm_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the follow-up range shared by the two arms of a boolean column, per group.

    ``start_us`` is the larger of their shortest durations and ``stop_us`` the smaller of their
    longest. A group is omitted if either arm or the overlap is empty.
    """
    arm_times = [when(col(arm_column) == arm, col("time_us")) for arm in (True, False)]
    return (
        subjects.groupBy(*by)
        .agg(
            greatest(*map(F.min, arm_times)).alias("start_us"),
            least(*map(F.max, arm_times)).alias("stop_us"),
            (F.min(arm_column) != F.max(arm_column)).alias("has_both"),
        )
        .filter(col("has_both") & (col("start_us") < col("stop_us")))
        .drop("has_both")
    )


def build_followup_grid(*cohorts: DataFrame) -> TimeGrid:
    """Build a daily grid over the follow-up range shared by all the given cohorts."""
    time_ranges = [
        cohort.agg(F.min("time_us"), F.max("time_us")).first() for cohort in cohorts
    ]
    min_times, max_times = zip(*time_ranges)
    return (
        TimeGrid(0, 0)
        if None in min_times
        else TimeGrid(max(min_times), min(max_times))
    )
