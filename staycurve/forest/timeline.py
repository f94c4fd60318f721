"""The life table of a forest's training rows, used to partition the time axis into periods."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staycurve.functions.times import floor_steps
from staycurve.operators.life_tables import build_life_table, count_outcomes
from staycurve.operators.ordered import suffix_sum
from staycurve.runtime import materialize

# Period starts are collected to the driver, so cap their count and lengthen the periods instead.
MAX_PERIODS = 16_384


def build_timeline(subjects: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build and materialize a life table per group.

    ``event_times_left`` counts the event times at or after each duration.
    """
    is_event_time = (col("n_events") > 0).cast("int")
    life_table = build_life_table(
        count_outcomes(subjects, by), by, event_times_left=suffix_sum(is_event_time)
    )
    return materialize(life_table.frame)


def period_length(n_rows: int, target_length: int) -> int:
    """Return subjects per period: ``target_length``, or more to stay within ``MAX_PERIODS``."""
    return max(target_length, math.ceil(n_rows / MAX_PERIODS))


def period_starts(timeline: DataFrame, length: int) -> np.ndarray:
    """Return the sorted start times of periods of ``length`` subjects, keeping ties together."""
    period = floor_steps(col("n_ended"), length)
    starts = timeline.groupBy(period).agg(F.min("time_us").alias("start_us")).toArrow()
    return np.sort(starts["start_us"].to_numpy())
