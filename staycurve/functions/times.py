"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    lit,
    rint,
    unix_date,
)

DAY_US = 86_400_000_000


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(
            f"{value} has a time zone, but the source timestamps have none."
        )
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval(**duration: float) -> Column:
    """Create a fixed-length interval literal from ``timedelta`` keyword arguments."""
    return expr(f"INTERVAL '{timedelta(**duration).total_seconds():.6f}' SECOND")


def month_starts(as_of: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` month starts at or before ``as_of``, in ascending order."""
    last = as_of.year * 12 + as_of.month - 1
    return [
        datetime(month // 12, month % 12 + 1, 1)
        for month in range(last - count + 1, last + 1)
    ]


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``.

    ``timestamp_diff`` would convert via the session time zone and shift times at DST transitions.
    """
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_day(timestamp: Column) -> Column:
    """Return a timestamp's date as days since the Unix epoch."""
    return unix_date(timestamp.cast("date"))


def to_days(micros: Column | str) -> Column:
    """Convert microseconds to fractional days of 86,400 seconds."""
    return (col(micros) if isinstance(micros, str) else micros) / float(DAY_US)


def to_micros(days: Column) -> Column:
    """Convert fractional days to microseconds, rounded to the nearest integer."""
    return rint(days * float(DAY_US)).cast("bigint")


def floor_steps(duration: Column, step: Column | int) -> Column:
    """Count the whole steps in a non-negative duration using integer division."""
    return call_function("div", duration, lit(step))


def ceil_steps(duration: Column, step: int) -> Column:
    """Divide ``duration`` by ``step``, rounding up. Non-positive durations return 0."""
    return greatest(floor_steps(duration + (step - 1), step), lit(0))
