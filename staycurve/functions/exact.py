"""Exact totals and variances of monetary amounts. Inputs and outputs are SQL expression strings."""

from collections.abc import Sequence
from itertools import combinations

_BILLION = 10**9


def cents(price: str) -> str:
    """A ``decimal(18,2)`` price as a whole number of cents."""
    return f"bigint({price} * 100)"


def total(amount_in_cents: str) -> str:
    """Build an aggregate expression that sums cents into a decimal amount.

    A decimal sum uses arbitrary-precision arithmetic on every row, and a single integer sum could
    overflow. Summing the billions and the remainders as separate integers avoids both problems.
    """
    billions = f"CAST(sum({amount_in_cents} DIV {_BILLION}) AS DECIMAL(19))"
    return f"(({billions} * {_BILLION} + sum({amount_in_cents} % {_BILLION})) * 0.01)"


def mean(amount_in_cents: str) -> str:
    """Build an aggregate that averages cents into an unrounded amount, or null if no values."""
    return f"try_divide(double({total(amount_in_cents)}), count({amount_in_cents}))"


def row_variance(columns: Sequence[str]) -> str:
    """Build an expression for the row-wise population variance of a few columns.

    Differences are computed in the columns' own exact type, so equal values give exactly 0.
    """
    squared_diffs = (
        f"pow({left} - {right}, 2)" for left, right in combinations(columns, 2)
    )
    return f"({' + '.join(squared_diffs)}) / {len(columns) ** 2}"
