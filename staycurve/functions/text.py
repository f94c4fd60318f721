"""Formatting of labels and amounts for human-readable output."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    when,
)

# Portuguese yes/no labels used in reports.
YES, NO = "Sim", "Não"


def yes_no(flag_col: str) -> Column:
    """Return ``YES`` where a 0/1 column is 1, otherwise ``NO``."""
    return when(col(flag_col) == 1, YES).otherwise(NO)


def yes_no_or_blank(flag_col: str) -> Column:
    """Like :func:`yes_no`, but return an empty string where the flag is null."""
    return when(col(flag_col).isNull(), "").otherwise(yes_no(flag_col))


def format_money(amount_col: str, prefix: str) -> Column:
    """Format an amount to two decimal places, rounding its exact binary value half to even.

    The JVM formatter does this correctly as long as a double is precise to well below a cent. Only
    larger amounts are formatted in Python.
    """

    def format_amounts(amounts: pa.Array) -> pa.Array:
        texts = pa.array(
            [f"{value:.2f}" for value in amounts.drop_null().to_pylist()], pa.string()
        )
        return pc.replace_with_mask(
            pa.nulls(len(amounts), pa.string()), amounts.is_valid(), texts
        )

    is_large = F.abs(amount_col) >= 1e12
    large_text = arrow_udf(format_amounts, "string")(when(is_large, col(amount_col)))
    return concat(lit(prefix), coalesce(large_text, format_decimal(col(amount_col), 2)))


def format_decimal(number: Column, decimal_places: int) -> Column:
    """Format a number with fixed decimal places and no thousands separator."""
    return call_function("format_number", number, lit("0." + "0" * decimal_places))
