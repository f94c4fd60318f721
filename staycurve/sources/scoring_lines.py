"""Parse and validate the lines of CSV files submitted for scoring.

Spark's CSV reader tolerates stray quotes and accepts ``inf`` or padded numbers, so this module
validates lines against the record format using built-in functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    size,
    when,
)

from staycurve.operators.ordered import with_row_number
from staycurve.schemas import FEATURE_TABLE_SCHEMA, KEY

VALID = "valid"
REJECTED = "rejected"
SKIPPED = "skipped"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Required format of a non-empty field, by data type. The capture group is the part that is cast.
_INTEGER_PATTERN = r"(-?\d++)(?:\.0)?"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"(-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)",
    "timestamp_ntz": r"((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?)",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines with the ``scoring_lines`` schema, numbered in file path order."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_name",
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place_in_block",
    )
    numbered_df = with_row_number(
        lines, ["file_path", "file_block_start", "place_in_block"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, with a ``status`` and a ``reason`` if it is rejected.

    Empty lines and headers are skipped. The entire line is rejected if it has a stray quote, the
    wrong number of fields, no restaurant ID or a value that is invalid for its column type.
    """
    line = col("line")
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    text_exprs = [
        f"{_unquote_expr(index)} AS text_{name}"
        for index, name in enumerate(FEATURE_TABLE_SCHEMA)
    ]
    cast_exprs = [
        f"{_cast_expr(name, dtype)} AS {name}"
        for name, dtype in FEATURE_TABLE_SCHEMA.items()
    ]
    invalid_cases = [
        f"WHEN {_invalid_value_expr(name, dtype)} THEN 'invalid {name}'"
        for name, dtype in FEATURE_TABLE_SCHEMA.items()
    ]
    is_skipped = (line == "") | line.startswith(f"{KEY},")
    reason = (
        when(is_skipped, None)
        .when(~line.rlike(_RECORD_PATTERN), "stray quote")
        .when(size("fields") != len(FEATURE_TABLE_SCHEMA), "wrong number of fields")
        .when(col(f"text_{KEY}").isNull(), f"missing {KEY}")
        .otherwise(expr(f"CASE {' '.join(invalid_cases)} END"))
    )
    status = (
        when(is_skipped, SKIPPED)
        .when(col("reason").isNull(), VALID)
        .otherwise(REJECTED)
    )
    return (
        lines.withColumn("fields", _prevent_inlining(fields))
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *cast_exprs)
        .withColumn("reason", _prevent_inlining(reason))
        .select(*lines.columns, status.alias("status"), "reason", *FEATURE_TABLE_SCHEMA)
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`parse_lines` as feature rows with their ``line_id``."""
    return parsed_df.filter(col("status") == VALID).select(
        "line_id", *FEATURE_TABLE_SCHEMA
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from :func:`parse_lines` with their source and rejection reason."""
    rejected_df = parsed_df.filter(col("status") == REJECTED)
    return rejected_df.select("line_id", "file_name", "reason", "line")


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters cannot inline and re-evaluate it."""
    return explode(array(value))


def _unquote_expr(index: int) -> str:
    field = f"get(fields, {index})"
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN NOT startswith({field}, '"') THEN {field}
        ELSE replace(substr({field}, 2, length({field}) - 2), '""', '"')
    END"""


def _cast_expr(name: str, dtype: str) -> str:
    if dtype not in _TYPE_PATTERNS:
        return f"text_{name}"
    return rf"try_cast(regexp_extract(text_{name}, r'\A{_TYPE_PATTERNS[dtype]}\z', 1) AS {dtype})"


def _invalid_value_expr(name: str, dtype: str) -> str:
    cast_failed = f"text_{name} IS NOT NULL AND {name} IS NULL"
    return (
        f"{cast_failed} OR abs({name}) = double('inf')"
        if dtype == "double"
        else cast_failed
    )
