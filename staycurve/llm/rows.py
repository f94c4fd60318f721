"""Document identity keys, and helpers for passing input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
IDENTITY_COLUMNS = ["id", "text_hash"]
NULL_ID = 2**63 - 1


def identity_columns() -> list[Column]:
    """Return non-null expressions for ``IDENTITY_COLUMNS``. A null ``doc_id`` sorts last."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(NULL_ID)).alias("id"),
        F.hash("text").alias("text_hash"),
    ]


def to_doc_id(id_column: Column | str) -> Column:
    """Convert an identity ``id`` back to ``doc_id``, mapping the ``NULL_ID`` sentinel to null."""
    return nullif(id_column, lit(NULL_ID))


def row_struct(df: DataFrame) -> Column:
    """Wrap all columns of ``df`` in a ``row`` struct to avoid column name collisions."""
    return F.struct(df["*"]).alias("row")


def flatten_row_struct(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_columns)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct only once per row."""
    wrapped = df.select(row_struct(df), struct.alias("added")).select("row", "added.*")
    return flatten_row_struct(wrapped, *wrapped.columns[1:])
