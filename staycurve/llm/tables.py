"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staycurve.runtime import repartition_to_cores

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, casting to its schema and dropping undeclared columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        [col(column).cast(dtype) for column, dtype in TABLES[name].items()]
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use every core."""
    return repartition_to_cores(read_table(spark, data_dir, "documents"), "doc_id")
