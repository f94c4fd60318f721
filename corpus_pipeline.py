"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the documents output by the previous stage, and the source
table directory. Every stage except the last returns a DataFrame of documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from staycurve.llm.cotraining import QualityClassifier
from staycurve.llm.credentials import redact_secrets
from staycurve.llm.jaccard import drop_near_duplicates
from staycurve.llm.labelled import binary_labels
from staycurve.llm.mixing import mix_sources
from staycurve.llm.packing import pack_pieces
from staycurve.llm.tables import TABLES, read_documents, read_table
from staycurve.llm.tokens import token_count, token_pieces
from staycurve.sources.folders import resolve_output_folder

DOCUMENT_COLUMNS = list(TABLES["documents"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier co-trained on the quality labels."""
    labels = binary_labels(read_table(spark, sf_dir, "labels"), "quality")
    scored = QualityClassifier.fit(docs, labels).transform(docs)
    return scored.filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``."""
    redacted = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice has two rows."""
    return mix_sources(docs, token_count(spark, col("text"))).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_pieces(token_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", mask_secrets),
    ("source_mixing", even_out_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each result is written to the Parquet table ``<output_dir>/<stage>`` and read back for the next
    stage. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    folder = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
