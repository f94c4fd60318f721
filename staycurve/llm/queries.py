"""Jobs that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from staycurve.llm.cotraining import QualityClassifier
from staycurve.llm.credentials import STRONG_KINDS, scan_secrets
from staycurve.llm.jaccard import jaccard_join
from staycurve.llm.labelled import binary_labels, is_held_out
from staycurve.llm.main_text import extract_main_text
from staycurve.llm.mixing import mix_sources
from staycurve.llm.neighbours import nearest_neighbours
from staycurve.llm.packing import pack_pieces
from staycurve.llm.quality_rules import apply_quality_rules
from staycurve.llm.substrings import remove_repeats
from staycurve.llm.tables import read_documents, read_table
from staycurve.llm.text_statistics import with_text_statistics, split_words
from staycurve.llm.tokens import token_count, token_pieces
from staycurve.llm.toxicity import DEFAULT_THRESHOLD, ToxicityClassifier


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_join(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds.

    Labels of ``held_out`` documents are excluded from training so they can be used for evaluation.
    """
    docs = read_documents(spark, data_dir)
    classifier = ToxicityClassifier.fit(
        docs, _training_labels(spark, data_dir, "toxic")
    )
    return classifier.transform(docs).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    statistics = with_text_statistics(read_table(spark, data_dir, "documents")).drop(
        "text"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(statistics)
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and a hash of the rest."""
    deduplicated_text = concat_ws(" ", split_words(col("text")))
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(deduplicated_text, 256).alias("kept_sha256"),
        "removed",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus with a more balanced source distribution."""
    mixture = mix_sources(
        read_documents(spark, data_dir), token_count(spark, col("text"))
    )
    return mixture.drop("text", "lang", "n_chars")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of those whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their placements and checksums."""
    pieces = token_pieces(read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's detected secrets, with counts and a hash of the high-confidence ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(entries, ",")

    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-view quality probability, and whether it is kept.

    Labels of ``held_out`` documents are excluded from training so they can be used for evaluation.
    """
    docs = read_documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        docs, _training_labels(spark, data_dir, "quality")
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    score_columns = ["score", "kept", "content_score", "metadata_score"]
    return classifier.transform(docs).select("doc_id", *score_columns, held_out)


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return binary_labels(labels.filter(~is_held_out(col("doc_id"))), label_col)
