"""Score document toxicity with a convolutional network and apply per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from staycurve.functions.arrays import columns_to_numpy
from staycurve.llm.convnet import ConvNet, hashed_words
from staycurve.llm.labelled import SampleLimit, labelled_sample
from staycurve.llm.ragged import (
    to_binary_array,
    byte_lengths,
    counts_to_offsets,
    chunk_slices,
)
from staycurve.llm.rows import flatten_row_struct, row_struct
from staycurve.llm.words import CHUNK_BYTES
from staycurve.operators.joins import broadcast_if_small
from staycurve.runtime import materialize

DEFAULT_THRESHOLD = 0.3

_STEPS = 100
_MIN_TOXIC_LABELS = 10


@dataclass(frozen=True)
class ToxicityClassifier:
    """A text-only classifier with a decision threshold for each language that has enough labels."""

    network: ConvNet
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SampleLimit(),
    ) -> ToxicityClassifier:
        """Fit the classifier on ``labels`` (see ``binary_labels``), where 1 means toxic.

        The network is trained on a sample capped by ``sample_limit``. Thresholds are calibrated on
        out-of-fold scores for all labelled documents: the ids are split into two folds, each scored
        by a network trained on the other. Each language gets the threshold with the highest F1.
        """
        fold = pmod(xxhash64("doc_id"), lit(2)).alias("half")
        sample = labelled_sample(docs.select("doc_id", "text"), labels, sample_limit)
        columns = ["doc_id", _word_hashes_column("text").alias("hashes"), "label", fold]
        sample = sample.select(columns).toArrow()
        order = pc.sort_indices(
            sample, [("doc_id", "ascending"), ("hashes", "ascending")]
        )
        buffers = (sample["hashes"][row].as_buffer() for row in order.to_pylist())
        texts = [np.frombuffer(buffer, (np.uint32, 2)) for buffer in buffers]
        targets, folds = columns_to_numpy(
            sample.drop("hashes").take(order), "label", "half"
        )

        train_indices = (np.flatnonzero(folds != held_out) for held_out in (0, 1))
        fold_models = [
            ConvNet.fit([texts[row] for row in rows], targets[rows])
            for rows in train_indices
        ]
        score = _score(docs.sparkSession, fold_models, fold).alias("score")
        scored = docs.select("doc_id", "lang", score).join(
            labels.hint("shuffle_hash"), "doc_id"
        )
        return cls(
            ConvNet.fit(texts, targets), materialize(calibrate_thresholds(scored))
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add the full-text ``score`` (0 to 1), per-language ``threshold`` and ``flagged`` columns.

        Null text is scored as empty text, and a null language is treated as a separate language.
        Languages with too few toxic labels fall back to ``DEFAULT_THRESHOLD``. Every row is
        preserved, regardless of other columns.
        """
        language_key = xxhash64("lang").alias("language")
        thresholds = broadcast_if_small(
            self.thresholds.select(language_key, "threshold")
        )
        score = _score(docs.sparkSession, [self.network], lit(0)).alias("score")
        scored = (
            docs.select(row_struct(docs), language_key, score)
            .join(thresholds, "language", "left")
            .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
            .withColumn("flagged", col("score") >= col("threshold"))
        )
        return flatten_row_struct(scored, "score", "threshold", "flagged")


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` with the highest F1 per ``lang``, given ``score`` and ``label``.

    Thresholds are searched in steps of 0.01. Ties are broken by taking the median threshold.
    """
    counts = scored.groupBy("lang", floor(col("score") * _STEPS).alias("bin")).agg(
        count("*").alias("n"), F.sum("label").alias("toxic")
    )
    is_flagged = (col("bin") >= col("step")).cast("int")
    true_positives = F.sum(is_flagged * col("toxic"))
    n_flagged = F.sum(is_flagged * col("n"))
    return (
        counts.withColumn("step", explode(sequence(lit(1), lit(_STEPS - 1))))
        .groupBy("lang", "step")
        .agg(
            F.sum("toxic").alias("toxic"),
            true_positives.alias("hits"),
            n_flagged.alias("flagged"),
        )
        .filter(col("toxic") >= _MIN_TOXIC_LABELS)
        .withColumn("f1", 2 * col("hits") / (col("flagged") + col("toxic")))
        .withColumn("best", F.max("f1").over(Window.partitionBy("lang")))
        .filter("f1 = best")
        .groupBy("lang")
        .agg(percentile_approx("step", 0.5).alias("step"), F.max("f1").alias("f1"))
        .select("lang", (col("step") / _STEPS).alias("threshold"), "f1")
    )


def _word_hashes_column(text_column: str) -> Column:
    @arrow_udf("binary")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
                hashes, counts = hashed_words(texts[rows])
                yield to_binary_array(hashes, 8 * counts_to_offsets(counts)).cast(
                    pa.binary()
                )

    return hash_words(text_column)


def _score(spark: SparkSession, networks: list[ConvNet], model_index: Column) -> Column:
    """Score each row's ``text`` with the network at ``model_index``."""
    params_broadcast = spark.sparkContext.broadcast(
        [astuple(network) for network in networks]
    )

    @arrow_udf("double")
    def score_toxicity(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        models = [ConvNet(*params) for params in params_broadcast.value]
        for texts, model_indices in batches:
            for rows in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
                assignments = model_indices[rows].to_numpy()
                scores = np.zeros(rows.stop - rows.start)
                for index in np.unique(assignments):
                    mask = assignments == index
                    scores[mask] = models[index].scores(texts[rows].filter(mask))
                yield pa.array(scores)

    return score_toxicity("text", model_index)
