"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its page metadata; see
:mod:`staycurve.llm.views`. Both are first fitted on the labelled documents. In each round they
score all unlabelled documents, and each adds its most confident predictions to the other's training
set as pseudo-labels. Finally, both are calibrated on a holdout set and their log-odds are blended.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    lit,
    struct,
    xxhash64,
)

from staycurve.functions.arrays import chunks, columns_to_numpy, lists_to_matrix
from staycurve.llm.labelled import SampleLimit, labelled_sample
from staycurve.llm.learning import platt_scaling
from staycurve.llm.ragged import byte_lengths, chunk_slices
from staycurve.llm.rows import IDENTITY_COLUMNS, identity_columns, with_fields
from staycurve.llm.views import extract_views, fit_view, margins
from staycurve.llm.words import CHUNK_BYTES
from staycurve.runtime import materialize

VIEWS = ("content", "metadata")

_CALIBRATION_STRIDE = 5
_ROWS_PER_CHUNK = 500


@dataclass(frozen=True)
class CoTrainingSettings:
    """Configuration for co-training the two classifiers."""

    rounds: int = 3
    lessons_per_round: int = 500
    """Maximum pseudo-labels that each view produces per round, split by class proportion."""
    min_confidence: float = 0.95
    metadata_columns: tuple[str, ...] = ("lang", "source")
    bound: SampleLimit = SampleLimit()


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier with calibrated weights for both views."""

    weights: dict[str, np.ndarray]
    blend: list[float]
    """The coefficient of each view in the combined log-odds, followed by the intercept."""
    metadata_columns: tuple[str, ...]
    n_lessons: dict[str, int]
    """The number of pseudo-labels each view received."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: CoTrainingSettings = CoTrainingSettings(),
    ) -> QualityClassifier:
        """Fit the classifier on ``labels`` (see ``binary_labels``), where 1 means good quality.

        Training uses a labelled sample limited by ``settings.bound``, plus pseudo-labels selected
        from all unlabelled documents. With no labels, every document is accepted.
        """
        spark = docs.sparkSession
        views = _build_views_column(settings.metadata_columns).alias("views")
        views_df = materialize(docs.select("doc_id", *identity_columns(), views))
        sample = _collect_labelled_views(
            labelled_sample(views_df, labels, settings.bound, "views.content")
        )
        is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_STRIDE == 0
        base_rate = (np.count_nonzero(sample["label"]) + 1) / (len(sample) + 2)

        train_sets = dict.fromkeys(VIEWS, sample.filter(~is_holdout))
        weights = {
            view: fit_view(*columns_to_numpy(train_sets[view], view, "label"))
            for view in VIEWS
        }
        pseudo_labelled_ids = sample.select(IDENTITY_COLUMNS).slice(0, 0)
        for _ in range(settings.rounds):
            # Materialize the scores so the downstream joins do not shuffle the views.
            logits = _margins(spark, weights, col("views")).alias("margins")
            unlabelled_df = (
                materialize(views_df.select("doc_id", *IDENTITY_COLUMNS, logits))
                .join(
                    broadcast(spark.createDataFrame(pseudo_labelled_ids)),
                    IDENTITY_COLUMNS,
                    "left_anti",
                )
                .join(labels, "doc_id", "left_anti")
            )
            pseudo_labels_df = _select_pseudo_labels(
                materialize(unlabelled_df), base_rate, settings
            )
            examples = _collect_labelled_views(
                views_df.join(broadcast(pseudo_labels_df), IDENTITY_COLUMNS), "teacher"
            )
            if not len(examples):
                break
            pseudo_labelled_ids = pa.concat_tables(
                [pseudo_labelled_ids, examples.select(IDENTITY_COLUMNS)]
            )
            for view in VIEWS:
                new_rows = examples.filter(
                    columns_to_numpy(examples, "teacher")[0] != view
                )
                train_sets[view] = pa.concat_tables(
                    [train_sets[view], new_rows.drop("teacher")]
                )
                weights[view] = fit_view(
                    *columns_to_numpy(train_sets[view], view, "label")
                )

        holdout = sample.filter(is_holdout)
        calibrated_weights = {
            view: _calibrate_weights(weights[view], holdout, view) for view in VIEWS
        }
        blend_weights = _fit_blend_weights(calibrated_weights, holdout, base_rate)
        n_pseudo_labels = {
            view: len(train_sets[view]) + len(holdout) - len(sample) for view in VIEWS
        }
        return cls(
            calibrated_weights,
            blend_weights,
            settings.metadata_columns,
            n_pseudo_labels,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``content_score``, ``metadata_score``, the combined ``score``, and ``kept``.

        Scores are probabilities of good quality, and ``kept`` is true when ``score >= 0.5``. Null
        text is treated as empty, and null metadata as a regular value. No rows are dropped,
        regardless of their other columns, and no shuffle is required.
        """
        logits = _margins(
            docs.sparkSession, self.weights, _build_views_column(self.metadata_columns)
        )
        *coefs, intercept = self.blend
        combined_logit = intercept + sum(
            coef * logits[view] for view, coef in zip(VIEWS, coefs)
        )
        score_logits = {f"{view}_score": logits[view] for view in VIEWS} | {
            "score": combined_logit
        }
        fields = [
            (1 / (1 + exp(-logit))).alias(name) for name, logit in score_logits.items()
        ]
        return with_fields(docs, struct(*fields, (combined_logit >= 0).alias("kept")))


def _build_views_column(metadata_columns: tuple[str, ...]) -> Column:
    @arrow_udf("struct<content: binary, metadata: binary>")
    def build_views(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        hashes = lists_to_matrix(metadata_hashes, len(metadata_columns) + 1)
        slices = chunk_slices(byte_lengths(texts), CHUNK_BYTES)
        return pa.concat_arrays(
            [extract_views(texts[chunk], hashes[chunk]) for chunk in slices]
        )

    metadata_hashes = (xxhash64(lit(name), name) for name in metadata_columns)
    return build_views("text", array(lit(0).cast("bigint"), *metadata_hashes))


def _margins(
    spark: SparkSession, weights: dict[str, np.ndarray], views: Column
) -> Column:
    weights_bc = spark.sparkContext.broadcast(weights)

    @arrow_udf("struct<content: double, metadata: double>")
    def compute_logits(batch: pa.Array) -> pa.Array:
        logits = np.zeros((len(VIEWS), len(batch)))
        for chunk in chunks(len(batch), _ROWS_PER_CHUNK):
            for view_logits, view in zip(logits, VIEWS):
                view_logits[chunk] = margins(
                    weights_bc.value[view], batch[chunk].field(view).to_pylist()
                )
        return pa.StructArray.from_arrays(list(logits), VIEWS)

    return compute_logits(views)


def _select_pseudo_labels(
    scored_df: DataFrame, base_rate: float, settings: CoTrainingSettings
) -> DataFrame:
    """Select the highest-confidence documents for each ``teacher`` view and ``label``.

    A prediction is skipped if the other view disagrees with equal or greater confidence.
    """
    min_logit = math.log(settings.min_confidence / (1 - settings.min_confidence))
    pseudo_label_dfs = []
    for view in VIEWS:
        for label, class_prior in enumerate([1 - base_rate, base_rate]):
            logits = {name: col("margins")[name] * (2 * label - 1) for name in VIEWS}
            confident_df = scored_df.filter(
                (logits[view] >= min_logit) & (sum(logits.values()) > 0)
            )
            top_df = confident_df.orderBy(logits[view].desc(), *IDENTITY_COLUMNS)
            top_df = top_df.limit(math.ceil(class_prior * settings.lessons_per_round))
            label_cols = [lit(label).alias("label"), lit(view).alias("teacher")]
            pseudo_label_dfs.append(
                top_df.select(IDENTITY_COLUMNS).distinct().select("*", *label_cols)
            )
    return reduce(DataFrame.union, pseudo_label_dfs)


def _collect_labelled_views(df: DataFrame, *extra_cols: str) -> pa.Table:
    """Collect labelled views to the driver, deduplicated and in a deterministic order."""
    keys = [*IDENTITY_COLUMNS, *extra_cols]
    table = (
        df.select(*IDENTITY_COLUMNS, "label", "views.*", *extra_cols)
        .dropDuplicates(keys)
        .toArrow()
    )
    return pa.table(table.columns, table.column_names).sort_by(
        [(key, "ascending") for key in keys]
    )


def _calibrate_weights(weights: np.ndarray, holdout: pa.Table, view: str) -> np.ndarray:
    views, labels = columns_to_numpy(holdout, view, "label")
    slope, intercept = platt_scaling(margins(weights, views), labels)
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _fit_blend_weights(
    weights: dict[str, np.ndarray], holdout: pa.Table, base_rate: float
) -> list[float]:
    """Fit the blend on the holdout set, starting from independent views with additive log-odds."""
    half_prior = math.log(base_rate / (1 - base_rate)) / 2
    logits = np.column_stack(
        [margins(weights[view], holdout[view].to_pylist()) for view in VIEWS]
    )
    *coefs, intercept = platt_scaling(
        logits - half_prior, holdout["label"].to_numpy()
    ).tolist()
    return [*coefs, intercept - half_prior * sum(coefs)]
