"""Tests for the toxicity and quality classifiers, including accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staycurve.llm.convnet import ConvNet, hashed_words
from staycurve.llm.cotraining import CoTrainingSettings, QualityClassifier
from staycurve.llm.labelled import SampleLimit, binary_labels, labelled_sample
from staycurve.llm.learning import platt_scaling, sigmoid
from staycurve.llm.queries import quality_scores, toxicity_scores
from staycurve.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityClassifier,
    calibrate_thresholds,
)
from staycurve.runtime import create_local_frame
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_pandas

LABELS_SCHEMA = "doc_id bigint, label int"


def held_out(scores, data_dir):
    expected = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id]
    assert scores.held_out.tolist() == expected and scores.score.between(0, 1).all()
    return scores[scores.held_out].merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


def test_toxicity_f1_on_held_out_documents(spark, medium_data):
    holdout = held_out(
        to_sorted_pandas(toxicity_scores(spark, medium_data)), medium_data
    )
    assert (
        holdout.predicted == (holdout.score >= 0.3)
    ).all() and holdout.threshold.nunique() > 1
    for predictions in (holdout.predicted, holdout.flagged):
        assert (
            2
            * (predictions * holdout.toxic).sum()
            / (predictions.sum() + holdout.toxic.sum())
            >= 0.88
        )


def test_scores_ignore_held_out_labels_and_metadata(spark, tiny_data, tmp_path):
    before = to_sorted_pandas(toxicity_scores(spark, tiny_data), "doc_id")
    labels = pd.read_parquet(f"{tiny_data}/labels.parquet")
    labels["toxic"] ^= labels.doc_id.isin(before.doc_id[before.held_out])
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{tiny_data}/documents.parquet")
    docs.assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    after = to_sorted_pandas(toxicity_scores(spark, str(tmp_path)), "doc_id")
    np.testing.assert_allclose(after.score, before.score, atol=1e-6)


def test_convnet_learns_word_order_at_any_position_without_crossing_documents():
    labels, texts = np.arange(900) % 2, []
    for seed, label in enumerate(labels):
        words = make_prose(seed, 25).split()
        words.insert(
            random.Random(seed).randrange(25), "get lost" if label else "lost get"
        )
        texts.append(" ".join(words))
    hashes, counts = hashed_words(pa.array(texts[:700]))
    network = ConvNet.fit(np.split(hashes, counts.cumsum()[:-1]), labels[:700])
    assert (
        np.mean((network.scores(pa.array(texts[700:])) > 0.5) == labels[700:]) >= 0.95
    )

    batch = ["", "get lost", "get", "lost", f"{make_prose(0, 30_000)} get lost"]
    individual_scores = [network.scores(pa.array([text]))[0] for text in batch]
    np.testing.assert_allclose(
        network.scores(pa.array(batch)), individual_scores, atol=1e-6
    )
    assert individual_scores[-1] > 0.5


def test_thresholds_are_calibrated_per_language(spark):
    rows = [("en", 0.095, 0), ("en", 0.205, 1), (None, 0.695, 0), (None, 0.905, 1)] * 10
    scored = create_local_frame(
        spark, [*rows, ("de", 0.5, 1)], "lang string, score double, label int"
    )
    assert_rows_equal(
        calibrate_thresholds(scored), [("en", 0.15, 1.0), (None, 0.8, 1.0)]
    )


def test_quality_accuracy_on_held_out_documents(spark, small_data):
    holdout = held_out(to_sorted_pandas(quality_scores(spark, small_data)), small_data)
    assert (holdout.kept == (holdout.quality == 1)).mean() >= 0.97


def test_cotraining_detects_unlabelled_spam_through_pseudo_labels(spark):
    def make_spam(seed, words):
        return "\n".join(random.Random(seed).choices(words, k=90))

    # Unlabelled "farm" pages have the same layout as the labelled spam but a disjoint vocabulary.
    rows = [(n, make_prose(n, 90), "en", "news") for n in range(200)]
    rows += [
        (n, make_spam(n, ["winner7", "casino7", "profit7"]), "en", "farm")
        for n in range(200, 240)
    ]
    rows += [
        (n, make_spam(n, ["7offers", "7tricks", "7prizes"]), "en", "farm")
        for n in range(240, 300)
    ]
    docs = documents(spark, rows)
    labels = create_local_frame(
        spark, [(n, int(n < 200)) for n in range(120, 240)], LABELS_SCHEMA
    )
    baseline, cotrained = (
        QualityClassifier.fit(docs, labels, CoTrainingSettings(rounds))
        for rounds in (0, 2)
    )
    before, after = (
        to_sorted_pandas(m.transform(docs), "doc_id").content_score
        for m in (baseline, cotrained)
    )
    assert min(cotrained.n_lessons.values()) > 0 and (after[:200] > 0.5).all()
    assert after[240:].mean() < 0.5 < before[240:].mean()


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_scores_all_edge_case_rows(spark, classifier):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_prose(0, 100_000)])
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], (None, "one", None, None)])
    )
    label_rows = [(0, 1), (1, 0), (3, 0), (3, 1), (4, None), (None, 1), (5, 7)]
    labels = create_local_frame(spark, label_rows, LABELS_SCHEMA)
    scored = to_sorted_pandas(
        classifier.fit(docs, binary_labels(labels, "label")).transform(docs), "doc_id"
    )
    assert len(scored) == len(rows) + 2 and scored.score.between(0, 1).all()
    assert scored.score[0] == pytest.approx(scored.score[1]) and set(scored.row) == {
        "extra"
    }
    assert np.ptp(scored.score[scored.text == "one"]) < 1e-6


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_handles_empty_training_set(spark, classifier):
    model = classifier.fit(
        documents(spark, []), create_local_frame(spark, [], LABELS_SCHEMA)
    )
    assert model.transform(documents(spark, [])).collect() == []
    row = model.transform(documents(spark, [(1, "some text")])).first()
    assert (
        row.kept if classifier is QualityClassifier else row.score < DEFAULT_THRESHOLD
    )


def test_labelled_sample_respects_row_and_size_limits(spark):
    docs = documents(
        spark, [*enumerate(["x" * 10] * 50), *[(50, "")] * 99, (51, "x" * 999)]
    )
    labels = create_local_frame(spark, [(n, 1) for n in range(60)], LABELS_SCHEMA)
    assert labelled_sample(docs, labels, SampleLimit(60, 205)).count() == 20
    assert labelled_sample(docs, labels, SampleLimit(60, 900)).count() == 50


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    np.testing.assert_allclose(
        platt_scaling(4 * logits + 2, labels), [0.25, -0.5], atol=0.04
    )
