"""Tests for text statistics against a brute-force reference and robust covariance with injected outliers."""

import re

import numpy as np
import pandas as pd
import pytest

from staycurve.llm.covariance import RobustCovariance
from staycurve.llm.quality_rules import apply_quality_rules
from staycurve.llm.queries import quality_verdicts
from staycurve.llm.text_statistics import with_text_statistics
from tests.llm.brute_force import text_counts
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_corrupted_text,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_pandas, to_spark

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_reference_without_python_udfs(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c d a b c",
        "a b 1 a b 10 a b 1",
        "<#> $ 5%",
    ]
    texts += ["a b c\x01 a b c a b c! a b c", make_prose(1, 60_000)]
    counts = with_text_statistics(documents(spark, enumerate(texts))).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        counts, [(doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)]
    )
    counts.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.usefixtures("spread_out")
def test_per_group_covariance_is_robust_to_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    # Add multivariate outliers: each feature is in its normal range, but the combination is anomalous.
    points = np.vstack([inliers, rng.normal([1.3, -1.3], 0.1, (750, 2))])
    groups = [
        pd.DataFrame(points + 9 * n, columns=["x0", "x1"]).assign(scope=n)
        for n in (0, 1)
    ]
    features = to_spark(spark, pd.concat(groups).reset_index())
    model = RobustCovariance(features, floors=[1e-3, 1e-3], support=0.6)
    for estimate in model.estimates.collect():
        cholesky = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
        np.testing.assert_allclose(
            [estimate.m0, estimate.m1], 9 * estimate.scope, atol=0.1
        )
        np.testing.assert_allclose(cholesky @ cholesky.T, covariance, atol=0.15)
    distances = to_sorted_pandas(model.with_distance(features))
    assert ((distances.distance > 25) == (distances["index"] >= len(inliers))).all()


def test_quality_rules_are_applied_per_source(spark):
    def make_listing(seed):
        return " | ".join(dict.fromkeys(make_prose(seed, 120).split()))

    accepted = [(make_prose(seed, 60 + 9 * seed), "en", None) for seed in range(90)]
    accepted += [(make_listing(seed), "en", "catalogues") for seed in range(35)]
    accepted += [
        (make_prose(1, 300), "en", "rare"),
        (make_prose(2, 300), None, None),
    ] * 2
    rejected = [(make_corrupted_text(seed, 120), "en", None) for seed in range(12)]
    rejected += [
        (make_listing(0), None, "rare"),
        *((text, "en", None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(None, *row) for row in rejected] + [(7, *row) for row in accepted]
    actual = apply_quality_rules(
        with_text_statistics(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows_equal(
        actual.select("doc_id", "kept", "x0"),
        [(r[0], r[0] == 7, "extra") for r in rows],
    )


def test_sample_documents_match_reference_counts_and_quality_labels(spark, small_data):
    docs = pd.read_parquet(f"{small_data}/documents.parquet").sort_values("doc_id")
    actual = to_sorted_pandas(quality_verdicts(spark, small_data), "doc_id")
    assert list(actual[COUNT_COLUMNS].itertuples(index=False)) == list(
        map(text_counts, docs.text)
    )
    base_failed = (actual.n_words < 50) | (2 * actual.n_repeat_words > actual.n_words)
    assert actual.base_failed.equals(base_failed) and not actual.kept[base_failed].any()
    labelled = actual[~base_failed].merge(
        pd.read_parquet(f"{small_data}/labels.parquet")
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() >= 0.99


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(with_text_statistics(documents(spark, []))).collect() == []
    )
