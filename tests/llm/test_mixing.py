"""Tests for temperature mixing against hand-computed exponents and per-source token budgets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from staycurve.llm.mixing import MixSettings, choose_exponent, mix_sources
from staycurve.llm.queries import source_mixture
from tests.llm.made_up import documents, with_conflicting_columns
from tests.support import to_sorted_pandas

# With exponent 1/2, sources of 900 and 100 tokens get weights 3/4 and 1/4.
SIZES = np.array([900.0, 100.0])
ONE_EACH = np.ones(2)
ENTROPY_AT_HALF = 2 - 0.75 * np.log2(3)


@pytest.mark.parametrize(
    ("settings", "exponent"),
    [
        (MixSettings(target_entropy=ENTROPY_AT_HALF, max_epochs=9), 0.5),
        (MixSettings(evenness=1, max_epochs=2.5), 0.5),
        (MixSettings(evenness=1, max_epochs=5, budget_share=2), 0.5),
        (MixSettings(target_entropy=3, max_epochs=9), 0),
        (MixSettings(target_entropy=0), 1),
        (MixSettings(max_epochs=1), 1),
    ],
)
def test_exponent_meets_target_entropy_or_epoch_limit(settings, exponent):
    assert choose_exponent(SIZES, ONE_EACH, settings) == pytest.approx(
        exponent, abs=1e-9
    )


@pytest.mark.usefixtures("spread_out")
def test_sources_fill_token_budgets_evenly_regardless_of_partitioning(spark):
    rows = [
        (n, "x" * (5 + n % 11), "en", "large" if n < 990 else None) for n in range(1100)
    ]
    settings = MixSettings(
        target_entropy=ENTROPY_AT_HALF, max_epochs=3, block_tokens=80
    )
    mixtures = (
        mix_sources(documents(spark, rows, n), col("n_chars"), settings) for n in (2, 5)
    )
    sampled, repartitioned = (
        to_sorted_pandas(mixture, "position", "doc_id") for mixture in mixtures
    )
    pd.testing.assert_frame_equal(sampled, repartitioned)
    large = sampled[sampled.source.notna()]
    small = sampled[sampled.source.isna()]
    assert (
        abs(large.n_tokens.sum() - 8250) <= 8 and abs(small.n_tokens.sum() - 2750) <= 8
    )
    assert large.doc_id.is_unique and set(small.doc_id.value_counts()) == {2, 3}
    assert small.epoch.is_monotonic_increasing
    epoch0_blocks, epoch1_blocks = (
        small[small.epoch == epoch].block.tolist() for epoch in (0, 1)
    )
    assert (
        epoch0_blocks != epoch1_blocks
        and np.count_nonzero(np.diff(epoch0_blocks)) == len(set(epoch0_blocks)) - 1
    )
    prefix = sampled[:200]
    assert np.average(prefix.source.isna(), weights=prefix.n_tokens) == pytest.approx(
        0.25, abs=0.01
    )


def test_single_source_samples_null_empty_and_duplicate_rows_once_each(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "abc"),
        (3, "x" * 100_000),
        (4, "ab"),
        (4, "ab"),
        (4, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled = to_sorted_pandas(mix_sources(docs, col("n_chars")), "doc_id", "text")
    assert sampled.n_tokens.tolist() == [1, 1, 100_000, 2, 2, 1, 3] and set(
        sampled.tokens
    ) == {"extra"}
    assert mix_sources(docs.limit(0), col("n_chars")).collect() == []


def test_mixture_of_sample_documents_matches_source_weights(spark, small_data):
    sampled = to_sorted_pandas(source_mixture(spark, small_data))
    weights = sampled.groupby("source").source_weight.max()
    tokens = sampled.groupby("source").n_tokens
    assert weights.sum() == pytest.approx(1) and sampled.epoch.max() == 1
    assert (
        (tokens.sum() - weights * sampled.n_tokens.sum()).abs() < tokens.max()
    ).all()
