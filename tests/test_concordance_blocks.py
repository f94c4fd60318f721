"""Tests that concordance stays exact, with compact storage, for groups too large for one task."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from staycurve.operators.concordance import concordance
from staycurve.runtime import get_checkpoint_dir
from tests import brute_force
from tests.support import assert_rows_equal, to_spark

COUNT_COLUMNS = ["comparable", "concordant", "discordant", "tied"]


@pytest.mark.parametrize("task_rows", [10_000, 40])
def test_each_risk_variant_is_evaluated_independently(spark, task_rows):
    rng = np.random.default_rng(3)
    risk_columns = ["plain", "near_ties", "constant", "extreme"]
    subjects = pd.DataFrame(
        {
            "group": rng.choice([None, "small", "tiny"], 900, p=[0.7, 0.29, 0.01]),
            "time_us": np.where(rng.random(900) < 0.4, 30, rng.integers(0, 200, 900)),
            "event": rng.random(900) < 0.6,
            "plain": rng.normal(size=900),
            "near_ties": rng.integers(-20, 20, 900) * 0.6e-8,
            "constant": 2.0,
            "extreme": rng.choice([np.nan, -1e300, -0.0, 0.0, 1e300], 900),
        }
    )

    def get_risk_variants(batch):
        return batch.select(risk_columns).to_pandas().to_numpy()

    df = to_spark(spark, subjects)
    actual = concordance(df, ["group"], task_rows=task_rows, variants=get_risk_variants)
    expected = [
        (
            group,
            variant,
            int(risk.count()),
            *brute_force.pair_counts(rows.time_us, rows.event, risk),
        )
        for group, rows in subjects.groupby(subjects.group.fillna("none"))
        for variant, risk in enumerate(rows[name] for name in risk_columns)
    ]
    assert_rows_equal(
        actual.fillna("none").select("group", "variant", "n_rows", *COUNT_COLUMNS),
        expected,
    )


def test_block_checkpoint_size_is_bounded_per_subject(spark):
    def get_checkpoint_bytes():
        files = Path(urlparse(get_checkpoint_dir(spark)).path).rglob("part-*")
        return sum(file.stat().st_size for file in files)

    rng, n_rows = np.random.default_rng(4), 40_000
    columns = {
        "time_us": rng.integers(10**13, size=n_rows),
        "event": rng.random(n_rows) < 0.6,
    }
    subjects = to_spark(spark, pd.DataFrame(columns | {"risk": rng.random(n_rows)}))
    initial_bytes = get_checkpoint_bytes()
    assert (
        concordance(subjects, task_rows=5_000).collect()
        == concordance(subjects).collect()
    )
    assert 0 < get_checkpoint_bytes() - initial_bytes < 12 * n_rows
