"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import pandas as pd
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from staycurve.runtime import create_local_frame
from tests.llm.brute_force import jaccard_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_conflicting_columns,
)
from tests.llm.test_credentials import strong_spans
from tests.llm.test_packing import assert_contiguous


@pytest.fixture(scope="module")
def stages(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pipeline")
    run(spark, small_data, str(output_dir))
    return [pd.read_parquet(output_dir / name) for name, _ in STAGES]


def test_intermediate_stages_return_document_columns(stages):
    assert all(stage.columns.tolist() == DOCUMENT_COLUMNS for stage in stages[:-1])


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(stages, small_data):
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    retention_rate = labels.doc_id.isin(stages[0].doc_id).groupby(labels.quality).mean()
    assert retention_rate[0] <= 0.05 and retention_rate[1] >= 0.99


def test_deduplication_keeps_lowest_doc_id_per_component(stages):
    components = jaccard_rows(list(zip(stages[0].doc_id, stages[0].text)))
    assert sorted(stages[1].doc_id) == sorted(
        {component_id for _, _, component_id, _ in components}
    )


def test_redaction_masks_secrets_and_preserves_other_documents(stages):
    joined = stages[1].merge(stages[2], on="doc_id", suffixes=("_before", ""))
    had_secrets = joined.text_before.map(strong_spans).map(bool)
    assert len(joined) == len(stages[1]) and had_secrets.any()
    assert (joined.text != joined.text_before).equals(had_secrets)
    assert not any(map(strong_spans, joined.text)) and joined.n_chars.equals(
        joined.text.map(len)
    )


def test_packs_every_sampled_document(stages):
    mixture, packed = stages[3:]
    assert set(mixture.doc_id) < set(stages[2].doc_id) and not mixture.doc_id.is_unique
    assert Counter(packed.doc_id[packed.piece == 0]) == Counter(mixture.doc_id)
    assert packed.ids.map(len).equals(4 * packed.length)
    assert_contiguous(packed, 2048)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, make_prose(0, 30_000)]], ids=["none", "odd"]
)
def test_retains_unlabelled_edge_case_documents(spark, tmp_path, texts):
    rows = [(doc_id or None, text, None, None) for doc_id, text in enumerate(texts)]
    with_conflicting_columns(documents(spark, rows * 2)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = create_local_frame(spark, [], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert run(spark, str(tmp_path)).where("piece = 0").count() == len(rows)
