"""Tests for the Jaccard join and connected components against a brute-force reference."""

import random

import pandas as pd
import pytest

from staycurve.llm import census, jaccard
from staycurve.llm.components import connected_components
from staycurve.llm.jaccard import drop_near_duplicates, jaccard_join
from staycurve.llm.queries import near_duplicate_components
from staycurve.runtime import create_local_frame
from tests.llm.brute_force import jaccard_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_edge_case_corpus():
    words = make_prose(0, 400).split()
    passage = make_prose(1, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE two", "é é", "É É"]
    # A chain where only adjacent texts match, then pairs at (0.75) and just below (0.74) the threshold.
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        " ".join(make_prose(n, 104).split()[:size])
        for n in (78, 79)
        for size in (n, 104)
    ]
    texts += [
        replace_random_words(make_prose(seed % 5 + 2, 120), seed % 7, seed)
        for seed in range(100)
    ]
    texts += [f"{passage} {make_prose(100 + seed, seed % 40)}" for seed in range(150)]
    random.Random(0).shuffle(texts)
    duplicates = [
        (900, make_prose(7, 30)),
        (900, make_prose(7, 30)),
        (900, make_prose(8, 30)),
        (901, make_prose(8, 30)),
    ]
    null_id_rows = [(None, make_prose(7, 30)), (None, make_prose(9, 30)), (None, None)]
    return [*enumerate(texts, start=-5), *duplicates, *null_id_rows]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("count_links", [True, False])
def test_edge_cases_match_reference_with_small_groups_and_hot_shingles(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(census, "_PROBED_SHARE", 0.5)
    monkeypatch.setattr(census, "_BUNDLE_BYTES", 20_000)
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    actual = jaccard_join(docs, group_size=4, count_links=count_links)
    assert_rows_equal(actual, [row[: 3 + count_links] for row in jaccard_rows(rows)])


def test_sample_documents_match_reference(spark, small_data):
    docs = pd.read_parquet(f"{small_data}/documents.parquet")
    actual = near_duplicate_components(spark, small_data)
    assert actual.columns == ["doc_id", "n_shingles", "component_id"]
    assert_rows_equal(
        actual, [row[:3] for row in jaccard_rows(list(zip(docs.doc_id, docs.text)))]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def lookup_spy(*args):
        hits = original_lookup(*args)
        pairs = hits.selectExpr("group", "explode(flatten(rows.hosts))").distinct()
        group_pair_counts.append(pairs.count())
        return hits

    original_lookup = jaccard._look_up_probes
    group_pair_counts = []
    monkeypatch.setattr(jaccard, "_look_up_probes", lookup_spy)
    docs = documents(
        spark,
        [
            (doc_id, replace_random_words(make_prose(0, 200), 2, doc_id))
            for doc_id in range(2000)
        ],
    )
    assert {
        row.component_id for row in jaccard_join(docs, group_size=40).collect()
    } == {0}
    assert sum(group_pair_counts) < 200


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = make_prose(1, 200)
    other_text = make_prose(2, 200)
    expected = [
        (1, replace_random_words(text, 1, 0)),
        (4, other_text),
        (5, None),
        (6, None),
        (None, make_prose(3, 50)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*expected, (2, text), (3, text), (4, other_text), (None, text)]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated, with_conflicting_columns(documents(spark, expected)).collect()
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [*zip(nodes[:20], nodes[1:20]), *((nodes[20], node) for node in nodes[20:])]
    expected = [
        (n, min(component))
        for component in (nodes[:20], nodes[20:])
        for n in component
        if n > min(component)
    ]
    assert_rows_equal(
        connected_components(create_local_frame(spark, edges, "node int, other int")),
        expected,
    )
