"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pandas as pd
import pytest

from staycurve.llm.cross_polytope import CrossPolytopeHasher, hadamard
from staycurve.llm.neighbours import measured_recall, nearest_neighbours
from staycurve.llm.queries import embedding_neighbours
from staycurve.runtime import create_local_frame
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows_equal, to_sorted_pandas

SCHEMA = "vec_id bigint, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    entries = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard(np.eye(16)), np.array(entries) / 4)


def test_similar_vectors_need_fewer_probes():
    n_probes = CrossPolytopeHasher(64, n_tables=24, seed=0).probes_needed(0.95)
    assert (np.diff(n_probes) <= 0).all() and n_probes[
        len(n_probes) * 3 // 5
    ] == 1 < n_probes[0] < 20


def test_recall_and_exact_scores_on_sample_vectors(spark, small_data):
    embeddings = pd.read_parquet(f"{small_data}/embeddings.parquet")
    vectors = {
        vec_id: vector.astype(float)
        for vec_id, vector in zip(embeddings.vec_id, embeddings.embedding)
    }
    actual = to_sorted_pandas(
        embedding_neighbours(spark, small_data), "query_id", "rank"
    )
    hits = []
    for query_id, neighbours in actual.groupby("query_id"):
        assert (
            neighbours["rank"].tolist() == list(range(1, 21))
            and neighbours.score.is_monotonic_decreasing
        )
        inner_products = [
            vectors[vec_id] @ vectors[query_id] for vec_id in neighbours.vec_id
        ]
        np.testing.assert_allclose(neighbours.score, inner_products, rtol=1e-13)
        hits += neighbours.vec_id.isin(
            find_nearest_neighbours(vectors, query_id)
        ).tolist()
    assert (
        set(actual.query_id) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
        and np.mean(hits) >= 0.9
    )


@pytest.mark.usefixtures("spread_out")
def test_handles_varying_norms_and_duplicate_vectors_across_shards(spark):
    rng = np.random.default_rng(0)
    matrix = np.round(rng.normal(size=(1500, 24)) * rng.uniform(5, 20, (1500, 1)))
    matrix[::3] = 2 * matrix[0]
    embeddings = create_local_frame(spark, enumerate(matrix.tolist()), SCHEMA)
    approximate, exact = (
        nearest_neighbours(
            embeddings,
            embeddings.where("vec_id < 40"),
            recall=recall,
            shard_values=10_000,
        )
        for recall in (0.95, 1)
    )
    vectors = dict(enumerate(matrix))
    expected = [
        (q, *ranked)
        for q in range(40)
        for ranked in enumerate(find_nearest_neighbours(vectors, q), 1)
    ]
    assert_rows_equal(exact.drop("score"), expected)
    assert measured_recall(approximate, exact) >= 0.9


def test_handles_invalid_duplicate_and_fewer_than_k_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [5.0, 5.0]),
        (3, [0.0, 1e-200]),
    ]
    rows += [
        (4, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    embeddings = with_conflicting_columns(create_local_frame(spark, rows, SCHEMA))
    expected = [(1, 1, 3, 0.0), (1, 2, 2, -2.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert_rows_equal(
        nearest_neighbours(embeddings, embeddings.where("vec_id IS DISTINCT FROM 2")),
        expected,
    )
    assert nearest_neighbours(embeddings.limit(0), embeddings).collect() == []
    assert nearest_neighbours(embeddings, embeddings.limit(0)).collect() == []
