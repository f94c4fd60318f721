"""Approximate nearest-neighbour search by inner product using cross-polytope LSH.

Vectors are hashed once and partitioned by id into shards of bounded size, so skewed buckets are
spread across all shards. Each query block probes the hash tables of every shard and reranks the
candidates by exact score. Only the top results per query and shard are emitted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from staycurve.functions.arrays import (
    Batches,
    matrix_to_lists,
    lists_to_matrix,
    group_indices,
    run_starts,
)
from staycurve.llm.cross_polytope import CrossPolytopeHasher, LSHIndex
from staycurve.runtime import choose_task_count

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_tables: int = 24,
    shard_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product per query, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based, ties
    broken by smaller id), ``vec_id`` and ``score``, the inner product in double precision. Each
    true neighbour is found with probability of about ``recall`` or higher, and a ``recall`` of 1
    probes every bucket. Shards and query blocks hold at most about ``shard_values`` components.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared, and these are
    deduplicated by id, keeping the lexicographically smallest. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(math.ceil(_count_values(vectors) / shard_values), 1)
    n_blocks = choose_task_count(
        queries.sparkSession, _count_values(queries), 1 << 12, shard_values
    )

    def hash_vectors(batches: Batches) -> Batches:
        for batch in batches:
            for dim, rows in group_indices(batch["length"].to_numpy()):
                unique_vectors = _deduplicate_by_id(pa.table(batch.take(rows)), dim)
                matrix = lists_to_matrix(unique_vectors["embedding"], dim)
                buckets = matrix_to_lists(
                    CrossPolytopeHasher(dim, n_tables, seed).buckets(matrix)
                )
                yield from unique_vectors.append_column("buckets", buckets).to_batches()

    probes_by_width = {}

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        dim = shard["length"][0].as_py()
        hasher = CrossPolytopeHasher(dim, n_tables, seed)
        if hasher.width not in probes_by_width:
            probes_by_width[hasher.width] = hasher.probes_needed(recall)
        shard = _deduplicate_by_id(shard, dim)
        block = _deduplicate_by_id(block, dim)
        return _search_shard(
            shard, block, dim, hasher, probes_by_width[hasher.width], k
        )

    index = vectors.mapInArrow(
        hash_vectors, f"{vectors.schema.toDDL()}, buckets array<int>"
    )
    shards = index.withColumns(
        {
            "shard": _hash_partition_id(n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
    )
    blocks = queries.withColumns(
        {
            "shard": _explode_partition_ids(n_shards),
            "block": _hash_partition_id(n_blocks),
        }
    )
    shards, blocks = (
        df.withColumn("visit", col("shard") * n_blocks + col("block"))
        .repartitionById(n_shards * n_blocks, "visit")
        .groupBy("visit", "length")
        for df in (shards, blocks)
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measured_recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours retrieved, or None if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(avg(coalesce("hit", lit(0)))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    columns = col("vec_id").cast("bigint"), vector, size(vector)
    return df.filter(is_valid).select(*columns).toDF("vec_id", "embedding", "length")


def _count_values(df: DataFrame) -> int:
    return df.agg(F.sum("length")).first()[0] or 0


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _deduplicate_by_id(vectors: pa.Table, dim: int) -> pa.Table:
    """Return one row per id, sorted by id, keeping the lexicographically smallest vector."""
    ids = vectors["vec_id"].to_numpy()
    order = np.argsort(ids)
    if len(run_starts(ids[order])) < len(ids):
        order = np.lexsort((*lists_to_matrix(vectors["embedding"], dim).T[::-1], ids))
    return vectors.take(order[run_starts(ids[order])])


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    dim: int,
    hasher: CrossPolytopeHasher,
    probes_needed: np.ndarray,
    k: int,
) -> pa.Table:
    buckets = lists_to_matrix(shard["buckets"], hasher.n_tables)
    index = LSHIndex(
        lists_to_matrix(shard["embedding"], dim), buckets, 2 * hasher.width
    )
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    queries = lists_to_matrix(block["embedding"], dim)
    results = []
    for chunk in hasher.chunks(queries):
        query_batch = zip(
            query_ids[chunk], queries[chunk], hasher.closeness(queries[chunk])
        )
        for query_id, query, closeness in query_batch:
            rows, scores = index.search(query, closeness, k + 1, probes_needed)
            top_k = np.flatnonzero(ids[rows] != query_id)[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )
