"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021):

1. Deduplicate the sets, sort them so that similar sets are adjacent, and split them into groups of
   bounded size.
2. Build a matrix that records which tokens appear in each group.
3. Look up a set's tokens in the matrix to bound its overlap with all members of a group at once.
4. Send each set only to the groups whose upper bound meets the threshold, and verify it there.

Matching pairs (links) are never materialized. Comparing a group with its candidates returns only
link counts and a spanning forest. Unless link counts are requested, large clusters of near
duplicates also skip the all-pairs comparison: members are linked to a central representative, the
*leader*, and groups whose leaders are connected (a *family*) are not compared with each other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    get,
    lit,
    nvl,
    pmod,
    size,
    struct,
)

from staycurve.functions.arrays import Batches, columns_to_numpy
from staycurve.llm.components import connected_components
from staycurve.llm.ragged import to_list_array
from staycurve.llm.rows import (
    IDENTITY_COLUMNS,
    to_doc_id,
    identity_columns,
    flatten_row_struct,
    row_struct,
)
from staycurve.llm.shingles import shared_tokens
from staycurve.llm.token_groups import ShingleSets, local_roots
from staycurve.operators.joins import broadcast_if_small
from staycurve.runtime import materialize, choose_task_count

_BAND_GROUPS = 256
_SET_KEY = ["digest", "size"]
# Each set is keyed by the identity columns of its first document.
_NODE_TYPE = "struct<id: bigint, text_hash: int>"
_MEMBER_TYPE = (
    f"struct<node: {_NODE_TYPE}, copies: bigint, size: bigint, "
    "tokens: array<bigint>, weights: array<int>>"
)
_PROBE_SCHEMA = f"group {_NODE_TYPE}, visitors array<{_MEMBER_TYPE}>"
_LINK_SCHEMA = f"node {_NODE_TYPE}, other {_NODE_TYPE}, partners bigint"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    group_size: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in the row's connected component. ``count_links`` adds ``n_links``, the number of other rows
    it links to, at a cost quadratic in the size of each cluster of distinct near duplicates.
    Shingles are compared by 64-bit hash. ``group_size`` affects performance but not the result.

    Null or blank text has no shingles and no links. Duplicate rows link to each other. Rows that
    share only an id are separate documents. Null ids link normally but sort last, so a component
    has a null id only if all its members do. Other columns are ignored.
    """
    return _assign_components(
        docs, width, _SimilarityJoin(min_percent, group_size, count_links)
    ).select(
        to_doc_id("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        to_doc_id("root.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 75, group_size: int = 256
) -> DataFrame:
    """Keep the first row of each :func:`jaccard_join` component, preserving all columns.

    Documents with no words are kept. Rows with the same id and text are always deduplicated.
    """
    components = _assign_components(
        docs, width, _SimilarityJoin(min_percent, group_size, count_links=False)
    )
    roots = components.filter(col("root") == struct(*IDENTITY_COLUMNS))
    rows = docs.select(row_struct(docs), *identity_columns()).dropDuplicates(
        IDENTITY_COLUMNS
    )
    return flatten_row_struct(rows.join(roots, IDENTITY_COLUMNS, "left_semi"))


@dataclass(frozen=True)
class _SimilarityJoin:
    """Runs the similarity join described in the module docstring on distinct shingle sets."""

    min_percent: int
    group_size: int
    count_links: bool

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and self.group_size >= 2):
            raise ValueError(
                "min_percent must be from 1 to 100, and group_size at least 2."
            )

    def links(self, sets: DataFrame, n_sets: int) -> DataFrame:
        """Return materialized edges that connect ``node`` to ``other`` in the same component.

        ``partners`` is a partial count of the documents that match ``node``.
        """
        n_tasks = choose_task_count(
            sets.sparkSession, n_sets, 4 * self.group_size, most=50_000
        )
        groups = materialize(
            self._form_groups(sets.coalesce(n_tasks), n_tasks)
        ).coalesce(n_tasks)
        with_leader = groups.filter(col("leader").isNotNull())
        family_links = with_leader.select(
            explode("members.node"), "leader.node", lit(0)
        )
        n_groups, n_leaders = groups.agg(count("*"), count("leader")).first()
        families = groups.withColumn("family", col("leader.node"))
        if n_leaders > 1:
            leader_links = self.links(
                materialize(with_leader.select("leader.*")), n_leaders
            )
            roots = connected_components(leader_links)
            joined = families.join(roots, expr("family = node"), "left")
            families = joined.withColumn("family", coalesce("root", "family"))
            family_links = family_links.union(leader_links)
        candidates = None
        if n_groups > 1:
            hits = _look_up_probes(families, n_groups)
            candidates = _map_with_group_members(
                groups, hits, n_tasks, self._bound, _PROBE_SCHEMA
            )
        verified = _map_with_group_members(
            groups, candidates, n_tasks, self._open, _LINK_SCHEMA
        )
        return materialize(verified.union(family_links)).coalesce(2 * n_tasks)

    def _form_groups(self, sets: DataFrame, n_tasks: int) -> DataFrame:
        """Build one row per group with its members, token union, probe tokens and size range."""

        def build_groups(batches: Batches) -> Batches:
            for batch in batches:
                for members, leader in self._groups_of(batch.to_struct_array()):
                    yield _single_row_batch(
                        group=members.rows[0]["node"],
                        leader=leader,
                        members=members.rows,
                        union=np.unique(members.tokens),
                        probes=np.unique(
                            members.tokens[members.probes(self.min_percent)]
                        ),
                        min_size=pa.scalar(members.sizes.min()),
                        max_size=pa.scalar(members.sizes.max()),
                    )

        sort_keys = ["typical_token", "node"]
        keyed = sets.withColumn(sort_keys[0], _weighted_median_token())
        partitioned = (
            keyed.repartitionByRange(n_tasks, *sort_keys) if n_tasks > 1 else keyed
        )
        sorted_sets = partitioned.sortWithinPartitions(sort_keys)
        return sorted_sets.select(
            "node", "copies", "size", "tokens", "weights"
        ).mapInArrow(
            build_groups,
            f"group {_NODE_TYPE}, leader {_MEMBER_TYPE}, members array<{_MEMBER_TYPE}>, "
            "union array<bigint>, probes array<bigint>, min_size bigint, max_size bigint",
        )

    def _groups_of(
        self, rows: pa.StructArray
    ) -> Iterator[tuple[ShingleSets, pa.StructScalar]]:
        """Split sorted sets into groups, yielding each with its leader (null if it has none).

        Unless links are being counted, a set that links to most of its group becomes the leader of
        those sets. The remaining sets are regrouped without a leader.
        """
        unassigned = []
        for members in ShingleSets.in_groups(rows, self.group_size):
            assigned = np.zeros(len(members.rows), bool)
            if not self.count_links:
                links = members.links(members, self.min_percent)
                leader_index = links.sum(axis=1).argmax()
                if links[leader_index].sum() > max(len(links) // 2, 1):
                    assigned = links[leader_index]
                    yield ShingleSets.of(members.rows.filter(assigned)), members.rows[
                        leader_index
                    ]
            unassigned.append(members.rows.filter(~assigned))
        for members in ShingleSets.in_groups(
            pa.concat_arrays(unassigned), self.group_size
        ):
            yield members, pa.scalar(None, rows.type)

    def _bound(self, members: ShingleSets, hit: pa.StructScalar) -> Batches:
        """Yield, for each target group, the members whose overlap bound meets the threshold."""
        if not hit["rows"].is_valid:
            return
        tokens, postings = hit["rows"].values.flatten()
        entries = pa.table({"host": postings.flatten()}).flatten().flatten()
        entries = entries.append_column(
            "token", tokens.take(postings.value_parent_indices())
        )
        targets = entries.group_by(entries.column_names[:-1]).aggregate(
            [("token", "list")]
        )
        for *key, min_size, max_size, overlap in zip(
            *columns_to_numpy(targets, *targets.column_names)
        ):
            if (
                mask := members.may_link(overlap, min_size, max_size, self.min_percent)
            ).any():
                target_group = pa.scalar(tuple(key), hit["group"].type)
                yield _single_row_batch(
                    group=target_group, visitors=members.rows.filter(mask)
                )

    def _open(self, members: ShingleSets, row: pa.StructScalar) -> Batches:
        """Compare a group with the candidates in ``row``, or with itself if given its own row."""
        if not row["members"].is_valid:
            candidates = ShingleSets.of(row["visitors"].values)
            left, right = np.nonzero(members.links(candidates, self.min_percent))
            all_sets = pa.concat_arrays([members.rows, candidates.rows])
            yield _summarize_links(all_sets, left, right + len(members.rows))
        elif not row["is_led"].as_py():
            is_link = np.triu(members.links(members, self.min_percent), 1)
            yield _summarize_links(members.rows, *np.nonzero(is_link))


def _assign_components(
    docs: DataFrame, width: int, similarity_join: _SimilarityJoin
) -> DataFrame:
    """Return each row's identity columns, ``size``, ``n_links`` and component ``root``."""
    rows = materialize(shared_tokens(docs, width, similarity_join.min_percent))
    sets = materialize(
        rows.filter(size("tokens") > 0)
        .groupBy(_SET_KEY)
        .agg(
            F.min(struct(*IDENTITY_COLUMNS)).alias("node"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
            first("weights").alias("weights"),
        )
    )
    links = similarity_join.links(sets, n_sets := sets.count())
    results = sets.join(connected_components(links), "node", "left")
    n_links = col("copies") - 1
    if similarity_join.count_links:
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        results = results.join(link_counts, "node", "left")
        n_links += coalesce("partners", lit(0))
    results = results.select(
        *_SET_KEY, nvl("root", "node").alias("root"), n_links.alias("n_links")
    )
    defaults = {"root": struct(*IDENTITY_COLUMNS), "n_links": lit(0)}
    joined = rows.join(broadcast_if_small(results, n_sets), _SET_KEY, "left")
    return joined.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _weighted_median_token() -> Column:
    """Return a set's weighted median token, which is robust to rare edits and boilerplate."""

    def accumulate(acc: Column, weight: Column) -> Column:
        balance = acc["ahead"] - 2 * weight.cast("bigint")
        index = acc["place"] + (balance > 0).cast("int")
        return struct(balance.alias("ahead"), index.alias("place"))

    total = aggregate(
        "weights", lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    median = aggregate(
        "weights", struct(total.alias("ahead"), lit(0).alias("place")), accumulate
    )
    return get("tokens", median["place"])


def _look_up_probes(groups: DataFrame, n_groups: int) -> DataFrame:
    """Look up each group's probe tokens in the token-group matrix.

    Each entry of ``rows`` holds a token and the groups that contain it (``hosts``). Matrix columns
    are split into bands of bounded width. Each family has its own bands, which are not probed by
    its own groups or by those of earlier families.
    """
    n_bands = math.ceil(n_groups / _BAND_GROUPS) or 1
    matrix = (
        groups.withColumn("token", explode("union"))
        .withColumn("band", pmod(F.hash("group"), lit(n_bands)))
        .groupBy("token", col("family").alias("owner"), "band")
        .agg(collect_list(struct("group", "min_size", "max_size")).alias("hosts"))
    )
    return (
        groups.select("group", "family", explode("probes").alias("token"))
        .join(matrix, "token")
        .filter("family IS NULL OR owner < family")
        .withColumn(
            "hosts", expr("filter(hosts, h -> owner IS NOT NULL OR h.group < group)")
        )
        .filter("size(hosts) > 0")
        .groupBy("group", "owner", "band")
        .agg(collect_list(struct("token", "hosts")).alias("rows"))
    )


def _map_with_group_members(
    groups: DataFrame,
    rows: DataFrame | None,
    n_tasks: int,
    func: Callable[[ShingleSets, pa.StructScalar], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func(members, row)`` on each group's own row, then on each of its ``rows``.

    Unlike a join, this serializes the members to Python once per group rather than once per row.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_struct_array():
                if row["members"].is_valid:
                    members = ShingleSets.of(row["members"].values)
                yield from func(members, row)

    group_rows = groups.select(
        "group", "members", col("leader").isNotNull().alias("is_led")
    )
    if rows is None:
        return group_rows.mapInArrow(process_partition, schema)
    combined = group_rows.unionByName(rows, allowMissingColumns=True).repartition(
        n_tasks, "group"
    )
    return combined.sortWithinPartitions("group", col("members").isNull()).mapInArrow(
        process_partition, schema
    )


def _summarize_links(
    sets: pa.StructArray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce links to a match count and a local component root for each linked set."""
    nodes = sets.field("node")
    doc_counts = sets.field("copies").to_numpy()
    n_links = np.bincount(left, doc_counts[right], len(sets))
    n_links += np.bincount(right, doc_counts[left], len(sets))
    order = pc.sort_indices(
        nodes, [(name, "ascending") for name in IDENTITY_COLUMNS]
    ).to_numpy()
    rank = np.argsort(order)
    roots = order[local_roots(len(sets), rank[left], rank[right])[rank]]
    summary = {
        "node": nodes,
        "other": nodes.take(roots),
        "partners": n_links.astype(np.int64),
    }
    return pa.record_batch(summary).filter(n_links > 0)


def _single_row_batch(**values: pa.Scalar | np.ndarray | pa.Array) -> pa.RecordBatch:
    def to_column(value: pa.Scalar | np.ndarray | pa.Array) -> pa.Array:
        if isinstance(value, pa.Scalar):
            return pa.repeat(value, 1)
        return to_list_array(value, np.array([0, len(value)]))

    return pa.record_batch({name: to_column(value) for name, value in values.items()})
