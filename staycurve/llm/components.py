"""Connected components by repeated small-star and large-star steps (Kiveris et al., 2014).

Each iteration runs one aggregation, which combines high-degree nodes map-side before the shuffle,
and two joins against a materialized table. That table is broadcast if it is small; otherwise Spark
splits any skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, greatest, least

from staycurve.operators.joins import broadcast_if_small
from staycurve.runtime import materialize, choose_task_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has ``node`` and ``other`` columns of the same orderable type. A small result gets
    a broadcast hint.
    """
    while True:
        directed_df = edges_df.filter("node != other").select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        # A node is unresolved (is_torn) if it has multiple parents, or both a parent and a child.
        nodes_df = materialize(
            directed_df.withColumn("node", explode(array("node", "other")))
            .groupBy("node")
            .agg(
                F.min("other").alias("root"),
                (F.min("other") != F.max("other")).alias("is_torn"),
            )
        )
        n_nodes, n_unresolved = nodes_df.agg(count("*"), count_if("is_torn")).first()
        n_tasks = choose_task_count(
            edges_df.sparkSession, n_nodes, fewest=10_000, most=1_000_000
        )
        nodes_df = nodes_df.coalesce(n_tasks)
        if not n_unresolved:
            return broadcast_if_small(
                nodes_df.filter("node != root").drop("is_torn"), n_nodes
            )
        unresolved_df = broadcast_if_small(
            nodes_df.filter("is_torn").drop("is_torn"), n_unresolved
        )
        edges_df = materialize(
            directed_df.join(unresolved_df, "node", "left")
            .join(unresolved_df.toDF("other", "beyond"), "other", "left")
            .selectExpr(
                "IF(root != other, root, node) AS node", "nvl(beyond, other) AS other"
            )
            .distinct()
        ).coalesce(n_tasks)
