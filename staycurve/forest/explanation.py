"""Feature contributions and partial dependence for predicted survival at a given time horizon."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    lit,
    posexplode_outer,
    sort_array,
)

from staycurve.forest.model import SurvivalForest
from staycurve.forest.trees import ROOT
from staycurve.functions.arrays import Batches, chunks, matrix_to_lists, lists_to_matrix
from staycurve.operators.quantiles import unpivot_features, compute_order_statistics
from staycurve.runtime import create_local_frame
from staycurve.schemas import KEY

N_DECILES = 10

# Maximum number of feature values that a task materializes at once for perturbed rows.
_MAX_PROBE_VALUES = 2**21


def feature_contributions(
    model: SurvivalForest, df: DataFrame, days: float
) -> DataFrame:
    """Decompose each row's ``survival`` into a ``baseline`` and one ``contribution`` per feature.

    Along the decision path, each change in survival from parent to child is attributed to the
    parent's split feature (Palczewska et al., 2013). ``place`` ranks a row's features by
    contribution, most negative first.
    """
    trees = model.trees
    features = model.scaler.features
    node_survival = model.node_survival(days)
    deltas = node_survival - node_survival.take(np.arange(trees.width) // 2, axis=1)

    def attribute(feature_vectors: pa.Array) -> pa.Array:
        values = lists_to_matrix(feature_vectors, len(features))
        total = np.zeros((len(values), len(features) + 1))
        for tree in range(len(trees)):
            node = trees.route(tree, values)
            total[:, -1] += node_survival[tree, node]
            while len(row := np.flatnonzero(node > ROOT)):
                total[row, trees.feature[tree, node[row] // 2]] += deltas[
                    tree, node[row]
                ]
                node = node // 2
        return matrix_to_lists(total / len(trees))

    imputed = df.select(KEY, model.scaler.filled_array().alias("values"))
    scored = imputed.withColumn(
        "credits", arrow_udf(attribute, "array<double>")("values")
    )
    entries = arrays_zip(
        F.slice("credits", 1, len(features)).alias("contribution"),
        lit(list(features)).alias("feature"),
        col("values").alias("feature_value"),
    )
    return scored.select(
        "*", posexplode_outer(sort_array(entries)).alias("at", "part")
    ).select(
        KEY,
        "part.feature",
        "part.feature_value",
        "part.contribution",
        (col("at") + 1).alias("place"),
        lit(float(node_survival[:, ROOT].mean())).alias("baseline"),
        col("credits")[len(features)].alias("survival"),
    )


def partial_dependence(model: SurvivalForest, df: DataFrame, days: float) -> DataFrame:
    """Compute ``mean_survival`` over all rows, setting one feature at a time to each of its deciles.

    This is the partial dependence of Friedman (2001). All features and deciles share one pass.
    """
    features = model.scaler.features
    unpivoted = unpivot_features(model.scaler.fill(df), features)
    quantiles = compute_order_statistics(unpivoted, N_DECILES, ["feature"]).collect()
    deciles = {(feature, decile): value for feature, decile, value in quantiles}
    grid = sorted({(features.index(feature), value) for feature, _, value in quantiles})
    means = dict(zip(grid, _mean_survival(model, df, days, grid)))
    keys = [
        (feature, decile)
        for feature in features
        for decile in range(N_DECILES + 1)
        if quantiles
    ]
    curves = [
        (*key, deciles.get(key), means.get((features.index(key[0]), deciles.get(key))))
        for key in keys
    ]
    schema = "feature string, decile int, feature_value double, mean_survival double"
    return create_local_frame(df.sparkSession, curves, schema)


def _mean_survival(
    model: SurvivalForest, df: DataFrame, days: float, grid: list[tuple[int, float]]
) -> list[float]:
    """Return the mean prediction with each (feature index, value) pair substituted into all rows."""
    if not grid:
        return []
    trees = model.trees
    n_features = len(model.scaler.features)
    leaf_survival = model.leaf_survival(days)
    feature_idx, grid_values = map(np.array, zip(*grid))

    def sum_predictions(values: np.ndarray) -> np.ndarray:
        perturbed = np.repeat(values[:, None], len(grid), axis=1)
        perturbed[:, np.arange(len(grid)), feature_idx] = grid_values
        total = np.zeros(len(grid))
        for tree in range(len(trees)):
            leaf = trees.route(tree, values)
            # A row can only change leaf if the perturbed feature is on its original decision path.
            row, point = np.nonzero(
                trees.features_on_path(tree, n_features)[leaf][:, feature_idx]
            )
            new_leaf = trees.route(
                tree, perturbed.reshape(-1, n_features), row * len(grid) + point
            )
            deltas = leaf_survival[tree, new_leaf] - leaf_survival[tree, leaf[row]]
            total += leaf_survival[tree, leaf].sum() + np.bincount(
                point, deltas, len(grid)
            )
        return total / len(trees)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            values = lists_to_matrix(batch["own"], n_features)
            slices = chunks(
                len(values), 1 + _MAX_PROBE_VALUES // (len(grid) * n_features)
            )
            total = sum(
                (sum_predictions(values[chunk]) for chunk in slices),
                np.zeros(len(grid)),
            )
            columns = [np.arange(len(grid)), total, np.full(len(grid), len(values))]
            yield pa.record_batch(columns, ["probe", "total", "n"])

    imputed = df.select(model.scaler.filled_array().alias("own"))
    totals = imputed.mapInArrow(
        predict, "probe bigint, total double, n bigint"
    ).groupBy("probe")
    # Decimal addition is order-independent, so equal predictions give equal means.
    mean = F.sum(col("total").cast("decimal(28,15)")).cast("double") / F.sum("n")
    return [
        min(max(value, 0.0), 1.0) for _, value in sorted(totals.agg(mean).collect())
    ]
