"""Permutation importance (Breiman 2001): the drop in concordance when a feature is permuted."""

from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from staycurve.forest.model import SurvivalForest
from staycurve.functions.arrays import chunks, lists_to_matrix
from staycurve.functions.stats import draw
from staycurve.operators.concordance import RiskVariantsFn, concordance
from staycurve.operators.ordered import with_row_number
from staycurve.runtime import create_local_frame
from staycurve.schemas import KEY

N_REPEATS = 10
SHUFFLE_SEED = 42


def feature_importance(
    model: SurvivalForest,
    test_df: DataFrame,
    n_repeats: int = N_REPEATS,
    seed: int = SHUFFLE_SEED,
) -> DataFrame:
    """Return each feature's mean C-index drop on ``test_df``, rank (``place``) and ``base_c_index``.

    Each repeat takes its replacement values from one permutation of the whole table. All features
    and repeats are then scored in one pass and evaluated in one grouped concordance computation.
    """
    spark = test_df.sparkSession
    features = model.scaler.features
    n_rows = test_df.count()
    subjects = test_df.select(
        KEY, "time_us", "event", model.scaler.filled_array().alias("own")
    )
    pairs = with_permuted_values(subjects, n_repeats, seed)
    sizes = (n_rows, n_rows * n_repeats)
    scores_df = concordance(
        pairs, ["repeat"], sizes=sizes, variants=_permuted_risks(model)
    )
    scores = scores_df.select("variant", "repeat", "c_index").collect()

    baseline_variant = len(features)
    baseline = next(
        (row.c_index for row in scores if row.variant == baseline_variant), None
    )
    importances = dict.fromkeys(features)
    if baseline is not None:
        for variant, feature in enumerate(features):
            importances[feature] = fmean(
                baseline - row.c_index for row in scores if row.variant == variant
            )
    ranked = sorted(
        features, key=lambda feature: (-(importances[feature] or 0), feature)
    )
    return create_local_frame(
        spark,
        [
            (feature, importances[feature], rank, baseline)
            for rank, feature in enumerate(ranked, 1)
        ],
        "feature string, importance double, place int, base_c_index double",
    )


def with_permuted_values(subjects: DataFrame, n_repeats: int, seed: int) -> DataFrame:
    """For each ``repeat``, add a ``donated`` column holding a random permutation of ``own``.

    Subjects are numbered in a random order per repeat, then joined on row number to one extra
    random ordering (repeat 0) that supplies the values.
    """
    repeated = subjects.withColumn("repeat", explode(sequence(lit(0), lit(n_repeats))))
    numbered = with_row_number(
        repeated, [draw("shuffle", seed, "repeat", KEY), KEY], "place", ["repeat"]
    )
    lookup = numbered.filter(col("repeat") == 0).select(
        "place", col("own").alias("donated")
    )
    return numbered.filter(col("repeat") > 0).join(lookup, "place")


def _permuted_risks(model: SurvivalForest) -> RiskVariantsFn:
    """Build a function that returns one risk column per permuted feature, then the baseline risk."""
    trees = model.trees
    leaf_risks = model.leaf_risks()
    n_features = len(model.scaler.features)

    def score_chunk(original: np.ndarray, permuted: np.ndarray) -> np.ndarray:
        swap_mask = np.eye(n_features, dtype=bool)
        perturbed = np.where(swap_mask, permuted[:, None], original[:, None]).reshape(
            -1, n_features
        )
        total = np.zeros((len(original), n_features + 1))
        for tree in range(len(trees)):
            leaf = trees.route(tree, original)
            risk = np.repeat(leaf_risks[tree, leaf, None], n_features + 1, axis=1)
            # A row can only change leaf if the permuted feature is on its original decision path.
            row, feature = np.nonzero(trees.features_on_path(tree, n_features)[leaf])
            new_leaf = trees.route(tree, perturbed, row * n_features + feature)
            risk[row, feature] = leaf_risks[tree, new_leaf]
            total += risk
        return total / len(trees)

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        original = lists_to_matrix(batch["own"], n_features)
        permuted = lists_to_matrix(batch["donated"], n_features)
        risks = [
            score_chunk(original[idx], permuted[idx])
            for idx in chunks(len(original), 1_500)
        ]
        return np.concatenate(risks)

    return score_batch
