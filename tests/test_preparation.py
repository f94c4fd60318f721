"""Tests for random splits, imputation and feature scaling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from staycurve.operators.sampling import assign_folds, split_holdout
from staycurve.operators.scaling import FeatureScaler
from staycurve.plans.preparation import fold_preprocessing, holdout_split, kfold_assign
from staycurve.schemas import FEATURES, KEY
from staycurve.sources.feature_csv import read_feature_csv
from staycurve.sources.folders import Folder
from tests.support import assert_rows_equal, run_sql_definition, to_sorted_pandas


def ids(spark, n_rows, partitions=3):
    return spark.range(0, n_rows, numPartitions=partitions).toDF(KEY)


def keys(frame):
    return set(to_sorted_pandas(frame)[KEY])


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    holdout_keys, training_keys = map(
        keys, split_holdout(ids(spark, 500), 25, seed=185)
    )
    assert len(holdout_keys) == 25 and holdout_keys ^ training_keys == set(range(500))
    reordered_df = ids(spark, 500, partitions=7).orderBy(desc(KEY))
    assert keys(split_holdout(reordered_df, 25, seed=185)[0]) == holdout_keys
    assert len(keys(split_holdout(reordered_df, 25, seed=186)[0]) & holdout_keys) < 8


def test_table_smaller_than_holdout_is_fully_held_out(spark):
    assert list(map(keys, split_holdout(ids(spark, 3), 25, seed=1))) == [
        {0, 1, 2},
        set(),
    ]


def test_holdout_job_writes_both_splits(spark, awkward_data, tmp_path):
    split_df = holdout_split(spark, awkward_data, output_dir=str(tmp_path))
    holdout_keys = keys(read_feature_csv(Folder(spark, str(tmp_path)), "holdout"))
    training_keys = keys(spark.read.parquet(str(tmp_path / "training")))
    assert len(holdout_keys) == 25 and holdout_keys == keys(split_df.where("held_out"))
    assert holdout_keys ^ training_keys == set(
        run_sql_definition("feature_table", awkward_data)[KEY].to_pylist()
    )


@pytest.mark.usefixtures("spread_out")
def test_folds_are_balanced_random_and_independent_of_partitioning(spark):
    folds = to_sorted_pandas(assign_folds(ids(spark, 1002)), KEY).fold
    assert folds.value_counts().sort_index().tolist() == [201, 201, 200, 200, 200]
    assert (
        abs(folds.autocorr()) < 0.1 and abs(folds.corr(folds.index.to_series())) < 0.1
    )
    assert folds.equals(
        to_sorted_pandas(assign_folds(ids(spark, 1002).repartition(5)), KEY).fold
    )


def test_each_fold_is_scaled_with_training_fold_statistics(
    spark, awkward_data, tmp_path
):
    result_df = fold_preprocessing(spark, awkward_data, output_dir=str(tmp_path))
    assert_rows_equal(
        result_df.select(KEY, "fold"), kfold_assign(spark, awkward_data).collect()
    )
    actual = to_sorted_pandas(result_df).set_index(KEY)
    raw = run_sql_definition("feature_table", awkward_data).to_pandas().set_index(KEY)
    raw = raw.loc[actual.index, list(FEATURES)].astype(float)
    saved_scalers = (
        pd.read_parquet(tmp_path / "fold_scalers")
        .sort_values("position")
        .groupby("fold")
    )
    for fold in range(1, 6):
        test = raw[actual.fold == fold]
        train = raw[actual.fold != fold]
        mean = train.mean()
        scale = train.fillna(train.mean()).std(ddof=0).replace(0, 1)
        expected = ((test - mean) / scale).fillna(0)
        np.testing.assert_allclose(
            actual.loc[test.index, list(FEATURES)], expected, atol=1e-12
        )
        np.testing.assert_allclose(
            saved_scalers.get_group(fold)[["mean", "scale"]], np.c_[mean, scale]
        )


def test_scaler_handles_integer_constant_null_and_nan_features(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (1, 1, 0.1D, double(NULL), 4D),
                                (2, 2, 0.1D, NULL, double('nan')),
                                (3, NULL, NULL, NULL, 6D) t(plain, gappy, constant, empty, odd)"""
    )
    scaler = FeatureScaler.fit(df, df.columns)
    z_score = 1.5**0.5
    assert_rows_equal(
        scaler.fill(df),
        [
            (1.0, 1.0, 0.1, None, 4.0),
            (2.0, 2.0, 0.1, None, 5.0),
            (3.0, 1.5, 0.1, None, 6.0),
        ],
    )
    assert_rows_equal(
        scaler.standardize(df),
        [
            (-z_score, -z_score, 0.0, None, -z_score),
            (0.0, z_score, 0.0, None, 0.0),
            (z_score, 0.0, 0.0, None, z_score),
        ],
    )
    assert FeatureScaler.from_frame(scaler.to_frame(spark)) == scaler
