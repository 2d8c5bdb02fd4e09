"""Helpers for using plain columns with Spark ML tree and clustering models."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import is_finite

SEED = 7

# Smaller than any real feature value, so that a tree can split off rows with missing values.
_MISSING_SENTINEL = -1e30


def build_tree_features(*feature_cols: Column) -> Column:
    """Assemble the `features` vector for a tree model, imputing null, NaN and infinite values with a sentinel."""
    doubles = (col.cast("double") for col in feature_cols)
    imputed = (
        F.when(is_finite(value), value).otherwise(_MISSING_SENTINEL)
        for value in doubles
    )
    return array_to_vector(F.array(*imputed)).alias("features")


def fit_and_predict(
    df: DataFrame, estimator: Estimator, train_df: DataFrame
) -> DataFrame:
    """Fit a model on `train_df` and add its `prediction` to `df`. Predicts 0 if the training set is empty."""
    return (
        df.withColumn("prediction", F.lit(0))
        if train_df.isEmpty()
        else estimator.fit(train_df).transform(df)
    )
