"""Linear models over hashed text features.

Features are hashed into a fixed number of buckets, so the size of the weight matrix does not depend
on the data. Spark aggregates the training counts, and only the matrix is broadcast to executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def hash_features(features: Column, num_buckets: int) -> Column:
    """Hash an array of strings to an array of bucket indices."""
    return F.transform(features, lambda feature: F.pmod(F.hash(feature), num_buckets))


def sum_weights_by_bucket(
    df: DataFrame, weights: Sequence[Column], num_buckets: int
) -> np.ndarray:
    """Sum each weight column by the buckets in `features`, returning a weight-by-bucket matrix."""
    weight_names = [f"weight_{index}" for index in range(len(weights))]
    sums = (
        df.select("features", *map(Column.alias, weights, weight_names))
        .select(F.explode("features").alias("bucket"), *weight_names)
        .groupBy("bucket")
        .sum(*weight_names)
        .toArrow()
    )
    totals = np.zeros((len(weights), num_buckets))
    totals[:, sums["bucket"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[1:]
    ]
    return totals


def make_scorer(
    spark: SparkSession, weights: np.ndarray
) -> Callable[[Column | str], Column]:
    """Return a UDF that sums each row of `weights` over an array of bucket indices."""
    broadcast_weights = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("array<double>")
    def compute_scores(features: pa.Array) -> pa.Array:
        buckets = features.flatten().to_numpy()
        row_indices = np.repeat(
            np.arange(len(features)), features.value_lengths().to_numpy()
        )
        sums = [
            np.bincount(row_indices, weight_row[buckets], len(features))
            for weight_row in broadcast_weights.value
        ]
        flat_scores = np.stack(sums, axis=1).astype(np.float64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat_scores.size + 1, len(sums), np.int32), flat_scores
        )

    return compute_scores


def argmax(scores_col: str) -> Column:
    """Return the zero-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores_col, F.array_max(scores_col)) - 1).cast("int")
