"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the most concentrated half of each group. It is computed
with concentration steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the half closest to
the current estimate, refit, and repeat while the determinant decreases. Each group is initialized
from both its mean and its median, and the fit with the lower determinant is selected.

A C-step does not sort the input rows. It aggregates their moments into narrow distance bins before
the shuffle, so a group of any size reaches its task as a few hundred rows. The bin containing the
cutoff is weighted proportionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.rows import with_fields
from feedtally.llm.workers import ship_library
from feedtally.operators.joins import lookup_join
from feedtally.sources.scratch import Scratch

# A group has converged when a step reduces its log determinant by less than this.
_MIN_GAIN = 0.05

# Width of each distance bin, in units of log(1 + squared distance).
_DISTANCE_BIN_WIDTH = 0.04

# The final reweighting step includes all rows within this distance quantile of the best fit.
_REWEIGHTING_QUANTILE = 0.999


@dataclass(frozen=True)
class RobustCovariance:
    """Robust mean and covariance estimator for the array column `vector`, grouped by `scope`.

    `floors` holds the minimum standard deviation of each feature. It keeps the covariance
    invertible when over half of a group has the same value, as happens with mostly-zero counts.
    """

    floors: Sequence[float]

    def fit(self, scratch: Scratch, df: DataFrame) -> DataFrame:
        """Return the row count `size`, `center` and row-major `scatter` matrix per `scope`."""
        models_df = scratch.table(self.inverted(self._starts(df)))
        n_active = n_models = models_df.count()
        support_size = F.least((F.col("size") + len(self.floors) + 1) / 2, "size")
        n_preceding = F.sum("n").over(
            Window.partitionBy("scope", "start").orderBy("shell")
        ) - F.col("n")
        support_weight = F.greatest(
            F.least((support_size - n_preceding) / F.col("n"), F.lit(1.0)), F.lit(0.0)
        )
        steps = []
        while n_active or not steps:
            refitted_df = self._estimate(
                self._shells(df, models_df), support_weight, coverage=0.5
            )
            steps.append(scratch.table(self.inverted(refitted_df), at_most=n_active))
            models_df = steps[-1].where(
                F.col("log_det") < F.col("previous") - _MIN_GAIN
            )
            n_active = models_df.count()

        log_det_rank = F.row_number().over(
            Window.partitionBy("scope").orderBy("log_det", "start")
        )
        ranked_df = reduce(DataFrame.union, steps).withColumn("place", log_det_rank)
        best_df = scratch.table(ranked_df.where(F.col("place") == 1), at_most=n_models)
        cutoff_bin = _distance_bin(
            F.lit(chi_square_quantile(_REWEIGHTING_QUANTILE, len(self.floors)))
        )
        inlier_weight = F.greatest(
            (F.col("shell") <= cutoff_bin).cast("double"), support_weight
        )
        reweighted_df = self._estimate(
            self._shells(df, best_df), inlier_weight, _REWEIGHTING_QUANTILE
        )
        return scratch.table(
            reweighted_df.select("scope", "size", "center", "scatter"), at_most=n_models
        )

    def inverted(self, models_df: DataFrame) -> DataFrame:
        """Add the inverse of `scatter` as `precision`, and its log determinant as `log_det`."""
        ship_library(models_df.sparkSession)
        n_features = len(self.floors)

        @F.arrow_udf("precision ARRAY<DOUBLE>, log_det DOUBLE")
        def invert(scatter: pa.Array) -> pa.Array:
            matrices = scatter.flatten().to_numpy().reshape(-1, n_features, n_features)
            inverses = pa.FixedSizeListArray.from_arrays(
                np.linalg.inv(matrices).ravel(), n_features**2
            )
            fields = [
                inverses.cast(pa.list_(pa.float64())),
                np.linalg.slogdet(matrices)[1],
            ]
            return pa.StructArray.from_arrays(fields, ["precision", "log_det"])

        return with_fields(models_df, invert("scatter"))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of `vector` given `center` and `precision`."""
        terms = (
            f"{1 if i == j else 2} * precision[{i * len(self.floors) + j}]"
            f" * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
            for i, j in self._pairs
        )
        return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))

    @property
    def _entries(self) -> range:
        return range(len(self.floors))

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(self._entries, 2))

    @property
    def _moments(self) -> dict[str, str]:
        """SQL expressions to sum over rows, keyed by output column name."""
        sums = {f"s{i}": f"vector[{i}]" for i in self._entries}
        products = {f"s{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in self._pairs}
        return {"n": "1D", **sums, **products}

    def _sums(self) -> list[Column]:
        return [
            F.expr(f"sum({expr}) AS {name}") for name, expr in self._moments.items()
        ]

    def _mean(self) -> Column:
        return F.expr(f"array({', '.join(f's{i} / n' for i in self._entries)})")

    def _covariance(self, factor: float) -> Column:
        elements = (
            f"{factor}D * (s{min(i, j)}_{max(i, j)} / n - s{i} * s{j} / n / n)"
            f" + {self.floors[i] ** 2 * (i == j)}D"
            for i in self._entries
            for j in self._entries
        )
        return F.expr(f"array({', '.join(elements)})")

    def _starts(self, df: DataFrame) -> DataFrame:
        # Round to limit the number of distinct values the exact median has to track.
        medians = (
            F.expr(f"median(rint(100 * vector[{i}])) / 100") for i in self._entries
        )
        totals_df = df.groupBy("scope").agg(
            *self._sums(), F.array(*medians).alias("median")
        )
        initial_estimates = F.stack(
            F.lit(2),
            *(F.lit("mean"), self._mean(), self._covariance(1.0)),
            *(F.lit("median"), F.col("median"), self._covariance(0.0)),
        )
        return totals_df.select(
            "scope", initial_estimates.alias("start", "center", "scatter")
        )

    def _shells(self, df: DataFrame, models_df: DataFrame) -> DataFrame:
        """Aggregate moments by model and distance bin."""
        prev_log_det = (
            F.col("log_det") if "previous" in models_df.columns else F.lit(math.inf)
        )
        params_df = models_df.select(
            "scope", "start", "center", "precision", prev_log_det.alias("previous")
        )
        return (
            lookup_join(df, params_df, ["scope"])
            .groupBy(
                "scope",
                "start",
                "previous",
                _distance_bin(self.squared_distance()).alias("shell"),
            )
            .agg(*self._sums())
            .withColumn("size", F.sum("n").over(Window.partitionBy("scope", "start")))
        )

    def _estimate(
        self, bins_df: DataFrame, weight: Column, coverage: float
    ) -> DataFrame:
        """Estimate mean and covariance from weighted bins, correcting for the trimmed tail."""
        n_features = len(self.floors)
        correction = coverage / _chi_square_cdf(
            chi_square_quantile(coverage, n_features), n_features + 2
        )
        group_cols = ("scope", "start", "size", "previous")
        totals_df = (
            bins_df.withColumn("weight", weight)
            .groupBy(*group_cols)
            .agg(*(F.expr(f"sum(weight * {name}) AS {name}") for name in self._moments))
        )
        center = self._mean().alias("center")
        scatter = self._covariance(correction).alias("scatter")
        return totals_df.select(*group_cols, center, scatter)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared distance that contains a normal vector with the given probability."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    shapes = (dof / 2 + step for step in range(int(value) + 60))
    log_half = math.log(value / 2)
    return math.fsum(
        math.exp(a * log_half - value / 2 - math.lgamma(a + 1)) for a in shapes
    )


def _distance_bin(squared_distance: Column) -> Column:
    return F.floor(F.log1p(squared_distance) / _DISTANCE_BIN_WIDTH)
