"""Full-covariance Gaussian models over a ``features`` column of any width."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from quadrille import filesystem
from quadrille.functions.arrays import apply_arrow_udf, to_lists, to_matrix
from quadrille.functions.numeric import dot
from quadrille.operators.anomaly import moments
from quadrille.operators.anomaly.kernels import (
    GaussianKernel,
    centre_scatter,
    scatter_about,
)
from quadrille.operators.skew import LookupTable


@dataclass(frozen=True, eq=False)
class Gaussian:
    """A multivariate Gaussian with a mean and covariance estimated from ``n`` vectors.

    Zero-variance directions, such as a stuck sensor's, are excluded from the inverse and the
    determinant, so a singular covariance still gives a density.
    """

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int) -> Gaussian:
        """Estimate the mean and sample covariance of the finite vectors, using zeros if undefined."""
        vectors = moments.filter_finite_vectors(df, width).select("features")
        # Centre on the mean first to avoid catastrophic cancellation, which could hide a singularity.
        origin = moments.compute_mean_vector(vectors, width)
        sums = moments.sum_over_batches(vectors, width, partial(scatter_about, origin))
        return cls._from_scatter(origin, sums)

    def refit_within(self, vectors: DataFrame, max_distance2: float) -> Gaussian:
        """Refit to the vectors within ``max_distance2`` of this model's mean. Input must be finite."""
        kernel = self.bell

        def compute_inlier_scatter(points: np.ndarray) -> np.ndarray:
            return scatter_about(
                kernel.mean, points[kernel.distances(points) <= max_distance2]
            )

        sums = moments.sum_over_batches(vectors, self.width, compute_inlier_scatter)
        return self._from_scatter(self.mean, sums)

    @classmethod
    def _from_scatter(cls, origin: np.ndarray, sums: np.ndarray) -> Gaussian:
        n, mean, scatter = centre_scatter(origin, sums)
        return cls(
            round(n), mean, scatter / (n - 1) if n > 1 else np.zeros_like(scatter)
        )

    @property
    def width(self) -> int:
        return len(self.mean)

    @cached_property
    def bell(self) -> GaussianKernel:
        return GaussianKernel.of(self.mean, self.covariance)

    @property
    def rank(self) -> int:
        return len(self.bell.axes)

    @property
    def defect(self) -> str | None:
        """The reason the model is degenerate (has no density), or ``None`` if it is valid."""
        if self.n < 2:
            return (
                f"there are {self.n} usable training points, and at least 2 are needed"
            )
        return (
            None
            if self.rank
            else "the training points are all equal, or too large to square"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the finite vectors with ``distance2`` and ``log_density``, or no rows if degenerate."""
        kernel, width = self.bell, self.width

        def compute_distances(features: pa.Array) -> pa.Array:
            return pa.array(kernel.distances(to_matrix(features, width)))

        scored_df = (
            moments.filter_finite_vectors(df, self.width)
            .withColumn(
                "distance2", apply_arrow_udf(compute_distances, "features", "double")
            )
            .withColumn("log_density", kernel.peak - col("distance2") / 2)
        )
        return scored_df.limit(0) if self.defect else scored_df

    def contributions(self) -> Column:
        """Return an array of each feature's contribution to ``distance2``, which may be negative."""
        kernel, width = self.bell, self.width

        def compute_contributions(features: pa.Array) -> pa.Array:
            return to_lists(kernel.contributions(to_matrix(features, width)))

        return apply_arrow_udf(compute_contributions, "features", "array<double>")

    def describe(self) -> dict[str, Any]:
        return {
            "n": self.n,
            "mean": self.mean.tolist(),
            "variance": self.covariance.diagonal().tolist(),
            "covariance": self.covariance.tolist(),
        }

    @classmethod
    def from_description(cls, description: dict[str, Any]) -> Gaussian:
        return cls(
            description["n"],
            np.array(description["mean"]),
            np.array(description["covariance"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(spark, path, self.describe())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Gaussian:
        return cls.from_description(filesystem.read_json(spark, path))


def fit_trimmed(
    df: DataFrame, width: int, max_distance2: float, refits: int = 5
) -> Gaussian:
    """Iteratively refit to the previous model's inliers, re-evaluating all vectors each time."""
    model = Gaussian.fit(df, width)
    vectors = moments.materialize_vectors(df, width, model.n)
    for _ in range(refits):
        if model.n < 2:
            break
        model = model.refit_within(vectors, max_distance2)
    return model


def explain_outliers(
    df: DataFrame, model: Gaussian, min_distance2: float, k: int = 3
) -> DataFrame:
    """Return the top ``k`` contributing features for each vector beyond ``min_distance2``."""
    sort_keys = transform(
        "parts",
        lambda contribution, i: struct(
            (-contribution).alias("order"), i.alias("feature")
        ),
    )
    feature_index = col("part.feature")
    return (
        model.score(df)
        .filter(col("distance2") > min_distance2)
        .withColumn("parts", model.contributions())
        .select(
            "*", posexplode(F.slice(sort_array(sort_keys), 1, k)).alias("place", "part")
        )
        .withColumns(
            {
                "place": col("place") + 1,
                "feature": feature_index,
                "feature_value": col("features")[feature_index],
                "contribution": col("parts")[feature_index],
            }
        )
        .drop("parts", "part")
    )


@dataclass(frozen=True)
class GroupGaussians:
    """One Gaussian per group, in a lookup table of the keys, ``n``, ``rank`` and scoring parameters."""

    models: LookupTable
    keys: Sequence[str]
    width: int

    @classmethod
    def fit(
        cls, df: DataFrame, width: int, keys: Sequence[str], min_n: int = 2
    ) -> GroupGaussians:
        """Fit a model for every group with at least ``min_n`` finite vectors that are not all equal."""

        def decompose(matrices: pa.Array) -> pa.Array:
            covariances = to_matrix(matrices.flatten(), width).reshape(-1, width, width)
            kernels = [
                GaussianKernel.of(np.zeros(width), covariance)
                for covariance in covariances
            ]
            columns = {
                "rank": pa.array([len(kernel.axes) for kernel in kernels], pa.int32()),
                "peak": pa.array([kernel.peak for kernel in kernels], pa.float64()),
                "axes": pa.array(
                    [kernel.axes.tolist() for kernel in kernels],
                    pa.list_(pa.list_(pa.float64())),
                ),
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        decomposition = apply_arrow_udf(
            decompose, "covariance", "rank int, peak double, axes array<array<double>>"
        )
        models_df = (
            moments.compute_group_moments(df, width, keys)
            .filter(col("n") >= max(min_n, 2))
            .withColumn("shape", decomposition)
            .select(*keys, "n", "mean", "shape.*")
            .filter(col("rank") > 0)
        )
        return cls(LookupTable.of(models_df), keys, width)

    def score(self, df: DataFrame) -> DataFrame:
        """Return the finite vectors of fitted groups with ``log_density`` under their group's model."""

        def add_squared_projection(acc: Column, axis: Column) -> Column:
            return acc + F.pow(dot(axis, col("deviations"), self.width), 2)

        deviations = array(
            *[expr(f"features[{i}] - mean[{i}]") for i in range(self.width)]
        )
        log_density = (
            col("peak") - aggregate("axes", lit(0.0), add_squared_projection) / 2
        )
        return (
            self.models.attach_to(
                moments.filter_finite_vectors(df, self.width), self.keys
            )
            .withColumn("deviations", deviations)
            .select(*df.columns, log_density.alias("log_density"))
        )
