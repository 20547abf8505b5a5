"""A full-covariance Gaussian mixture model for data with several operating modes.

Each expectation-maximisation (EM) step is one pass that sums weighted moments. It differs from
MLlib's estimator in ways that matter for anomaly scoring: it works in log space, so extreme outliers
keep finite scores and meaningful membership probabilities; a variance floor stops a component from
collapsing onto a stuck sensor's value; and initialisation doesn't depend on the partitioning.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quadrille import filesystem
from quadrille.functions.arrays import apply_arrow_udf, to_matrix
from quadrille.operators.anomaly import kernels, moments
from quadrille.operators.anomaly.gaussian import Gaussian

log = logging.getLogger(__name__)

# Minimum variance of a component in any direction, as a fraction of the global variance.
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    weights: Sequence[float]
    components: Sequence[Gaussian]
    converged: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        width: int,
        k: int = 3,
        tolerance: float = 1e-3,
        max_steps: int = 1_000,
    ) -> GaussianMixture:
        """Run EM until the mean log-likelihood improves by less than ``tolerance``.

        If it is still improving after ``max_steps``, log a warning and set ``converged`` to false.
        """
        global_model = Gaussian.fit(df, width)
        if global_model.defect:
            return cls([1 / k] * k, [global_model] * k)
        vectors = moments.materialize_vectors(df, width, global_model.n)
        mixture = cls._around(global_model, k)
        prev_log_likelihood = -math.inf
        for _ in range(max_steps):
            mixture, log_likelihood = mixture._improve(vectors, global_model)
            if log_likelihood - prev_log_likelihood < tolerance:
                return mixture
            prev_log_likelihood = log_likelihood
        log.warning("the mixture has not converged after %d steps", max_steps)
        return replace(mixture, converged=False)

    @classmethod
    def _around(cls, global_model: Gaussian, k: int) -> GaussianMixture:
        """Initialise ``k - 1`` components along the principal axis, plus a wide one for outliers."""
        eigenvalues, eigenvectors = np.linalg.eigh(global_model.covariance)
        principal_axis = eigenvectors[:, -1] * math.sqrt(eigenvalues[-1])
        principal_axis *= np.sign(principal_axis[np.abs(principal_axis).argmax()])
        modes = [
            Gaussian(
                global_model.n,
                global_model.mean + offset * principal_axis,
                global_model.covariance / 2,
            )
            for offset in np.linspace(-1, 1, k - 1)
        ]
        raw_weights = np.array([1.0] * len(modes) + [0.2])
        outlier_component = Gaussian(
            global_model.n, global_model.mean, global_model.covariance * 4
        )
        return cls(raw_weights / raw_weights.sum(), [*modes, outlier_component])

    def _improve(
        self, vectors: DataFrame, global_model: Gaussian
    ) -> tuple[GaussianMixture, float]:
        """Run one EM step and return the updated mixture and the pre-update mean log-likelihood."""
        posterior = self._posterior()
        means = [component.mean for component in self.components]

        def compute_sufficient_stats(points: np.ndarray) -> np.ndarray:
            log_density, memberships = posterior(points)
            sums = [
                kernels.scatter_about(mean, points, weights)
                for mean, weights in zip(means, memberships, strict=True)
            ]
            return np.append(sums, log_density.sum())

        totals = moments.sum_over_batches(
            vectors, global_model.width, compute_sufficient_stats
        )
        sums = totals[:-1].reshape(len(means), global_model.width + 1, -1)
        sums[:, 0, 0] += np.finfo(np.float64).eps
        weights, components = [], []
        for weight, mean, scatter in map(kernels.centre_scatter, means, sums):
            covariance = scatter / weight + VARIANCE_FLOOR * global_model.covariance
            weights.append(weight / global_model.n)
            components.append(Gaussian(global_model.n, mean, covariance))
        return GaussianMixture(weights, components), totals[-1] / global_model.n

    def _posterior(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        return partial(
            kernels.posterior,
            self.weights,
            [component.bell for component in self.components],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the finite vectors with the most likely ``component``, ``membership`` and ``log_density``."""
        posterior = self._posterior()
        width = self.components[0].width

        def predict(features: pa.Array) -> pa.Array:
            log_density, memberships = posterior(to_matrix(features, width))
            return pa.StructArray.from_arrays(
                [
                    memberships.argmax(axis=0).astype(np.int32),
                    memberships.max(axis=0),
                    log_density,
                ],
                ["component", "membership", "log_density"],
            )

        schema = "component int, membership double, log_density double"
        prediction = apply_arrow_udf(predict, "features", schema)
        scored_df = moments.filter_finite_vectors(df, width).withColumn(
            "verdict", prediction
        )
        scored_df = scored_df.select(*df.columns, "verdict.*")
        return scored_df.limit(0) if self.components[0].defect else scored_df

    def save(self, spark: SparkSession, path: str) -> None:
        weighted_components = zip(self.weights, self.components, strict=True)
        components = [
            {"weight": weight, **component.describe()}
            for weight, component in weighted_components
        ]
        filesystem.write_json(
            spark, path, {"converged": self.converged, "components": components}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GaussianMixture:
        description = filesystem.read_json(spark, path)
        weights = [component["weight"] for component in description["components"]]
        return cls(
            weights,
            list(map(Gaussian.from_description, description["components"])),
            description["converged"],
        )
