"""NumPy routines that executors apply to batches of vectors.

Only these objects are serialized into task closures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class GaussianKernel:
    """Precomputed Gaussian parameters for scoring.

    ``axes`` is the whitening matrix, with one row per direction of nonzero variance, scaled to unit
    variance. ``peak`` is the log density at the ``mean``.
    """

    mean: np.ndarray
    axes: np.ndarray
    peak: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> GaussianKernel:
        if not np.isfinite(covariance).all():
            covariance = np.zeros_like(covariance)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        is_nonzero = eigenvalues > len(mean) * np.finfo(
            np.float64
        ).eps * eigenvalues.max(initial=0)
        axes = eigenvectors.T[is_nonzero] / np.sqrt(eigenvalues[is_nonzero])[:, None]
        log_determinant = float(np.log(eigenvalues[is_nonzero]).sum())
        return cls(mean, axes, -(len(mean) * math.log(math.tau) + log_determinant) / 2)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row of ``points``."""
        # Unlike BLAS, einsum sums every row in the same order, so equal vectors get identical scores.
        whitened = np.einsum("ni,ki->nk", points - self.mean, self.axes)
        return np.einsum("nk,nk->n", whitened, whitened)

    def contributions(self, points: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to :meth:`distances`, which may be negative."""
        deviations = points - self.mean
        return deviations * (deviations @ self.axes.T @ self.axes)


def posterior(
    weights: Sequence[float], bells: Sequence[GaussianKernel], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points' mixture log densities and membership probabilities (one row per component)."""
    log_joint = np.array(
        [kernel.peak - kernel.distances(points) / 2 for kernel in bells]
    )
    log_joint += np.log(weights)[:, None]
    log_density = np.logaddexp.reduce(log_joint, axis=0)
    return log_density, np.exp(log_joint - log_density)


def scatter_about(
    origin: np.ndarray, points: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the count, sums and cross products of deviations from ``origin`` as one additive matrix."""
    augmented = np.column_stack([np.ones(len(points)), points - origin])
    return augmented.T @ (
        augmented if weights is None else augmented * weights[:, None]
    )


def centre_scatter(
    origin: np.ndarray, sums: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Convert :func:`scatter_about` output to the total weight, mean and centred scatter matrix.

    Overflow propagates as non-finite values, which :meth:`GaussianKernel.of` handles.
    """
    total_weight = sums[0, 0]
    shift = sums[0, 1:] / (total_weight or 1)
    with np.errstate(over="ignore", invalid="ignore"):
        scatter = sums[1:, 1:] - total_weight * np.outer(shift, shift)
        return total_weight, origin + shift, (scatter + scatter.T) / 2
