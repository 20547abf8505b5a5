"""The two-dimensional Gaussian, fitted and scored with built-in expressions alone.

A fit is described by ``n``, ``mean_x``, ``mean_y``, ``var_x``, ``var_y`` and ``rho``. These are
either the fields of one :class:`BivariateGaussian` or the columns of a table of many fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from quadrille.functions.numeric import is_finite

METRICS = ("latency", "throughput")

# Rounding keeps the correlation of collinear points this close to 1 without making it 1.
_PERFECT_CORRELATION_THRESHOLD = 1 - 1e-13
# A small or nearly collinear baseline, such as a new server's, is too shaky to judge readings by.
MIN_BASELINE_SIZE = 10
MAX_BASELINE_CORRELATION = 0.9999


def filter_finite_points(
    frame: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    return frame.filter(is_finite_point(metrics))


def is_finite_point(metrics: Sequence[str] = METRICS) -> Column:
    x, y = metrics
    return is_finite(x) & is_finite(y)


def fit_groups(
    points: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """One fit per group, in a single partially aggregated pass.

    Variances are null for a single point and exactly 0 for a constant metric; ``rho`` is null then.
    """
    x, y = metrics
    fits = points.groupBy(*keys).agg(
        count("*").alias("n"),
        exact_mean(x).alias("mean_x"),
        exact_mean(y).alias("mean_y"),
        exact_variance(x).alias("var_x"),
        exact_variance(y).alias("var_y"),
        covar_samp(x, y).alias("covariance"),
    )
    return with_correlation(fits)


def exact_mean(name: str) -> Column:
    """Aggregate: the mean, free of rounding when all values are equal."""
    return when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))


def exact_variance(name: str) -> Column:
    """Aggregate: the sample variance, free of rounding when all values are equal."""
    return var_samp(name) * (F.min(name) < F.max(name)).cast("int")


def correlation(covariance: Column, var_x: Column, var_y: Column) -> Column:
    """Pearson's coefficient, kept within [-1, 1]; null if either variance is null or 0."""
    ratio = try_divide(covariance, sqrt(var_x * var_y))
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def with_correlation(fits: DataFrame) -> DataFrame:
    """Replace a ``covariance`` column by ``rho``."""
    rho = correlation(col("covariance"), col("var_x"), col("var_y"))
    return fits.withColumn("rho", rho).drop("covariance")


def is_reliable_baseline() -> Column:
    """Whether the fit in a row's columns can be trusted to judge that row."""
    varies = (col("var_x") > 0) & (col("var_y") > 0)
    return (
        (col("n") >= MIN_BASELINE_SIZE)
        & varies
        & (F.abs("rho") <= MAX_BASELINE_CORRELATION)
    )


def score_columns(
    x: Column, y: Column, fit: dict[str, Column] | None = None
) -> dict[str, Column]:
    """The squared Mahalanobis ``distance2`` and ``log_density`` under a fit, by default the row's."""
    field = fit.get if fit else col
    rho = field("rho")
    across = (x - field("mean_x")) / sqrt(field("var_x"))
    along = (y - field("mean_y")) / sqrt(field("var_y")) - rho * across
    unexplained = 1 - rho * rho
    distance2 = across * across + along * along / unexplained
    log_determinant = log(field("var_x")) + log(field("var_y")) + log(unexplained)
    log_density = -math.log(math.tau) - (log_determinant + distance2) / 2
    return {"distance2": distance2, "log_density": log_density}


@dataclass(frozen=True)
class BivariateGaussian:
    """One fit over two named columns."""

    metrics: Sequence[str]
    n: int
    mean_x: float | None
    mean_y: float | None
    var_x: float | None
    var_y: float | None
    rho: float | None

    @classmethod
    def fit(
        cls, points: DataFrame, metrics: Sequence[str] = METRICS
    ) -> BivariateGaussian:
        """Fit the rows in which both metrics are finite."""
        fitted = fit_groups(filter_finite_points(points, metrics), [], metrics).first()
        return cls(list(metrics), **fitted.asDict())

    @property
    def defect(self) -> str | None:
        """Why this fit has no density, if it has none."""
        if self.n < 2:
            return (
                f"there are {self.n} usable training points, and at least 2 are needed"
            )
        for name, variance in zip(self.metrics, (self.var_x, self.var_y), strict=True):
            if variance == 0:
                return f"{name} has zero variance"
            if not math.isfinite(variance):
                return f"{name} has values too large to square"
        if self.rho is None or abs(self.rho) >= _PERFECT_CORRELATION_THRESHOLD:
            return " and ".join(self.metrics) + " are perfectly correlated"
        return None

    def scores(self, *, shared_mean: bool = False) -> dict[str, Column]:
        """Expressions for ``distance2`` and ``log_density``, which are null if there is a defect.

        ``shared_mean`` centres both metrics on the first one's mean, to compare with detectors that
        were calibrated that way.
        """
        values = self.describe() | ({"mean_y": self.mean_x} if shared_mean else {})
        fit = {
            name: lit(None if self.defect else values[name]).cast("double")
            for name in ("mean_x", "mean_y", "var_x", "var_y", "rho")
        }
        return score_columns(*map(col, self.metrics), fit)

    def score(self, points: DataFrame, *, shared_mean: bool = False) -> DataFrame:
        """The finite points with their :meth:`scores`; none if the fit has a defect."""
        scored = filter_finite_points(points, self.metrics).withColumns(
            self.scores(shared_mean=shared_mean)
        )
        return scored.filter(lit(self.defect is None))

    def describe(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_description(cls, saved: dict[str, Any]) -> BivariateGaussian:
        return cls(**{field.name: saved[field.name] for field in fields(cls)})
