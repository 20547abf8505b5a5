"""Detect outliers in a measurement file, using a threshold tuned on labelled validation data."""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quadrille import filesystem
from quadrille.jobs.loads import load_measurements
from quadrille.operators.anomaly.bivariate import METRICS, BivariateGaussian
from quadrille.operators.anomaly.gaussian import Gaussian
from quadrille.operators.anomaly.thresholds import density, select_threshold
from quadrille.sources.formats import infer_width
from quadrille.sources.quarantine import LENIENT, QuarantinePolicy
from quadrille.sources.text import read_lines
from quadrille.workspace import (
    materialize_with_metrics,
    create_output_folder,
    observe_metrics,
    write_table,
)

log = logging.getLogger(__name__)

_LOG_MAX_DOUBLE = math.log(sys.float_info.max)


class DegenerateModelError(ValueError):
    """Raised when no valid density can be fitted to the training data."""


@dataclass(frozen=True)
class DetectionResult:
    """The persisted training outliers and a report of the model, threshold and outlier count.

    If ``epsilon`` underflows or overflows a double, ``log_epsilon`` still gives the threshold.
    """

    outliers: DataFrame
    report: dict[str, Any]


def detect_bivariate(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    labels_path: str,
    output_path: str | None = None,
    *,
    quarantine: QuarantinePolicy = LENIENT,
    shared_mean: bool = False,
) -> DetectionResult:
    """Detect outliers in ``latency,throughput`` records.

    Labels are matched to validation records by line number. ``outliers`` and ``report.json`` are
    written to ``output_path``, which must not exist. For ``shared_mean``, see
    :meth:`BivariateGaussian.score`.
    """

    def unpack_features(df: DataFrame) -> DataFrame:
        metric_cols = [col("features")[i].alias(name) for i, name in enumerate(METRICS)]
        return df.select("row_id", *metric_cols)

    output_path = _check_output_path(spark, output_path)
    inputs = _load_inputs(
        spark, train_path, validation_path, labels_path, len(METRICS), quarantine
    )
    model = BivariateGaussian.fit(unpack_features(inputs["train"]))
    return _detect_outliers(
        inputs,
        model,
        lambda df: model.score(unpack_features(df), shared_mean=shared_mean),
        output_path,
    )


def detect_multivariate(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    labels_path: str,
    output_path: str | None = None,
    *,
    quarantine: QuarantinePolicy = LENIENT,
    width: int | None = None,
    log_grid: bool = False,
) -> DetectionResult:
    """Detect outliers like :func:`detect_bivariate`, with any number of features.

    ``width`` defaults to the most common feature count in the training data. With about a dozen
    features or more, densities span so many orders of magnitude that a linear grid is too coarse.
    ``log_grid`` spaces the candidate thresholds by log density instead.
    """
    output_path = _check_output_path(spark, output_path)
    width = width or infer_width(read_lines(spark, train_path))
    if not width:
        raise DegenerateModelError(f"there are no training points in {train_path}")
    inputs = _load_inputs(
        spark, train_path, validation_path, labels_path, width, quarantine
    )
    model = Gaussian.fit(inputs["train"], width)
    return _detect_outliers(inputs, model, model.score, output_path, log_grid)


def _check_output_path(spark: SparkSession, output_path: str | None) -> str:
    if output_path is None:
        return create_output_folder(spark, "anomalies")
    filesystem.require_absent(spark, output_path)
    return output_path


def _load_inputs(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    labels_path: str,
    width: int,
    quarantine: QuarantinePolicy,
) -> dict[str, DataFrame]:
    feature_files = {
        "train": (train_path, width),
        "validation": (validation_path, width),
    }
    return load_measurements(spark, feature_files, {"labels": labels_path}, quarantine)


def _detect_outliers(
    inputs: dict[str, DataFrame],
    model: BivariateGaussian | Gaussian,
    score_fn: Callable[[DataFrame], DataFrame],
    output_path: str,
    log_grid: bool = False,
) -> DetectionResult:
    if model.defect:
        raise DegenerateModelError(f"cannot fit a Gaussian: {model.defect}")
    # High-dimensional densities underflow or overflow, so normalise them by the maximum density.
    validation_df, validation_metrics = materialize_with_metrics(
        score_fn(inputs["validation"]).select("row_id", "log_density"),
        highest=F.max("log_density"),
    )
    log_scale = validation_metrics["highest"] or 0.0
    score = col("log_density") if log_grid else density(log_scale)
    labelled_df = validation_df.withColumn("score", score).join(
        inputs["labels"], "row_id", "left"
    )
    threshold = select_threshold(labelled_df)
    log_epsilon = None
    if threshold.f1:
        log_epsilon = (
            threshold.epsilon if log_grid else math.log(threshold.epsilon) + log_scale
        )
    epsilon = (
        0.0 if log_epsilon is None else math.exp(min(log_epsilon, _LOG_MAX_DOUBLE))
    )
    threshold_summary = {"epsilon": epsilon, "f1": threshold.f1}

    outliers_df, observation = observe_metrics(
        score_fn(inputs["train"])
        .filter((score < threshold.epsilon) & lit(threshold.f1 > 0))
        .withColumns({name: lit(value) for name, value in threshold_summary.items()})
        .drop("distance2"),
        n_outliers=count("*"),
    )
    outliers_df = write_table(outliers_df, f"{output_path}/outliers")
    report = (
        model.describe()
        | threshold_summary
        | {"log_epsilon": log_epsilon}
        | observation.get
    )
    filesystem.write_json(
        outliers_df.sparkSession, f"{output_path}/report.json", report
    )
    log.info(
        "%(n_outliers)d of %(n)d points lie below epsilon %(epsilon).6g (F1 %(f1).4f)",
        report,
    )
    return DetectionResult(outliers_df, report)
