"""Anomaly detection over many entities: one model per server, or one across all users or pages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if

from quadrille.operators.anomaly.gaussian import Gaussian, GroupGaussians
from quadrille.operators.anomaly.thresholds import select_best_thresholds, density
from quadrille.operators.skew import LookupTable
from quadrille.workspace import checkpoint

# Features are linearly dependent if a covariance eigenvalue is below this fraction of the largest.
_DEPENDENCE_TOLERANCE = 1e-13


def detect_per_group(
    train: DataFrame,
    validation: DataFrame,
    live: DataFrame,
    width: int,
    keys: Sequence[str],
    min_train: int = 20,
) -> DataFrame:
    """Fit a model, tune its threshold and count alerts per group, sharing passes across all groups.

    ``validation`` must have a ``label`` column. The result has ``n_train``, ``cov_rank``, ``epsilon``,
    ``f1`` and ``n_alerts``, the number of ``live`` rows with a density below the group's threshold.
    """
    keys = list(keys)
    gaussians = GroupGaussians.fit(train.dropna(subset=keys), width, keys, min_train)
    scored_df = gaussians.score(
        validation.select(*keys, "features", "label")
    ).withColumn("score", density())
    thresholds = LookupTable.of(
        select_best_thresholds(scored_df, keys).select(*keys, "epsilon", "f1")
    )
    alert_counts = (
        gaussians.score(thresholds.attach_to(live.select(*keys, "features"), keys))
        .groupBy(*keys)
        .agg(count_if(density() < col("epsilon")).alias("n_alerts"))
    )
    return (
        gaussians.models.rows.select(
            *keys, col("n").alias("n_train"), col("rank").alias("cov_rank")
        )
        .join(thresholds.rows, keys, "left")
        .join(alert_counts, keys, "left")
        .fillna(0, ["epsilon", "f1", "n_alerts"])
    )


def flag_outliers(
    df: DataFrame, feature_cols: Sequence[Column], max_distance2: float
) -> DataFrame:
    """Score each row against a Gaussian fitted to ``feature_cols`` of all rows and add ``is_unusual``.

    Returns no rows if the covariance is undefined or singular, since ``max_distance2`` assumes one
    degree of freedom per feature.
    """
    features_df = checkpoint(df.withColumn("features", array(*feature_cols)))
    model = Gaussian.fit(features_df, len(feature_cols))
    scored_df = model.score(features_df).withColumn(
        "is_unusual", col("distance2") > max_distance2
    )
    is_full_rank = np.linalg.matrix_rank(
        model.covariance, rtol=_DEPENDENCE_TOLERANCE
    ) == len(feature_cols)
    return (scored_df if is_full_rank else scored_df.limit(0)).drop("features")
