"""Evaluation metrics: RMSE for predicted ratings, and precision and recall for recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from quadrille.functions.numeric import root_mean_square
from quadrille.operators.recommend.ratings import in_split


def compute_rating_errors(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics of ``prediction`` against ``rating``, grouped by ``keys``.

    ``rmse`` covers the ``n_scored`` rows with a non-null prediction, while ``rmse_all_rows`` also
    includes the other rows, treating their error as zero.
    """
    error = col("prediction") - col("rating")
    return predictions.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count("prediction").alias("n_scored"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(coalesce(error, lit(0.0))).alias("rmse_all_rows"),
        avg("rating").alias("rating_mean"),
        var_pop("rating").alias("rating_variance"),
    )


def with_constant_baseline(errors: DataFrame, constant: Column) -> DataFrame:
    """Add the RMSE of always predicting ``constant``, and the percentage improvement over it.

    ``errors`` is the output of :func:`compute_rating_errors`. The baseline RMSE is derived from the
    ratings' mean and variance, which avoids a second pass over the data.
    """
    baseline_rmse = sqrt(
        col("rating_variance") + F.pow(col("rating_mean") - constant, 2)
    )
    gain_pct = try_divide(100 * (baseline_rmse - col("rmse")), baseline_rmse)
    comparison = errors.withColumns(
        {"baseline_rmse": baseline_rmse, "gain_pct": gain_pct}
    )
    return comparison.drop("rating_mean", "rating_variance")


def compute_errors_by_split(predictions: DataFrame) -> DataFrame:
    """Compute error metrics per split (``set_name``), with ``train_mean`` as a constant baseline."""
    errors = compute_rating_errors(predictions, ["set_name"])
    # An unpartitioned window is safe here because there is only one row per split.
    train_mean = F.max(when(in_split("train"), col("rating_mean"))).over(
        Window.partitionBy()
    )
    return with_constant_baseline(
        errors.withColumn("train_mean", train_mean), col("train_mean")
    )


def precision_recall_at_k(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Compute mean ``precision`` and ``recall`` at ``k`` over the ``n_users`` in ``relevant``.

    Both inputs must hold distinct ``user_id, item_id`` pairs. Users without recommendations count as
    having zero hits.
    """
    hits = (
        relevant.join(
            recommendations.withColumn("hit", lit(True)), ["user_id", "item_id"], "left"
        )
        .groupBy("user_id")
        .agg(count("hit").alias("n_hits"), count("*").alias("n_relevant"))
    )
    return hits.agg(
        count("*").alias("n_users"),
        (avg("n_hits") / k).alias("precision"),
        avg(col("n_hits") / col("n_relevant")).alias("recall"),
    )
