"""Means and covariances of a ``features`` column of fixed-width vectors, in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from quadrille.functions.arrays import to_matrix
from quadrille.functions.numeric import is_finite_vector
from quadrille.operators.anomaly.bivariate import (
    correlation,
    exact_mean,
    exact_variance,
)
from quadrille.tuning import get_num_partitions
from quadrille.workspace import checkpoint


def filter_finite_vectors(frame: DataFrame, width: int) -> DataFrame:
    """The rows whose ``features`` are exactly ``width`` finite numbers."""
    return frame.filter(is_finite_vector("features", width))


def filter_invalid_vectors(frame: DataFrame, width: int) -> DataFrame:
    """The rows that :func:`finite_vectors` leaves out."""
    return frame.filter(~is_finite_vector("features", width))


def summarize_features(
    frame: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Count, mean, sample variance and range of each ``feature`` within ``keys``."""
    return (
        filter_finite_vectors(frame, width)
        .select(*keys, posexplode("features").alias("feature", "value"))
        .groupBy(*keys, "feature")
        .agg(
            count("*").alias("n"),
            exact_mean("value").alias("mean"),
            exact_variance("value").alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_mean_vector(frame: DataFrame, width: int) -> np.ndarray:
    """The mean of the finite vectors, exact for a constant feature; zeros if there are none."""
    mean = np.zeros(width)
    for feature, value in (
        summarize_features(frame, width).select("feature", "mean").collect()
    ):
        mean[feature] = value
    return mean


def compute_group_moments(
    frame: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """One row per group that has vectors: ``n``, the ``mean`` and the sample ``covariance`` matrix.

    Each row of the matrix is its own aggregate group, which keeps the generated code small and
    spreads a large group over ``width`` reducers. Only the lower triangle is computed, so the matrix
    is exactly symmetric. It is exactly 0 along a constant feature, and full of nulls when ``n`` is 1.
    """
    with_each = [
        expr(f"covar_samp(value, features[{j}]) FILTER (WHERE i >= {j})")
        for j in range(width)
    ]
    matrix_rows = (
        filter_finite_vectors(frame, width)
        .select(*keys, "features", posexplode("features").alias("i", "value"))
        .groupBy(*keys, "i")
        .agg(
            count("*").alias("n"),
            exact_mean("value").alias("mean"),
            (F.min("value") < F.max("value")).alias("varies"),
            array(*with_each).alias("entries"),
        )
    )
    rows = col("rows")

    def entry(a: Column, b: Column) -> Column:
        lower = when(a["i"] >= b["i"], a["entries"][b["i"]]).otherwise(
            b["entries"][a["i"]]
        )
        return when(a["varies"] & b["varies"], lower).when(col("n") > 1, 0.0)

    row = struct("i", "mean", "varies", "entries")
    return (
        matrix_rows.groupBy(*keys, "n")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .select(
            *keys,
            "n",
            rows["mean"].alias("mean"),
            transform(rows, lambda a: transform(rows, lambda b: entry(a, b))).alias(
                "covariance"
            ),
        )
    )


def explode_matrix_entries(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Moments as one row per ``i, j``: ``n``, both means, ``covariance`` and ``correlation``."""
    matrix, mean, i, j = map(col, ("covariance", "mean", "i", "j"))
    indices = sequence(lit(0), size(mean) - 1)
    return (
        moments.withColumn("i", explode(indices))
        .withColumn("j", explode(indices))
        .select(
            *keys,
            i,
            j,
            "n",
            mean[i].alias("mean_i"),
            mean[j].alias("mean_j"),
            matrix[i][j].alias("covariance"),
            correlation(matrix[i][j], matrix[i][i], matrix[j][j]).alias("correlation"),
        )
    )


def accumulate_entries(entries: DataFrame, period: str) -> DataFrame:
    """Turn :func:`matrix_entries` of separate periods into those of each period and all before it.

    The scatter of pooled data is the scatter within the periods plus that of their means. Means are
    measured from the first period's, so a large common offset cancels before anything is squared.
    A period may come in several parts.
    """
    so_far = Window.partitionBy("i", "j").orderBy(period)
    origins = {f"origin_{side}": first(f"mean_{side}").over(so_far) for side in "ij"}
    shift_i, shift_j = (col(f"mean_{side}") - col(f"origin_{side}") for side in "ij")
    n = col("n")
    own_scatter = coalesce("covariance", lit(0.0)) * (n - 1)
    total, sum_i, sum_j, products = (
        F.sum(term).over(so_far)
        for term in (n, n * shift_i, n * shift_j, own_scatter + n * shift_i * shift_j)
    )
    pooled = entries.withColumns(origins).select(
        period,
        "i",
        "j",
        total.alias("n"),
        (col("origin_i") + sum_i / total).alias("mean_i"),
        (col("origin_j") + sum_j / total).alias("mean_j"),
        try_divide(products - sum_i * sum_j / total, total - 1).alias("covariance"),
    )
    return pooled.dropDuplicates([period, "i", "j"])


def materialize_vectors(frame: DataFrame, width: int, n_rows: int) -> DataFrame:
    """The finite vectors alone, spread evenly and stored for a fit that takes many passes."""
    vectors = filter_finite_vectors(frame, width).select("features")
    return checkpoint(
        vectors.repartition(get_num_partitions(frame.sparkSession, n_rows))
    )


def sum_over_batches(
    vectors: DataFrame, width: int, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Add up ``statistic`` of every batch of finite vectors, each given as a matrix.

    For work that is quadratic in the width and so belongs in BLAS. Each task emits one partial sum,
    the cluster adds them cell by cell, and only the model-sized total is collected.
    """

    def task_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = statistic(np.empty((0, width)))
        for batch in batches:
            total = total + statistic(to_matrix(batch["features"], width))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        vectors.mapInArrow(task_sum, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = statistic(np.empty((0, width)))
    total.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total
