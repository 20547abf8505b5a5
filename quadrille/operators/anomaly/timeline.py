"""Per-host time series anomaly detection: anomaly episodes and rolling baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from quadrille.functions.times import to_epoch_day
from quadrille.operators.anomaly import bivariate
from quadrille.operators.ordering import with_running_totals
from quadrille.operators.skew import join_lookup


def find_anomaly_episodes(scored_df: DataFrame, is_flagged: Column) -> DataFrame:
    """Return one row per maximal run of a host's consecutive flagged readings, by event time.

    Uses gaps and islands: readings in the same run share a running count of unflagged readings.
    """
    order_cols = ["taken_at", "reading_id"]
    timeline = scored_df.dropna(subset=["host", "taken_at"]).select(
        "host", *order_cols, "log_density", is_flagged.alias("flagged")
    )
    unflagged_counter = {"run": (~col("flagged")).cast("int")}
    return (
        with_running_totals(timeline, ["host"], order_cols, unflagged_counter)
        .filter("flagged")
        .groupBy("host", "run")
        .agg(
            F.min(struct(*order_cols))["reading_id"].alias("first_reading_id"),
            F.min("taken_at").alias("started_at"),
            F.max("taken_at").alias("ended_at"),
            count("*").alias("n_readings"),
            F.min("log_density").alias("min_log_density"),
        )
        .select(
            "first_reading_id",
            "host",
            "started_at",
            "ended_at",
            "n_readings",
            "min_log_density",
        )
    )


def score_against_recent_days(
    readings: DataFrame, days: int = 7, metrics: Sequence[str] = bivariate.METRICS
) -> DataFrame:
    """Add ``n_baseline`` and ``log_density`` using the host's fit over the previous ``days`` days.

    Readings are pre-aggregated to one fit per host and day, and only those fits are pooled into
    rolling windows. The density is null where the baseline is too small or degenerate.
    """
    points = bivariate.filter_finite_points(readings, metrics).dropna(
        subset=["host", "taken_at"]
    )
    points = points.withColumn("day", to_epoch_day("taken_at"))
    target_days = sequence(col("day") + 1, col("day") + days)
    daily_fits = bivariate.fit_groups(points, ["host", "day"], metrics)
    baselines = _pool_fits(
        daily_fits.withColumn("day", explode(target_days)), ["host", "day"]
    )
    log_density = bivariate.score_columns(*map(col, metrics))["log_density"]
    return join_lookup(points, baselines, ["host", "day"], "left").select(
        *readings.columns,
        coalesce("n", lit(0)).alias("n_baseline"),
        when(bivariate.is_reliable_baseline(), log_density).alias("log_density"),
    )


def _pool_fits(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the few fits in each ``keys`` group into a single fit over all their points."""
    n, total_n = col("n"), F.sum("n")
    origins = {
        f"origin_{axis}": F.min(f"mean_{axis}").over(Window.partitionBy(*keys))
        for axis in "xy"
    }
    shift_x, shift_y = (col(f"mean_{axis}") - col(f"origin_{axis}") for axis in "xy")

    def pool_covariance(fit_covariance: Column, a: Column, b: Column) -> Column:
        sum_of_products = F.sum(
            coalesce(fit_covariance, lit(0.0)) * (n - 1) + n * a * b
        )
        return try_divide(
            sum_of_products - F.sum(n * a) * F.sum(n * b) / total_n, total_n - 1
        )

    var_x, var_y = col("var_x"), col("var_y")
    pooled_fits = (
        fits.withColumns(origins)
        .groupBy(*keys)
        .agg(
            total_n.alias("n"),
            (F.min("origin_x") + F.sum(n * shift_x) / total_n).alias("mean_x"),
            (F.min("origin_y") + F.sum(n * shift_y) / total_n).alias("mean_y"),
            pool_covariance(var_x, shift_x, shift_x).alias("var_x"),
            pool_covariance(var_y, shift_y, shift_y).alias("var_y"),
            pool_covariance(col("rho") * sqrt(var_x * var_y), shift_x, shift_y).alias(
                "covariance"
            ),
        )
    )
    return bivariate.with_correlation(pooled_fits)
