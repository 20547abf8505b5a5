"""Per-group feature drift detection using the exact two-sample Kolmogorov-Smirnov test.

A group's empirical CDF only changes at its own values, so its maximum distance from the baseline CDF
occurs at or just below one of them. The baseline is therefore ranked once for all groups rather than
replicated per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from quadrille.operators.anomaly.moments import filter_finite_vectors
from quadrille.operators.ordering import with_running_totals
from quadrille.operators.skew import LookupTable, join_lookup
from quadrille.workspace import write_scratch_table

# KS critical value at the 1% significance level, before scaling by the two sample sizes.
CRITICAL_VALUE = 1.63


def build_drift_report(
    baseline: DataFrame, current: DataFrame, width: int, keys: Sequence[str]
) -> DataFrame:
    """Test each feature of each group in ``current`` for drift from ``baseline``.

    Returns ``n_baseline``, ``n``, ``distance`` and ``has_drifted`` per group and ``feature``. Only
    finite vectors with non-null keys are included. An empty baseline gives an empty result.
    """
    keys = list(keys)
    baseline = filter_finite_vectors(baseline, width)
    current = filter_finite_vectors(current.dropna(subset=keys), width)
    n_baseline = lit(baseline.count()).cast("bigint")
    value_counts = write_scratch_table(
        _explode_features(current, keys).groupBy(*keys, "feature", "value").count()
    )
    current_cumulative = with_running_totals(
        value_counts, [*keys, "feature"], ["value"], {"so_far": col("count")}
    )

    baseline_counts = (
        _explode_features(baseline, [])
        .withColumn("in_baseline", lit(True))
        .unionByName(value_counts.select("feature", "value"), allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(count("in_baseline").alias("baseline_count"))
    )
    baseline_cumulative = with_running_totals(
        baseline_counts,
        ["feature"],
        ["value"],
        {"baseline_so_far": col("baseline_count")},
    )
    joined_df = LookupTable.unbounded(baseline_cumulative).attach_to(
        current_cumulative, ["feature", "value"]
    )

    def cdf_distance(current_expr: str, baseline_expr: str) -> Column:
        return F.abs(
            expr(current_expr) / col("n") - try_divide(expr(baseline_expr), n_baseline)
        )

    max_distance = greatest(
        cdf_distance("so_far", "baseline_so_far"),
        cdf_distance("so_far - count", "baseline_so_far - baseline_count"),
    )
    threshold = CRITICAL_VALUE * sqrt(try_divide(lit(1), n_baseline) + 1 / col("n"))
    return (
        join_lookup(joined_df, current.groupBy(*keys).agg(count("*").alias("n")), keys)
        .filter(n_baseline > 0)
        .groupBy(*keys, "feature", n_baseline.alias("n_baseline"), "n")
        .agg(F.max(max_distance).alias("distance"))
        .withColumn("has_drifted", col("distance") > threshold)
    )


def _explode_features(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    return vectors.select(*keys, posexplode("features").alias("feature", "value"))
