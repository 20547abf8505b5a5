"""Selection and evaluation of alert thresholds.

The input has a ``score`` and a ``label``. A score strictly below the threshold predicts an anomaly.
Label 1 is an anomaly and 0 is normal; rows with any other label only widen the candidate range.

All candidate thresholds are evaluated in one pass: each row is binned at the first candidate that
flags it, and cumulative sums over that small histogram give every candidate's confusion counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from quadrille.operators.ordering import with_running_totals
from quadrille.operators.skew import join_lookup
from quadrille.workspace import checkpoint, materialize, materialize_with_metrics

STEPS = 1_000


class Threshold(NamedTuple):
    epsilon: float
    f1: float


def density(log_unit: float = 0.0) -> Column:
    """Convert the ``log_density`` column to a density, in units of ``exp(log_unit)``."""
    return exp(col("log_density") - log_unit)


def compute_threshold_curve(
    scored_df: DataFrame, keys: Sequence[str] = (), steps: int = STEPS
) -> DataFrame:
    """Compute confusion counts and metrics at ``steps + 1`` thresholds per group.

    The thresholds are evenly spaced over the group's score range. ``is_best`` marks the first
    ``step`` with the highest ``f1``, unless that F1 is 0.
    """
    # A group's histogram has at most steps + 2 bins, so it fits in one map.
    counts_by_step = map_from_entries(
        collect_list(struct("step", struct("positives", "negatives")))
    )
    dense_histogram = (
        _build_score_histogram(scored_df, keys, steps)
        .groupBy(*keys, "lowest", "highest")
        .agg(counts_by_step.alias("bars"))
        .withColumn("step", explode(sequence(lit(0), lit(steps + 1))))
        .withColumn("bar", try_element_at("bars", "step"))
        .select(*keys, "lowest", "highest", "step", "bar.*")
        .fillna(0, ["positives", "negatives"])
    )
    return _evaluate_thresholds(dense_histogram, keys, steps)


def select_best_thresholds(
    scored_df: DataFrame, keys: Sequence[str] = (), steps: int = STEPS
) -> DataFrame:
    """Return the threshold with the best F1 per group, omitting groups with no true positives.

    F1 only changes at a step that flags more rows, so empty bins are never generated.
    """
    return (
        _evaluate_thresholds(
            _build_score_histogram(scored_df, keys, steps), keys, steps
        )
        .filter("is_best")
        .drop("is_best")
    )


def select_threshold(scored_df: DataFrame, steps: int = STEPS) -> Threshold:
    """Return the threshold with the best F1 overall, or zeros if none yields a true positive."""
    best_rows = (
        select_best_thresholds(scored_df, steps=steps).select("epsilon", "f1").collect()
    )
    return Threshold(*best_rows[0]) if best_rows else Threshold(0.0, 0.0)


def cross_validate_threshold(
    scored_df: DataFrame, n_folds: int, steps: int = STEPS
) -> DataFrame:
    """Hold out each ``fold`` (0 to ``n_folds - 1``), tune on the rest and evaluate on that fold."""
    scored_df = checkpoint(scored_df.select("fold", "score", "label"))
    other_folds = array_remove(sequence(lit(0), lit(n_folds - 1)), col("fold"))
    fold_thresholds = select_best_thresholds(
        scored_df.withColumn("fold", explode(other_folds)), ["fold"], steps
    )
    folds = scored_df.sparkSession.range(n_folds).select(
        col("id").cast("int").alias("fold")
    )
    # Add one unlabelled placeholder row per fold so that empty folds still appear in the result.
    validation_df = join_lookup(
        scored_df.unionByName(folds, allowMissingColumns=True),
        fold_thresholds.select("fold", "epsilon", col("f1").alias("tuning_f1")),
        ["fold"],
        "left",
    ).fillna(0.0, ["epsilon", "tuning_f1"])
    counts = compute_confusion_counts(
        validation_df, col("score") < col("epsilon"), ["fold", "epsilon", "tuning_f1"]
    )
    return with_classification_metrics(counts).drop(
        "tn", "precision_rate", "recall_rate"
    )


def compute_quantile_thresholds(
    scored_df: DataFrame,
    alert_rates: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute unsupervised thresholds: ``epsilon`` is the ``alert_rate`` quantile of ``n`` scores.

    The quantiles come from mergeable sketches, with a rank error of at most ``n / accuracy``.
    """
    rates = lit(list(alert_rates))
    return (
        scored_df.groupBy(*keys)
        .agg(
            count("score").alias("n"),
            percentile_approx("score", rates, accuracy).alias("at"),
        )
        .select(
            "*", explode(map_from_arrays(rates, "at")).alias("alert_rate", "epsilon")
        )
        .select(*keys, "alert_rate", "n", "epsilon")
    )


def compute_confusion_counts(
    labelled_df: DataFrame, is_flagged: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for a prediction, grouped by ``keys``."""
    is_positive = col("label") == 1
    is_negative = col("label") == 0
    return labelled_df.groupBy(*keys).agg(
        count_if(is_flagged & is_positive).alias("tp"),
        count_if(is_flagged & is_negative).alias("fp"),
        count_if(~is_flagged & is_positive).alias("fn"),
        count_if(~is_flagged & is_negative).alias("tn"),
    )


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add precision and recall (null where undefined) and ``f1`` (0 with no true positives)."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts.withColumns(
        {
            "precision_rate": try_divide(tp, tp + fp),
            "recall_rate": try_divide(tp, tp + fn),
            "f1": coalesce(try_divide(2 * tp, 2 * tp + fp + fn), lit(0.0)),
        }
    )


def ranking_quality(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``roc_auc`` and ``average_precision``; null unless both classes are present."""
    label = col("label")
    counts_by_score = checkpoint(
        scored_df.filter(label.isin(0, 1) & col("score").isNotNull())
        .groupBy(*keys, "score")
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )
    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    concordant_pairs = F.sum(negatives * (tp - positives / 2))
    precision_sum = F.sum(positives * (tp / (tp + fp)))
    return (
        with_running_totals(
            counts_by_score, keys, ["score"], {"tp": positives, "fp": negatives}
        )
        .groupBy(*keys)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
                "roc_auc"
            ),
            when(n_negative > 0, try_divide(precision_sum, n_positive)).alias(
                "average_precision"
            ),
        )
    )


def _build_score_histogram(
    scored_df: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    label = col("label")
    return (
        _with_score_range(
            scored_df.select(*keys, "score", label).dropna(subset="score"), keys
        )
        .groupBy(*keys, "lowest", "highest", _first_flagging_step(steps).alias("step"))
        .agg(
            count_if(label == 1).alias("positives"),
            count_if(label == 0).alias("negatives"),
        )
    )


def _evaluate_thresholds(
    histogram: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    step = col("step")
    window = Window.partitionBy(*keys, "lowest", "highest")
    tp, fp = (
        F.sum(column).over(window.orderBy(step))
        for column in ("positives", "negatives")
    )
    counts = histogram.withColumns(
        {"tp": tp, "fp": fp, "fn": F.sum("positives").over(window) - tp}
    )
    is_top_ranked = row_number().over(window.orderBy(desc("f1"), step)) == 1
    return with_classification_metrics(counts.filter(step <= steps)).select(
        *keys,
        step,
        _threshold_at_step(step, steps).alias("epsilon"),
        *["tp", "fp", "fn", "precision_rate", "recall_rate", "f1"],
        (is_top_ranked & (col("tp") > 0)).alias("is_best"),
    )


def _with_score_range(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        scored_df, bounds = materialize_with_metrics(
            scored_df, lowest=F.min("score"), highest=F.max("score")
        )
        return scored_df.withColumns(
            {name: lit(bound).cast("double") for name, bound in bounds.items()}
        )
    scored_df = materialize(scored_df)
    bounds = scored_df.groupBy(*keys).agg(
        F.min("score").alias("lowest"), F.max("score").alias("highest")
    )
    return join_lookup(scored_df, bounds, keys)


def _threshold_at_step(step: Column, steps: int) -> Column:
    min_score = col("lowest")
    max_score = col("highest")
    interpolated = least(
        min_score + step * ((max_score - min_score) / steps), max_score
    )
    return when(step < steps, interpolated).otherwise(max_score)


def _first_flagging_step(steps: int) -> Column:
    """Return the number of candidate thresholds at or below the score.

    Dividing by the step size is almost always correct. Where floating-point rounding puts the score
    on the wrong side of a candidate, fall back to a binary search using the exact comparison.
    """
    score = col("score")
    min_score = col("lowest")
    max_score = col("highest")

    def meets_threshold(step: Column) -> Column:
        return _threshold_at_step(step, steps) <= score

    def advance_search(acc: Column, stride: Column) -> Column:
        return when(meets_threshold(acc + stride - 1), acc + stride).otherwise(acc)

    estimated_step = (
        try_divide(score - min_score, max_score - min_score) * steps
    ).try_cast("int")
    strides = [1 << bit for bit in reversed(range(steps.bit_length()))]
    return (
        when(score >= max_score, steps + 1)
        .when(
            meets_threshold(estimated_step) & ~meets_threshold(estimated_step + 1),
            estimated_step + 1,
        )
        .otherwise(aggregate(lit(strides), lit(0), advance_search))
    )
