import numpy as np
import pytest

from quadrille.operators.anomaly import thresholds
from tests.brute_force import ThresholdResult, find_best_threshold, sweep_thresholds
from tests.support import assert_same_rows


def create_scores_df(spark, scores, labels):
    rows = zip(map(float, scores), labels, strict=True)
    return spark.createDataFrame(list(rows), "score double, label int")


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        pytest.param([1, 1, 0, 0], (2, 1), id="the comparison is strict"),
        pytest.param([1, 1, 1, 0], (3, 1), id="the smallest wins a tie"),
        pytest.param([0, 0, 0, 0], (0, 0), id="no anomalies"),
        pytest.param([0, 0, 0, 1], (0, 0), id="the highest score is never flagged"),
        pytest.param([1, 2, 0, None], (1, 1), id="other labels only set the range"),
    ],
)
def test_select_threshold_matches_known_values(spark, labels, expected):
    assert (
        thresholds.select_threshold(
            create_scores_df(spark, [0, 1, 2, 4], labels), steps=4
        )
        == expected
    )


def test_threshold_curves_match_brute_force_sweep(spark, any_limits):
    rng = np.random.default_rng(0)
    grid = np.linspace(0.1, 0.7, 1001)
    cases = {
        "random": rng.exponential(size=200) ** 8,
        "on the candidates": grid[::5],
        "next to the candidates": [0.1, *np.nextafter(grid[1:-1:7], 0), 0.7],
        "constant": [0.3] * 5,
        "a few floats wide": 1 + np.arange(6) * 2.0**-52,
        "negative": -rng.exponential(size=50) * 1e6,
    }
    rows, expected_curve, expected_best = [], [], []
    for name, scores in cases.items():
        labels = rng.choice([0, 0, 1, 2], len(scores)).tolist()
        rows += [
            (name, float(score), label)
            for score, label in zip(scores, labels, strict=True)
        ]
        expected_curve += [
            (name, *result) for result in sweep_thresholds(scores, labels)
        ]
        expected_best += (
            [(name, *best)] if (best := find_best_threshold(scores, labels)).tp else []
        )
    scores_df = spark.createDataFrame(rows, "name string, score double, label int")
    columns = ["name", *ThresholdResult._fields]
    assert_same_rows(
        thresholds.compute_threshold_curve(scores_df, ["name"]).select(columns),
        expected_curve,
    )
    assert_same_rows(
        thresholds.select_best_thresholds(scores_df, ["name"]).select(columns),
        expected_best,
    )


def test_ranking_quality_counts_ties_as_half(spark):
    metrics_df = thresholds.ranking_quality(
        create_scores_df(spark, [1, 2, 2, 3, 0], [1, 1, 0, 0, None])
    )
    assert_same_rows(metrics_df, [(2, 2, 3.5 / 4, (1 + 2 / 3) / 2)])


def test_ranking_quality_is_null_for_single_class(spark):
    assert_same_rows(
        thresholds.ranking_quality(create_scores_df(spark, [1], [1])),
        [(1, 0, None, None)],
    )
