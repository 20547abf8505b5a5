"""Compare the multivariate model queries against NumPy reference implementations."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from quadrille.plans import loads, loads_sql, readings
from tests.brute_force import (
    ReferenceGaussian,
    find_best_threshold,
    to_matrix,
    filter_finite_vectors,
)
from tests.query_runs import LARGER_SAMPLE, ODD, parametrize_query
from tests.support import assert_same_rows, read_pandas, run_sql


def read_labelled_readings(folder):
    labels = read_pandas(folder, "reading_labels").astype({"label": float})
    return read_pandas(folder, "server_readings").merge(labels, "left", "reading_id")


def usable(folder):
    return filter_finite_vectors(read_labelled_readings(folder), 11)


def filter_by_set_name(df, set_name):
    return df[df.set_name == set_name]


def trained(df, n_features=11):
    return ReferenceGaussian(
        to_matrix(filter_by_set_name(df, "train").features, n_features)
    )


def compute_validation_scores(folder):
    """Yield the name, validation log densities and labels for each detector."""
    df = read_labelled_readings(folder)
    bivariate_df = df.assign(features=list(df[["latency", "throughput"]].to_numpy()))
    for name, features_df, n_features in (
        ("bivariate", bivariate_df, 2),
        ("multivariate", df, 11),
    ):
        features_df = filter_finite_vectors(features_df, n_features)
        validation = filter_by_set_name(features_df, "validation")
        scores = trained(features_df, n_features).log_density(
            to_matrix(validation.features, n_features)
        )
        yield name, scores, validation.label.to_numpy()


@parametrize_query(loads.multivariate_anomaly_job)
def test_multivariate_job(outcome):
    points = run_sql(outcome.folder, loads_sql.NUMBERED_FEATURES).to_pandas()
    labels = run_sql(outcome.folder, loads_sql.LABELLED_VALIDATION_POINTS).drop(
        ["features"]
    )
    points = points[points.dataset == "multivariate"].rename(
        columns={"file_kind": "set_name"}
    )
    model = trained(points)
    train = filter_by_set_name(points, "train")
    validation = filter_by_set_name(points, "validation").merge(
        labels.to_pandas(), "left", ["dataset", "row_id"]
    )
    best = find_best_threshold(
        np.exp(model.log_density(to_matrix(validation.features))), validation.label
    )
    scores = model.log_density(to_matrix(train.features))
    expected = train[["row_id", "features"]].assign(
        score=scores, epsilon=best.epsilon, f1=best.f1
    )
    assert best.tp
    assert_same_rows(
        outcome.rows,
        expected[np.exp(scores) < best.epsilon],
        absolute=0,
    )


@parametrize_query(readings.multivariate_scores)
def test_multivariate_scores(outcome):
    valid_df = usable(outcome.folder)
    model = trained(valid_df)
    points = to_matrix(valid_df.features)
    expected = valid_df[["reading_id"]].assign(
        a=model.distance2(points), b=model.log_density(points)
    )
    assert_same_rows(outcome.rows, expected)
    quarantined = pq.read_table(outcome.stored_file("quarantine"))
    assert len(quarantined) == len(read_labelled_readings(outcome.folder)) - len(
        valid_df
    )


@parametrize_query(readings.wide_gaussian_scores)
def test_wide_gaussian_scores(outcome):
    valid_df = filter_finite_vectors(
        read_pandas(outcome.folder, "embeddings"), 64, "embedding"
    )
    points = to_matrix(valid_df.embedding, 64)
    model = ReferenceGaussian(points)
    expected = valid_df[["vec_id"]].assign(
        a=model.distance2(points), b=model.log_density(points)
    )
    assert expected.a.sum() == pytest.approx((len(valid_df) - 1) * model.rank)
    assert_same_rows(outcome.rows, expected)


@parametrize_query(readings.detector_comparison)
def test_detector_comparison(outcome):
    expected = [
        (name, score_type, *find_best_threshold(values, labels))
        for name, scores, labels in compute_validation_scores(outcome.folder)
        for score_type, values in (("density", np.exp(scores)), ("log_density", scores))
    ]
    assert_same_rows(outcome.rows, expected, absolute=0)


@parametrize_query(readings.detector_ranking_quality)
def test_detector_ranking_quality(outcome):
    expected = []
    for name, scores, labels in compute_validation_scores(outcome.folder):
        positives, negatives = scores[labels == 1], scores[labels == 0]
        roc_auc = (np.sign(negatives[None] - positives[:, None]).mean() + 1) / 2
        tp, fp = (
            (class_scores <= positives[:, None]).sum(axis=1)
            for class_scores in (positives, negatives)
        )
        average_precision = (tp / (tp + fp)).mean()
        expected.append(
            (
                name,
                len(positives),
                len(negatives),
                float(roc_auc),
                float(average_precision),
            )
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_query(readings.host_anomaly_detection)
def test_detection_per_host(outcome):
    expected = []
    for host, host_df in usable(outcome.folder).groupby("host"):
        if len(filter_by_set_name(host_df, "train")) >= 20:
            model = trained(host_df)
            validation = filter_by_set_name(host_df, "validation")
            best = find_best_threshold(
                np.exp(model.log_density(to_matrix(validation.features))),
                validation.label,
            )
            live_densities = np.exp(
                model.log_density(
                    to_matrix(filter_by_set_name(host_df, "live").features)
                )
            )
            n_alerts = int((live_densities < best.epsilon).sum())
            expected.append(
                (host, model.n, model.rank, best.epsilon, best.f1, n_alerts)
            )
    assert expected
    assert_same_rows(outcome.rows, expected, absolute=0)


@parametrize_query(readings.outlier_explanations)
def test_outlier_explanations(outcome):
    valid_df = usable(outcome.folder)
    points = to_matrix(valid_df.features)
    explanations = zip(
        valid_df.reading_id,
        points,
        trained(valid_df).contributions(points),
        strict=True,
    )
    expected = [
        (
            reading_id,
            rank,
            int(i),
            float(point[i]),
            float(contributions[i]),
            float(contributions.sum()),
        )
        for reading_id, point, contributions in explanations
        if contributions.sum() > 31.26
        for rank, i in enumerate(np.argsort(-contributions)[:3], 1)
    ]
    assert expected
    assert_same_rows(outcome.rows, expected)


@parametrize_query(readings.trimmed_gaussian_fit)
def test_trimmed_fit(outcome):
    points = to_matrix(filter_by_set_name(usable(outcome.folder), "train").features)
    model = ReferenceGaussian(points)
    for _ in range(5):
        model = ReferenceGaussian(points[model.distance2(points) <= 31.26])
    assert model.n < len(points)
    expected = [
        (i, j, model.n, float(model.mean[i]), float(model.covariance[i, j]))
        for i in range(11)
        for j in range(i + 1)
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_query(readings.approx_density_quantiles)
def test_quantile_thresholds_are_within_rank_error_bound(outcome):
    train = filter_by_set_name(usable(outcome.folder), "train")
    model = trained(train)
    result = list(outcome.rows.to_pandas().itertuples(index=False))
    assert len(result) == 3 * train.host.nunique()
    for row in result:
        scores = np.sort(
            model.log_density(to_matrix(train[train.host == row.host].features))
        )
        positions = 1 + np.flatnonzero(np.isclose(scores, row.log_epsilon, rtol=1e-9))
        assert row.n == len(scores)
        assert np.abs(positions - row.alert_rate * row.n).min() <= 0.002 * row.n + 1


@parametrize_query(readings.mixture_anomaly_scores, LARGER_SAMPLE)
def test_mixture_fits_readings_better_than_single_gaussian(outcome):
    valid_df = usable(outcome.folder)
    baseline_log_density = (
        trained(valid_df)
        .log_density(to_matrix(filter_by_set_name(valid_df, "train").features))
        .mean()
    )
    result = outcome.rows.to_pandas()
    assert sorted(result.reading_id) == sorted(valid_df.reading_id)
    assert (
        set(result.component) == {0, 1, 2} and result.membership.between(1 / 3, 1).all()
    )
    assert (
        filter_by_set_name(result, "train").log_density.mean()
        >= baseline_log_density + 1
    )

    points = to_matrix(valid_df.features)
    log_joint = []
    for component in json.loads(outcome.stored_file("model.json").read_text())[
        "components"
    ]:
        deviations = points - component["mean"]
        covariance = np.array(component["covariance"])
        distance2 = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        log_joint.append(
            np.log(component["weight"])
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + distance2) / 2
        )
    log_density = np.logaddexp.reduce(log_joint)
    expected = valid_df[["reading_id", "set_name"]].assign(
        component=np.argmax(log_joint, axis=0),
        membership=np.exp(np.max(log_joint, axis=0) - log_density),
        log_density=log_density,
    )
    assert_same_rows(result, expected, rel=1e-6)


@parametrize_query(readings.mixture_anomaly_scores, ODD)
def test_mixture_scores_are_finite_with_constant_sensor_values(outcome):
    result = outcome.rows.to_pandas()
    assert (
        len(result) == len(usable(outcome.folder))
        and np.isfinite(result.log_density).all()
    )
