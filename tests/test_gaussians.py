import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from quadrille import filesystem
from quadrille.jobs.anomaly import (
    DegenerateModelError,
    detect_bivariate,
    detect_multivariate,
)
from quadrille.operators.anomaly import moments
from quadrille.operators.anomaly.bivariate import BivariateGaussian, fit_groups
from quadrille.operators.anomaly.fleet import flag_outliers
from quadrille.operators.anomaly.gaussian import (
    Gaussian,
    GroupGaussians,
    explain_outliers,
    fit_trimmed,
)
from quadrille.operators.anomaly.mixture import GaussianMixture
from quadrille.plans import readings
from tests.brute_force import ReferenceGaussian, find_best_threshold
from tests.support import assert_same_rows, get_physical_plan, write_text_file

SQUARE_POINTS = [(0, 10), (2, 10), (0, 12), (2, 12)]
DIAGONAL_POINTS = [(0, 0), (1, 1), (2, 2)]


def points(spark, pairs):
    rows = np.array(pairs, dtype=float).tolist()
    return spark.createDataFrame(rows, "latency double, throughput double")


def vectors(spark, rows):
    indexed_rows = list(enumerate(np.array(rows, dtype=float).tolist()))
    return spark.createDataFrame(indexed_rows, "id int, features array<double>")


def write_csv_file(path, rows):
    return write_text_file(path, [",".join(map(str, row)) for row in rows])


def test_bivariate_density_matches_hand_computed_values(spark):
    model = BivariateGaussian.fit(points(spark, SQUARE_POINTS))
    assert (model.n, model.mean_x, model.mean_y) == (4, 1, 11)
    assert (model.var_x, model.var_y, model.rho) == pytest.approx((4 / 3, 4 / 3, 0))
    centre_df = points(spark, [(1, 11)])
    peak = math.log(3 / (8 * math.pi))
    assert model.score(centre_df).first().log_density == pytest.approx(peak)
    assert model.score(
        centre_df, shared_mean=True
    ).first().log_density == pytest.approx(peak - 37.5)


def test_both_detectors_agree_in_two_dimensions(spark):
    sample = np.random.default_rng(0).normal(size=(50, 2)) @ [[2, 1], [0, 1]]
    points_df = points(spark, sample)
    vectors_df = vectors(spark, sample)
    assert_same_rows(
        BivariateGaussian.fit(points_df)
        .score(points_df)
        .select("distance2", "log_density"),
        Gaussian.fit(vectors_df, 2)
        .score(vectors_df)
        .select("distance2", "log_density"),
    )


def test_density_is_defined_for_singular_covariance(spark):
    model = Gaussian.fit(vectors(spark, DIAGONAL_POINTS), 2)
    assert model.rank == 1
    density = math.exp(model.score(vectors(spark, [(1, 1)])).first().log_density)
    assert density == pytest.approx(1 / (2 * math.pi * math.sqrt(2)))


@pytest.mark.parametrize("rows", [[], [(1, 2)], [(0.1, 0.7)] * 30])
def test_degenerate_model_returns_no_scores(spark, rows):
    assert (
        Gaussian.fit(vectors(spark, rows), 2)
        .score(vectors(spark, SQUARE_POINTS))
        .isEmpty()
    )
    assert (
        GaussianMixture.fit(vectors(spark, rows), 2)
        .score(vectors(spark, SQUARE_POINTS))
        .isEmpty()
    )
    assert (
        BivariateGaussian.fit(points(spark, rows))
        .score(points(spark, SQUARE_POINTS))
        .isEmpty()
    )


def test_constant_metric_has_exactly_zero_variance(spark):
    fit = fit_groups(
        points(spark, [(0.1, n) for n in range(333)]).repartition(7), []
    ).first()
    assert (fit.mean_x, fit.var_x, fit.rho) == (0.1, 0.0, None)


def test_covariance_is_numerically_stable_with_large_offset(spark):
    sample = np.random.default_rng(1).normal(size=(200, 3))
    shifted_df = vectors(spark, sample + 1e8)
    group_covariance = np.array(
        moments.compute_group_moments(shifted_df, 3).first().covariance
    )
    for covariance in (Gaussian.fit(shifted_df, 3).covariance, group_covariance):
        assert covariance == pytest.approx(np.cov(sample.T), abs=1e-6)
        assert (covariance == covariance.T).all()


@pytest.mark.parametrize("layout", ["forwards", "reversed", "in several files"])
def test_detects_collinear_feature_when_first_row_is_outlier(spark, tmp_path, layout):
    rng = np.random.default_rng(1)
    sample = np.round(rng.normal(50, 5, (20_000, 11)) * 1024) / 1024
    sample[0, :10] += np.round(rng.normal(0, 100, 10))
    sample[:, 10] = sample[:, 0] + sample[:, 1]
    df = vectors(spark, sample).selectExpr(
        "bigint(id) AS reading_id", "'train' AS set_name", "features"
    )
    partitioned_df = {
        "forwards": df.coalesce(1),
        "reversed": df.coalesce(1).sortWithinPartitions(desc("reading_id")),
        "in several files": df.repartition(5),
    }[layout]
    partitioned_df.write.parquet(f"{tmp_path}/server_readings.parquet")

    scores = (
        readings.multivariate_scores(spark, str(tmp_path))
        .toArrow()
        .sort_by("reading_id")
    )
    assert Gaussian.fit(partitioned_df, 11).rank == 10
    assert scores["log_density"].to_numpy() == pytest.approx(
        ReferenceGaussian(sample).log_density(sample)
    )


def test_group_scoring_uses_no_python_udfs(spark):
    df = vectors(spark, SQUARE_POINTS + DIAGONAL_POINTS).withColumn(
        "group", col("id") > 3
    )
    scored_df = GroupGaussians.fit(df, 2, ["group"]).score(df)
    expected = [
        ReferenceGaussian(np.array(group)).log_density(np.array(group))
        for group in (SQUARE_POINTS, DIAGONAL_POINTS)
    ]
    assert_same_rows(
        scored_df.select("id", "log_density"),
        enumerate(np.concatenate(expected).tolist()),
    )
    assert "Python" not in get_physical_plan(scored_df)


def test_mixture_reports_non_convergence_at_max_steps(spark, tmp_path, caplog):
    sample_df = vectors(spark, np.random.default_rng(4).normal(size=(60, 2)))
    path = str(tmp_path / "model.json")
    GaussianMixture.fit(sample_df, 2, max_steps=2).save(spark, path)
    assert (
        not GaussianMixture.load(spark, path).converged
        and "not converged after 2 steps" in caplog.text
    )


@pytest.mark.parametrize("deviation", [100.0, 1e-4])
def test_job_finds_outliers_when_densities_underflow_or_overflow(
    spark, tmp_path, deviation
):
    rng = np.random.default_rng(5)
    labels = (np.arange(1500) % 25 == 0).astype(int)
    train, validation = (
        rng.normal(0, deviation, (1500, 150)) * (1 + 9 * labels[:, None])
        for _ in range(2)
    )
    files = {"train": train, "validation": validation, "labels": labels[:, None]}
    detection = detect_multivariate(
        spark, *[write_csv_file(tmp_path / name, rows) for name, rows in files.items()]
    )

    model = ReferenceGaussian(train)
    max_log_density = model.log_density(validation).max()
    best = find_best_threshold(
        np.exp(model.log_density(validation) - max_log_density), labels
    )
    log_epsilon = math.log(best.epsilon) + max_log_density
    outlier_ids = sorted(row.row_id for row in detection.outliers.collect())
    assert abs(max_log_density) > 750 and set(np.flatnonzero(labels)) <= set(
        outlier_ids
    )
    assert outlier_ids == list(np.flatnonzero(model.log_density(train) < log_epsilon))
    assert detection.report["log_epsilon"] == pytest.approx(log_epsilon)
    assert detection.report["f1"] == pytest.approx(best.f1)


def test_log_grid_separates_high_dimensional_outliers_from_inliers(spark, tmp_path):
    labels = (np.arange(1500) % 25 == 0).astype(int)
    sample = np.random.default_rng(6).normal(0, 100, (1500, 150)) * (
        1 + 9 * labels[:, None]
    )
    points_path = write_csv_file(tmp_path / "x", sample)
    labels_path = write_csv_file(tmp_path / "y", labels[:, None])
    detection = detect_multivariate(
        spark, points_path, points_path, labels_path, log_grid=True
    )
    assert sorted(row.row_id for row in detection.outliers.collect()) == list(
        np.flatnonzero(labels)
    )
    assert detection.report["f1"] == 1


def test_overflow_in_one_group_does_not_affect_other_groups(spark):
    df = vectors(spark, [*SQUARE_POINTS, (1e200, 0), (0, 1), (2, 2)]).withColumn(
        "wild", col("id") > 3
    )
    scored_df = GroupGaussians.fit(df, 2, ["wild"]).score(df)
    assert sorted(row.id for row in scored_df.collect()) == [0, 1, 2, 3]
    assert "too large" in Gaussian.fit(df, 2).defect
    assert (
        "too large" in BivariateGaussian.fit(points(spark, [(1e200, 0), (0, 1)])).defect
    )


def test_filtering_on_score_evaluates_udf_once(spark):
    df = vectors(spark, SQUARE_POINTS)
    outliers_df = Gaussian.fit(df, 2).score(df).filter(col("distance2") > 1)
    assert get_physical_plan(outliers_df).count("ArrowEvalPython") == 1


def test_task_closures_do_not_capture_unrelated_modules(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "unpicklable", spark, raising=False)
    df = vectors(spark, SQUARE_POINTS)
    assert (
        explain_outliers(df, fit_trimmed(df, 2, 9.0, refits=1), 0.0, k=1).count() == 4
    )
    assert GaussianMixture.fit(df, 2, max_steps=1).score(df).count() == 4


def test_collinear_features_produce_no_outliers(spark):
    x = col("id") / 7
    assert flag_outliers(spark.range(50), [x, 0.3 * x + 1], 13.82).isEmpty()


def test_mixture_recovers_modes_regardless_of_partitioning(spark, tmp_path):
    rng = np.random.default_rng(2)
    modes = [
        rng.normal(-6, 1, (300, 3)),
        rng.normal(6, 1, (150, 3)),
        rng.normal(0, 20, (50, 3)),
    ]
    sample_df = vectors(spark, np.vstack(modes))
    GaussianMixture.fit(sample_df, 3).save(spark, str(tmp_path / "model.json"))
    loaded_model = GaussianMixture.load(spark, str(tmp_path / "model.json"))
    assert loaded_model.converged and loaded_model.weights == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.02
    )
    assert loaded_model.components[0].mean == pytest.approx([-6] * 3, abs=0.3)
    refitted_model = GaussianMixture.fit(
        sample_df.orderBy(desc("id")).repartition(3), 3
    )
    assert refitted_model.weights == pytest.approx(loaded_model.weights)
    outlier = loaded_model.score(vectors(spark, [(1e5, 0, 0)])).first()
    assert outlier.component == 2 and math.isfinite(outlier.log_density)


def test_job_infers_feature_count_and_reports_model(spark, tmp_path):
    rng = np.random.default_rng(3)
    labels = (np.arange(80) % 10 == 0).astype(int)
    train, validation = (
        rng.normal(size=(80, 5)) * (1 + 4 * labels[:, None]) for _ in range(2)
    )
    detection = detect_multivariate(
        spark,
        write_csv_file(tmp_path / "train", train),
        write_csv_file(tmp_path / "validation", validation),
        write_csv_file(tmp_path / "labels", labels[:, None]),
        str(tmp_path / "out"),
    )
    model = ReferenceGaussian(train)
    best = find_best_threshold(np.exp(model.log_density(validation)), labels)
    expected = np.flatnonzero(np.exp(model.log_density(train)) < best.epsilon)
    assert sorted(row.row_id for row in detection.outliers.collect()) == list(expected)

    report = json.loads((tmp_path / "out/report.json").read_text())
    assert report == detection.report
    assert (report["n"], report["n_outliers"]) == (80, len(expected))
    assert (report["epsilon"], report["f1"]) == pytest.approx((best.epsilon, best.f1))
    assert report["mean"] == pytest.approx(model.mean)
    assert report["variance"] == pytest.approx(train.var(axis=0, ddof=1))
    assert np.array(report["covariance"]) == pytest.approx(model.covariance)


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(0.1, 1), (0.1, 2), (0.1, 4)], "latency has zero variance"),
        ([(0.1 * n, 5 - 0.3 * n) for n in range(9)], "perfectly correlated"),
        ([(1, 2)], "at least 2"),
    ],
)
def test_bivariate_job_raises_descriptive_error_for_degenerate_model(
    spark, tmp_path, rows, complaint
):
    path = write_csv_file(tmp_path / "points", rows)
    with pytest.raises(DegenerateModelError, match=complaint):
        detect_bivariate(spark, path, path, write_text_file(tmp_path / "labels", ["1"]))
