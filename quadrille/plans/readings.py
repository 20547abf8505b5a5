"""Queries over server readings: models, scores, thresholds and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, pmod

from quadrille import filesystem
from quadrille.jobs.incremental import DailyGaussians
from quadrille.operators.anomaly import (
    bivariate,
    gaussian,
    moments,
    thresholds,
    timeline,
)
from quadrille.operators.anomaly.bivariate import BivariateGaussian
from quadrille.operators.anomaly.drift import build_drift_report
from quadrille.operators.anomaly.fleet import detect_per_group
from quadrille.operators.anomaly.gaussian import Gaussian
from quadrille.operators.anomaly.mixture import GaussianMixture
from quadrille.operators.anomaly.thresholds import density
from quadrille.operators.stacking import union_with_source
from quadrille.sources.replay import ReplayFeed, batches
from quadrille.sources.tables import (
    EMBEDDING_WIDTH,
    READING_WIDTH,
    read_table,
    create_report_table,
)
from quadrille.streaming import readings as streams
from quadrille.workspace import create_output_folder

# Fleet-wide density threshold; readings below it are flagged as anomalies.
ALERT_DENSITY_THRESHOLD = 1e-4
# 99.9th percentile of the squared Mahalanobis distance for an 11-dimensional Gaussian.
OUTLIER_DISTANCE_SQ = 31.26
# Target fractions of readings to flag with unsupervised thresholds.
ALERT_RATES = (0.01, 0.05, 0.1)

_DETECTORS = ("bivariate", "multivariate")


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean, variance and range per dataset split, to monitor drift."""
    return moments.summarize_features(
        _load_readings(spark, folder), READING_WIDTH, ["set_name"]
    )


def feature_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training features' covariance and correlation matrices, one row per entry."""
    moments_df = moments.compute_group_moments(
        _load_readings(spark, folder, "train"), READING_WIDTH
    )
    entries_df = moments.explode_matrix_entries(moments_df.filter(col("n") > 1))
    return entries_df.select("i", "j", "n", "covariance", "correlation")


def bivariate_fit_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a bivariate Gaussian to latency and throughput for each host."""
    points_df = bivariate.filter_finite_points(
        _load_readings(spark, folder, "train")
    ).dropna(subset="host")
    return bivariate.fit_groups(points_df, ["host"]).toDF(
        "host",
        "n",
        "mean_latency",
        "mean_throughput",
        "var_latency",
        "var_throughput",
        "rho",
    )


def bivariate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reading's log density, plus a variant centring throughput on the mean latency."""
    model = _fit_bivariate_model(spark, folder)
    shared_mean_score = model.scores(shared_mean=True)["log_density"].alias(
        "log_density_shared_mean"
    )
    return model.score(_load_readings(spark, folder)).select(
        "reading_id", "log_density", shared_mean_score
    )


def multivariate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Save the full-covariance model, quarantine invalid readings and score the valid ones."""
    output_dir = create_output_folder(spark, "multivariate-model")
    _fit_multivariate_model(spark, folder).save(spark, f"{output_dir}/model.json")
    readings_df = _load_readings(spark, folder)
    moments.filter_invalid_vectors(readings_df, READING_WIDTH).write.parquet(
        f"{output_dir}/quarantine"
    )
    scored_df = Gaussian.load(spark, f"{output_dir}/model.json").score(readings_df)
    return scored_df.select("reading_id", "distance2", "log_density")


def wide_gaussian_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a Gaussian to all embeddings and return each one's squared distance and log density."""
    vectors_df = read_table(spark, folder, "embeddings").toDF("vec_id", "features")
    scored_df = Gaussian.fit(vectors_df, EMBEDDING_WIDTH).score(vectors_df)
    return scored_df.select("vec_id", "distance2", "log_density")


def trimmed_gaussian_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit a Gaussian five times, excluding outliers, and return its covariance's lower triangle."""
    train_df = _load_readings(spark, folder, "train").select("features")
    model = gaussian.fit_trimmed(train_df, READING_WIDTH, OUTLIER_DISTANCE_SQ)
    entries = [
        {
            "i": i,
            "j": j,
            "n_kept": model.n,
            "mean_i": model.mean[i],
            "covariance": row[j],
        }
        for i, row in enumerate(model.covariance)
        for j in range(i + 1)
        if model.n > 1
    ]
    return create_report_table(
        spark, entries, "i int, j int, n_kept bigint, mean_i double, covariance double"
    )


def mixture_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Save a three-component Gaussian mixture and return each reading's component and log density."""
    model_path = f"{create_output_folder(spark, 'mixture')}/model.json"
    GaussianMixture.fit(
        _load_readings(spark, folder, "train"), READING_WIDTH, k=3
    ).save(spark, model_path)
    scored_df = GaussianMixture.load(spark, model_path).score(
        _load_readings(spark, folder)
    )
    return scored_df.select(
        "reading_id", "set_name", "component", "membership", "log_density"
    )


def gaussian_model_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge readings into a stored model in batches of whole days and return every daily version."""
    models = DailyGaussians(
        spark, create_output_folder(spark, "daily-models"), READING_WIDTH
    )
    for batch_df in batches(
        _load_readings(spark, folder), "received_at", whole_days=True
    ):
        models.merge(batch_df)
    return models.read()


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bivariate detector's precision, recall and F1 at every candidate threshold."""
    return thresholds.compute_threshold_curve(
        _score_validation_readings(_fit_bivariate_model(spark, folder), spark, folder)
    )


def threshold_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate threshold selection with five-fold cross-validation on the validation readings."""
    n_folds = 5
    scored_df = _score_validation_readings(
        _fit_bivariate_model(spark, folder), spark, folder
    )
    fold = pmod("reading_id", lit(n_folds)).cast("int")
    return thresholds.cross_validate_threshold(
        scored_df.withColumn("fold", fold), n_folds
    )


def detector_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Select each detector's best threshold on both a density and a log-density grid."""
    score_exprs = {"density": density(), "log_density": col("log_density")}
    score_map = map_from_arrays(lit(list(score_exprs)), array(*score_exprs.values()))
    scored_df = _score_with_both_detectors(spark, folder).select(
        "detector", "label", explode(score_map).alias("score_kind", "score")
    )
    keys = ["detector", "score_kind"]
    combinations = [
        {"detector": name, "score_kind": kind}
        for name in _DETECTORS
        for kind in score_exprs
    ]
    return (
        create_report_table(spark, combinations, "detector string, score_kind string")
        .join(thresholds.select_best_thresholds(scored_df, keys), keys, "left")
        .fillna(0.0, ["epsilon", "f1"])
        .select(*keys, "step", "epsilon", "f1", "tp", "fp", "fn")
    )


def detector_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each detector's ROC AUC and average precision on the labelled validation readings."""
    scored_df = _score_with_both_detectors(spark, folder).withColumnRenamed(
        "log_density", "score"
    )
    return (
        create_report_table(
            spark, [{"detector": name} for name in _DETECTORS], "detector string"
        )
        .join(thresholds.ranking_quality(scored_df, ["detector"]), "detector", "left")
        .fillna(0, ["n_positive", "n_negative"])
    )


def confusion_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-host confusion counts and classification metrics at the fleet-wide threshold."""
    scored_df = _score_validation_readings(
        _fit_bivariate_model(spark, folder), spark, folder
    )
    labelled_df = scored_df.filter(col("label").isin(0, 1) & col("host").isNotNull())
    return thresholds.with_classification_metrics(
        thresholds.compute_confusion_counts(labelled_df, _is_flagged(), ["host"])
    )


def host_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a multivariate model, tune a threshold and count live alerts separately for each host."""
    return detect_per_group(
        _load_readings(spark, folder, "train"),
        _with_labels(_load_readings(spark, folder, "validation"), folder),
        _load_readings(spark, folder, "live"),
        READING_WIDTH,
        ["host"],
    )


def host_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test each host's live features for drift from the fleet-wide training distribution."""
    train_df, live_df = (
        _load_readings(spark, folder, set_name) for set_name in ("train", "live")
    )
    report_df = build_drift_report(train_df, live_df, READING_WIDTH, ["host"])
    return report_df.withColumnsRenamed({"n_baseline": "n_train", "n": "n_live"})


def outlier_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that contribute most to each outlier's distance."""
    readings_df = _load_readings(spark, folder).select("reading_id", "features")
    model = _fit_multivariate_model(spark, folder)
    return gaussian.explain_outliers(readings_df, model, OUTLIER_DISTANCE_SQ).select(
        "reading_id", "place", "feature", "feature_value", "contribution", "distance2"
    )


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each host's consecutive flagged readings into anomaly episodes."""
    scored_df = _fit_bivariate_model(spark, folder).score(_load_readings(spark, folder))
    return timeline.find_anomaly_episodes(scored_df, _is_flagged())


def rolling_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reading's log density against a baseline of its host's previous seven days."""
    scored_df = timeline.score_against_recent_days(
        _load_readings(spark, folder).drop("features"), days=7
    )
    return scored_df.select("reading_id", "n_baseline", "log_density")


def approx_density_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unsupervised per-host thresholds from low quantiles of the training scores."""
    train_df = _load_readings(spark, folder, "train").dropna(subset="host")
    scored_df = (
        _fit_multivariate_model(spark, folder)
        .score(train_df)
        .withColumnRenamed("log_density", "score")
    )
    quantiles_df = thresholds.compute_quantile_thresholds(
        scored_df, ALERT_RATES, ["host"]
    )
    return quantiles_df.withColumnRenamed("epsilon", "log_epsilon")


def anomaly_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and save a detector, replay the live readings through it, and return its alerts."""
    output_dir = create_output_folder(spark, "alerts")
    model = _fit_bivariate_model(spark, folder)
    threshold = thresholds.select_threshold(
        _score_validation_readings(model, spark, folder)
    )
    streams.Detector(model, threshold.epsilon).save(
        spark, f"{output_dir}/detector.json"
    )
    feed = ReplayFeed(_load_readings(spark, folder, "live"), "received_at")
    stream = streams.AlertStream(
        spark, feed.inbox, output_dir, f"{output_dir}/detector.json"
    )
    stream.replay(feed)
    return stream.alerts.read()


def host_window_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the readings and aggregate them into six-hour windows per host, dropping late data."""
    feed = ReplayFeed(_load_readings(spark, folder), "received_at")
    stream = streams.PeriodSummaryStream(
        spark, feed.inbox, create_output_folder(spark, "host-periods")
    )
    stream.replay(feed)
    return stream.periods.read()


def running_host_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the readings, scoring each against all earlier readings from the same host."""
    feed = ReplayFeed(_load_readings(spark, folder), "received_at")
    stream = streams.OnlineLearningStream(
        spark, feed.inbox, create_output_folder(spark, "host-models")
    )
    stream.replay(feed)
    return stream.scores.read()


def label_feedback_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the reading and label streams together and return the detector's daily confusion counts."""
    output_dir = create_output_folder(spark, "label-feedback")
    detector_path = f"{output_dir}/detector.json"
    streams.Detector(_fit_bivariate_model(spark, folder), ALERT_DENSITY_THRESHOLD).save(
        spark, detector_path
    )
    readings_feed = ReplayFeed(_load_readings(spark, folder), "received_at")
    labels_feed = ReplayFeed(read_table(spark, folder, "reading_labels"), "labelled_at")
    stream = streams.FeedbackStream(
        spark, readings_feed.inbox, output_dir, detector_path, labels_feed.inbox
    )
    stream.replay(readings_feed, labels_feed)
    filesystem.write_json(
        spark, f"{output_dir}/report.json", {"n_late": stream.n_late()}
    )
    return stream.daily_confusion()


def _load_readings(
    spark: SparkSession, folder: str, set_name: str | None = None
) -> DataFrame:
    readings_df = read_table(spark, folder, "server_readings")
    return readings_df.filter(col("set_name") == set_name) if set_name else readings_df


def _fit_bivariate_model(spark: SparkSession, folder: str) -> BivariateGaussian:
    return BivariateGaussian.fit(_load_readings(spark, folder, "train"))


def _fit_multivariate_model(spark: SparkSession, folder: str) -> Gaussian:
    return Gaussian.fit(_load_readings(spark, folder, "train"), READING_WIDTH)


def _with_labels(readings_df: DataFrame, folder: str) -> DataFrame:
    labels_df = read_table(readings_df.sparkSession, folder, "reading_labels")
    return readings_df.join(
        labels_df.select("reading_id", "label"), "reading_id", "left"
    )


def _score_validation_readings(
    model: BivariateGaussian, spark: SparkSession, folder: str
) -> DataFrame:
    """Return the validation readings with their ``label`` and their density as ``score``."""
    scored_df = model.score(_load_readings(spark, folder, "validation"))
    return _with_labels(scored_df.withColumn("score", density()), folder)


def _score_with_both_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each validation reading's ``log_density`` per ``detector``, with its ``label``."""
    validation_df = _load_readings(spark, folder, "validation")
    models = (
        _fit_bivariate_model(spark, folder),
        _fit_multivariate_model(spark, folder),
    )
    scores_by_detector = {
        name: model.score(validation_df).select("reading_id", "log_density")
        for name, model in zip(_DETECTORS, models, strict=True)
    }
    return _with_labels(union_with_source(scores_by_detector, "detector"), folder)


def _is_flagged() -> Column:
    return density() < ALERT_DENSITY_THRESHOLD
