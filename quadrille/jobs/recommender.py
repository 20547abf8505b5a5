"""Tune and evaluate an ALS model on rating files, and recommend movies to one user."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadrille import filesystem
from quadrille.jobs.loads import load_catalogue, load_rating_feeds
from quadrille.operators.recommend.als import DEFAULT_SETTINGS, AlsSettings
from quadrille.operators.recommend.catalogue import with_titles
from quadrille.operators.recommend.evaluation import (
    with_constant_baseline,
    compute_rating_errors,
)
from quadrille.operators.recommend.factors import DEFAULT_TOP_K
from quadrille.operators.recommend.ratings import in_split, split
from quadrille.operators.recommend.selection import REG_PARAMS, tune
from quadrille.sources.quarantine import LENIENT, QuarantinePolicy
from quadrille.workspace import create_output_folder, write_scratch_table, write_table

log = logging.getLogger(__name__)

PERSONAL_USER_ID = 0


@dataclass(frozen=True)
class RecommendationResult:
    """The top-k recommendations, the personal ratings with titles, and the best model's metrics."""

    top: DataFrame
    own_ratings: DataFrame
    report: dict[str, float | None]


def recommend_from_files(
    spark: SparkSession,
    ratings_path: str,
    personal_path: str,
    catalogue_path: str,
    log_path: str,
    output_path: str | None = None,
    *,
    quarantine: QuarantinePolicy = LENIENT,
    user_id: int = PERSONAL_USER_ID,
    k: int = DEFAULT_TOP_K,
    exclude_seen: bool = False,
    reg_params: Sequence[float] = REG_PARAMS,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> RecommendationResult:
    """Split the ratings, tune regularisation on the validation set and recommend the top ``k``.

    Personal ratings are added to the training set after the split. The best model is evaluated on
    the test set without refitting, against a baseline that predicts the training mean. The tuning
    log at ``log_path`` is overwritten; ``output_path`` must not exist, and receives ``model``,
    ``top``, ``own_ratings`` and ``report.json``.
    """
    if output_path:
        filesystem.require_absent(spark, output_path)
    feeds = load_rating_feeds(
        spark, {"bulk": ratings_path, "personal": personal_path}, quarantine
    )
    catalogue = load_catalogue(spark, catalogue_path, quarantine)
    output_path = output_path or create_output_folder(spark, "recommendation")

    personal_ratings = feeds.filter(col("feed") == "personal").drop("feed")
    # Materialise the splits so that each scan does not recompute every rating's assignment.
    splits = write_scratch_table(
        split(feeds.filter(col("feed") == "bulk"), personal_ratings, settings.seed)
    )
    tuning = tune(splits, reg_params, settings)
    tuning.write_log(spark, log_path)
    model = tuning.model.save(f"{output_path}/model")

    errors = compute_rating_errors(model.predict(splits.filter(in_split("test"))))
    test_metrics = with_constant_baseline(errors, lit(tuning.train_mean)).first()
    report = {
        "best_reg": tuning.best_reg,
        "test_rmse": test_metrics.rmse,
        "baseline_rmse": test_metrics.baseline_rmse,
        "gain_pct": test_metrics.gain_pct,
    }

    user_ratings = feeds.filter(col("user_id") == user_id)
    recommendations = model.restricted(users=user_ratings, items=catalogue).top_items(
        k, seen=user_ratings if exclude_seen else None
    )
    recommendations = with_titles(recommendations, catalogue).select(
        "place", "item_id", "title", "score"
    )
    result = RecommendationResult(
        write_table(recommendations, f"{output_path}/top"),
        write_table(
            with_titles(personal_ratings, catalogue), f"{output_path}/own_ratings"
        ),
        report,
    )
    filesystem.write_json(spark, f"{output_path}/report.json", report)
    log.info(
        "regularisation %(best_reg)s gives a test error of %(test_rmse)s, "
        "%(gain_pct)s%% below the baseline",
        report,
    )
    return result
