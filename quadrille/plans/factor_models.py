"""Queries that train and evaluate matrix factorisation models and serve their recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from quadrille.jobs.serving import publish_recommendations
from quadrille.operators.recommend import als, ratings, selection
from quadrille.operators.recommend.als import DEFAULT_SETTINGS, AlsSettings
from quadrille.operators.recommend.baselines import recommend_popular_items
from quadrille.operators.recommend.catalogue import with_titles
from quadrille.operators.recommend.evaluation import precision_recall_at_k
from quadrille.operators.recommend.factors import (
    DEFAULT_TOP_K,
    FactorModel,
    build_normal_equations,
)
from quadrille.operators.recommend.ratings import RATING_COLUMNS, in_split
from quadrille.operators.recommend.reasons import with_explanations
from quadrille.operators.stacking import union_with_source
from quadrille.plans.inputs import (
    read_movie_catalogue,
    rating_sets,
    read_usable_ratings,
)
from quadrille.sources.replay import ReplayFeed
from quadrille.sources.tables import read_table
from quadrille.streaming.recommendations import RecommendationStream
from quadrille.workspace import checkpoint, create_output_folder, write_table

BACKTEST_MONTHS = (date(2025, 4, 1), date(2025, 5, 1), date(2025, 6, 1))
# Minimum number of ratings for a movie to be included in the similarity search.
MIN_NEIGHBOUR_RATINGS = 10
IMPLICIT_SETTINGS = AlsSettings(implicit=True)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all ratings and return the saved model's user and movie factors."""
    ratings_df = read_usable_ratings(spark, folder)
    model = _train_and_save_model(ratings_df)
    factors_by_side = {
        "user": _count_ratings(ratings_df, "user_id").join(model.users, "id"),
        "item": _count_ratings(ratings_df, "item_id").join(model.items, "id"),
    }
    return union_with_source(factors_by_side, "side")


def als_tuning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and validation error per regularisation value, and save the log and best model."""
    tuning_result = selection.tune(rating_sets(spark, folder))
    output_dir = create_output_folder(spark, "tuning")
    tuning_result.write_log(spark, f"{output_dir}/tuning.log")
    tuning_result.model.save(f"{output_dir}/model")
    return tuning_result.table(spark)


def als_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search over rank and regularisation using three-fold cross-validation."""
    param_grid = [
        AlsSettings(rank, reg_param) for rank in (5, 10) for reg_param in (0.1, 1.0)
    ]
    return selection.cross_validate(
        read_usable_ratings(spark, folder), param_grid, n_folds=3
    )


def als_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest monthly retraining, reporting each month's error and how many ratings were cold starts."""
    return selection.backtest(read_usable_ratings(spark, folder), BACKTEST_MONTHS)


def als_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each held-out rating with its prediction, which is null for cold-start users and movies."""
    splits_df = ratings.split(read_usable_ratings(spark, folder))
    predictions_df = _train_and_save_model(splits_df.filter(in_split("train"))).predict(
        splits_df.filter(in_split("test"))
    )
    return predictions_df.select(
        *RATING_COLUMNS, isnull("prediction").alias("is_cold"), "prediction"
    )


def als_top_ten_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each user's top ten unrated catalogue movies, with titles."""
    ratings_df = read_usable_ratings(spark, folder)
    movies_df = read_movie_catalogue(spark, folder)
    return publish_recommendations(
        _train_and_save_model(ratings_df),
        ratings_df,
        movies_df,
        create_output_folder(spark, "recommendations"),
    )


def recommendation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten unrated movies, each with the rated movie contributing most to its score."""
    ratings_df = read_usable_ratings(spark, folder)
    base_model = als.train(ratings_df)
    reg_param = DEFAULT_SETTINGS.reg_param
    user_equations = build_normal_equations(
        ratings_df, "user_id", base_model.items, base_model.rank, reg_param
    )
    # Re-solve the user factors in double precision so that each score equals the sum of its contributions.
    model = FactorModel(
        user_equations.solutions().drop("n_ratings"), base_model.items, base_model.rank
    )
    model = model.save(create_output_folder(spark, "factor-model"))
    recommendations_df = model.restricted(
        items=read_movie_catalogue(spark, folder)
    ).top_items(seen=ratings_df)
    return with_explanations(recommendations_df, ratings_df, model, reg_param)


def als_movie_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-scoring users for each movie, excluding those who have already rated it."""
    ratings_df = read_usable_ratings(spark, folder)
    return _train_and_save_model(ratings_df).top_users(seen=ratings_df)


def als_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the factors and ten nearest neighbours in latent space for each movie with enough ratings."""
    ratings_df = read_usable_ratings(spark, folder)
    model = _train_and_save_model(ratings_df)
    eligible_df = _count_ratings(ratings_df, "item_id").filter(
        col("n_ratings") >= MIN_NEIGHBOUR_RATINGS
    )
    movie_factors_df = checkpoint(eligible_df.join(model.items, "id"))
    neighbours_df = FactorModel(
        model.users, movie_factors_df, model.rank
    ).similar_items()
    return neighbours_df.join(
        movie_factors_df.withColumnRenamed("id", "item_id"), "item_id"
    ).select("item_id", "place", "n_ratings", "factors", "other_item_id", "similarity")


def als_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare precision and recall at 10 for the model and a popularity baseline on held-out liked movies."""
    splits_df = checkpoint(ratings.split(read_usable_ratings(spark, folder)))
    train_df = splits_df.filter(~in_split("test"))
    model = _train_and_save_model(train_df)
    liked_df = splits_df.filter(
        in_split("test") & (col("rating") >= ratings.LIKE_THRESHOLD)
    )
    relevant_df = checkpoint(
        model.with_known_user(liked_df.select("user_id", "item_id").distinct())
    )

    output_dir = create_output_folder(spark, "ranking-quality")
    recommendations_by_method = {
        "model": model.restricted(users=relevant_df).top_items(seen=train_df),
        "popular": recommend_popular_items(train_df, relevant_df, DEFAULT_TOP_K),
    }
    metrics_by_method = {
        method: precision_recall_at_k(
            write_table(df, f"{output_dir}/{method}"), relevant_df, DEFAULT_TOP_K
        )
        for method, df in recommendations_by_method.items()
    }
    return union_with_source(metrics_by_method, "method").toDF(
        "method", "n_users", "precision_at_10", "recall_at_10"
    )


def als_implicit_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top ten unseen movies, treating ratings as implicit feedback."""
    feedback_df = checkpoint(
        ratings.to_implicit_feedback(read_usable_ratings(spark, folder))
    )
    return _train_and_save_model(feedback_df, IMPLICIT_SETTINGS).top_items(
        seen=feedback_df
    )


def live_recommendation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the ratings, alternating retraining and fold-in, and return final recommendations with titles."""
    movies_df = checkpoint(read_movie_catalogue(spark, folder))
    feed = ReplayFeed(read_table(spark, folder, "ratings"), "received_at", n_batches=4)
    output_dir = create_output_folder(spark, "live-recommendations")
    stream = RecommendationStream(
        spark, feed.inbox, output_dir, movies_df, retrain_every=2
    )
    stream.replay(feed)
    return with_titles(stream.lists(), movies_df).select(
        "user_id", "place", "item_id", "title", "score"
    )


def _train_and_save_model(
    ratings_df: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> FactorModel:
    return als.train(ratings_df, settings).save(
        create_output_folder(ratings_df.sparkSession, "factor-model")
    )


def _count_ratings(ratings_df: DataFrame, key: str) -> DataFrame:
    return ratings_df.groupBy(col(key).alias("id")).agg(count("*").alias("n_ratings"))
