"""Rating queries that do not require a matrix factorization model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log

from quadrille import filesystem
from quadrille.jobs.incremental import CurrentRatings
from quadrille.operators.anomaly.fleet import flag_outliers
from quadrille.operators.graph.page_rank import page_rank
from quadrille.operators.recommend import catalogue, ratings
from quadrille.operators.recommend.baselines import BiasModel
from quadrille.operators.recommend.co_occurrence import find_similar_items
from quadrille.operators.recommend.evaluation import compute_errors_by_split
from quadrille.operators.recommend.ratings import in_split
from quadrille.plans.inputs import (
    read_all_ratings,
    read_movie_catalogue,
    rating_sets,
    read_usable_ratings,
)
from quadrille.sources.replay import ReplayFeed, batches
from quadrille.sources.tables import read_table
from quadrille.streaming.ratings import IngestStream, TrendingStream
from quadrille.workspace import checkpoint, create_output_folder, write_scratch_table

# Minimum number of ratings for a user to be included in outlier detection.
MIN_PROFILE_RATINGS = 5
# Squared Mahalanobis distance exceeded by 0.1% of points in a three-dimensional Gaussian.
OUTLIER_DISTANCE_SQ = 16.27


def ratings_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training, validation and test splits as independently readable Parquet partitions."""
    splits = rating_sets(spark, folder)
    path = f"{create_output_folder(spark, 'rating-sets')}/sets"
    splits.write.partitionBy("set_name").parquet(path)
    return spark.read.schema(splits.schema).parquet(path)


def mean_baseline_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-split RMSE of a baseline that always predicts the mean training rating."""
    errors = compute_errors_by_split(
        rating_sets(spark, folder).withColumn("prediction", lit(None))
    )
    return errors.selectExpr(
        "set_name", "n_rows", "train_mean", "baseline_rmse AS rmse"
    )


def bias_baseline_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-split RMSE of the user and item bias model alongside that of the mean baseline."""
    splits = write_scratch_table(ratings.split(read_usable_ratings(spark, folder)))
    model = BiasModel.fit(splits.filter(in_split("train")))
    errors = compute_errors_by_split(model.predict(splits))
    return errors.filter(col("n_scored") > 0).selectExpr(
        "set_name", "n_rows", "rmse", "baseline_rmse AS mean_rmse"
    )


def rating_history_titled(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rating history with movie titles, ranked newest first."""
    history = ratings.with_recency_rank(read_all_ratings(spark, folder))
    history_with_titles = catalogue.with_titles(
        history, read_movie_catalogue(spark, folder)
    )
    return history_with_titles.select(
        "user_id", "place", "item_id", "rating", "rated_at", "title"
    )


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most-rated movies per genre, as cold-start prompts for new users."""
    return catalogue.top_items_per_genre(
        read_usable_ratings(spark, folder), read_movie_catalogue(spark, folder)
    )


def co_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar movies for each movie, based on co-occurrence of likes."""
    return find_similar_items(
        read_usable_ratings(spark, folder).filter(
            col("rating") >= ratings.LIKE_THRESHOLD
        )
    )


def movie_page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank movies by PageRank over the transitions between each user's consecutively rated movies."""
    transitions = checkpoint(
        ratings.build_item_transitions(read_usable_ratings(spark, folder))
    )
    ranks = page_rank(transitions, keep_all_nodes=True).withColumnRenamed(
        "name", "item_id"
    )
    ranks_with_titles = catalogue.with_titles(
        ranks, read_movie_catalogue(spark, folder)
    )
    return ranks_with_titles.selectExpr(
        "item_id", "title", "n_incoming", "rank AS movie_rank"
    )


def unusual_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Score users by rating count, mean residual and RMS residual, flagging outliers as possible bots."""
    user_stats = ratings.compute_user_residual_stats(read_usable_ratings(spark, folder))
    scored = flag_outliers(
        user_stats.filter(col("n_ratings") >= MIN_PROFILE_RATINGS),
        [log("n_ratings"), col("mean_residual"), col("rms_residual")],
        OUTLIER_DISTANCE_SQ,
    )
    return scored.select(
        "user_id", "n_ratings", "distance2", "log_density", "is_unusual"
    )


def ratings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each batch of ratings into the current ratings table and return the table."""
    current_ratings = CurrentRatings(
        spark, create_output_folder(spark, "current-ratings")
    )
    for batch_id, batch_df in enumerate(
        batches(read_table(spark, folder, "ratings"), "received_at")
    ):
        current_ratings.merge(batch_df, batch_id)
    return current_ratings.read()


def rating_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the ratings as a stream, deduplicate the events and return per-movie totals."""
    feed = ReplayFeed(read_table(spark, folder, "ratings"), "received_at")
    stream = IngestStream(
        spark, feed.inbox, create_output_folder(spark, "rating-events")
    )
    stream.replay(feed)
    return stream.totals.read()


def trending_movies_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the ratings as a stream and return the most-rated movies per seven-day window, with titles."""
    feed = ReplayFeed(read_table(spark, folder, "ratings"), "received_at")
    stream = TrendingStream(spark, feed.inbox, create_output_folder(spark, "trending"))
    stream.replay(feed)
    filesystem.write_json(
        spark, f"{stream.folder}/report.json", {"n_late": stream.n_late()}
    )
    top_movies = catalogue.with_titles(
        stream.charts(), read_movie_catalogue(spark, folder)
    )
    return top_movies.select(
        "window_start", "place", "item_id", "title", "n_ratings", "mean_rating"
    )
