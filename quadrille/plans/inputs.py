"""Readers for the rating and catalogue inputs shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrille.operators.recommend import ratings
from quadrille.operators.recommend.catalogue import get_latest_entries
from quadrille.sources.tables import read_table


def read_usable_ratings(
    spark: SparkSession, folder: str, table_name: str = "ratings"
) -> DataFrame:
    return ratings.usable(read_table(spark, folder, table_name))


def read_all_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the valid rows in ``ratings`` and ``personal_ratings``."""
    ratings_df = read_usable_ratings(spark, folder).drop("received_at")
    return ratings_df.unionByName(
        read_usable_ratings(spark, folder, "personal_ratings")
    )


def rating_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings assigned to dataset splits, with the personal ratings added to the training set."""
    personal_df = read_usable_ratings(spark, folder, "personal_ratings")
    return ratings.split(read_usable_ratings(spark, folder), personal_df)


def read_movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_entries(
        read_table(spark, folder, "movies"), keep=["title", "genres"]
    )
